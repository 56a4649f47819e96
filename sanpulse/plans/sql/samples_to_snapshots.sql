-- Last-write samples as per-instant snapshots with every component's value, sorted by component.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts, seq,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
)
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') || '::' || serial || '::' || metric AS snap_key, device_type, serial, metric, ts,
       list({'component': component, 'value': v} ORDER BY component) AS cells
FROM s GROUP BY device_type, serial, metric, ts
