-- Last-write samples as per-series, per-day point lists in time order.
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
SELECT device_type, serial, metric, component, CAST(ts AS DATE) AS day,
       serial || '.' || metric || '.' || component AS series_key,
       list({'ts': ts, 'value': v} ORDER BY ts) AS points
FROM s GROUP BY device_type, serial, metric, component, CAST(ts AS DATE)
