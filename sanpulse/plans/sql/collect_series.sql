-- Per series and clock hour, the valued points newest first, with their count.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts, CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
)
SELECT device_type, serial, metric, component, date_trunc('hour', ts) AS hour, count(v) AS n,
       list({'ts': ts, 'value': v} ORDER BY ts DESC) AS points
FROM s WHERE v IS NOT NULL GROUP BY ALL
