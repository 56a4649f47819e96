-- Hourly rollups ignoring the -3 'no I/O' sentinel.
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
SELECT device_type, serial, metric, component,
       date_trunc('hour', ts) AS bucket,
       count(v) AS n,
       CAST(sum(v) AS DECIMAL(38,4)) AS total,
       CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0 AS DECIMAL(18,2)) AS avg,
       max(v) AS peak,
       first(ts ORDER BY v DESC, ts DESC) AS peak_ts
FROM s WHERE v IS NOT NULL AND v <> -3
GROUP BY ALL
