-- 10-minute, hourly (optical power reports the minimum) and daily rows in one table.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts, seq,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
),
g AS (
    SELECT *, '10min' AS grain, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket FROM s WHERE v IS NOT NULL
    UNION ALL
    SELECT *, 'hour' AS grain, date_trunc('hour', ts) AS bucket FROM s WHERE v IS NOT NULL
), r AS (
    SELECT device_type, serial, metric, component, grain, bucket,
           count(v) AS n,
           CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0 AS DECIMAL(18,2)) AS avg,
           CASE WHEN contains(metric, 'SFP') THEN min(v) ELSE max(v) END AS peak,
           CASE WHEN contains(metric, 'SFP') THEN first(ts ORDER BY v ASC, ts DESC)
                ELSE first(ts ORDER BY v DESC, ts DESC) END AS peak_ts
    FROM g
    GROUP BY device_type, serial, metric, component, grain, bucket
)
SELECT device_type, serial, metric, component, grain, bucket, n, CAST(avg AS DOUBLE) AS avg, peak, peak_ts FROM r
UNION ALL
SELECT device_type, serial, metric, component, 'day' AS grain, CAST(CAST(bucket AS DATE) AS TIMESTAMP) AS bucket,
       sum(n) AS n, CAST(sum(avg) AS DOUBLE) / count(avg) AS avg, max(peak) AS peak, max(peak_ts) AS peak_ts
FROM r WHERE grain = 'hour'
GROUP BY device_type, serial, metric, component, CAST(bucket AS DATE)
