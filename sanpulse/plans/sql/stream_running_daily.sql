-- Daily rows from the closed hourly windows of the stream (30-minute delay).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq ASC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts, seq,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
),
h AS (
    SELECT device_type, serial, metric, component, date_trunc('hour', ts) AS bucket, count(v) AS n,
           CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0 AS DECIMAL(18,2)) AS avg, max(v) AS peak, first(ts ORDER BY v DESC, ts DESC) AS peak_ts
    FROM s WHERE v IS NOT NULL
      AND date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT max(timezone('UTC', ts)) FROM perf_samples) - INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT device_type, serial, metric, component, CAST(bucket AS DATE) AS day, sum(n) AS n,
       CAST(sum(avg) AS DOUBLE) / count(avg) AS avg, max(peak) AS peak, max(peak_ts) AS peak_ts
FROM h GROUP BY ALL
