-- The ten components of each device and metric that most often had the largest value, per day.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), v AS (
    SELECT *, max(v) OVER (PARTITION BY device_type, serial, metric, ts) AS top FROM s
    WHERE v IS NOT NULL AND metric IN ('Port_IOPS', 'Port_KBPS', 'LDEV_IOPS', 'PHY_Short_MP', 'throughput')
), led AS (
    SELECT device_type, serial, metric, CAST(ts AS DATE) AS day, component, count(*) FILTER (v = top AND v > 0) AS times_led, sum(v) AS total
    FROM v GROUP BY ALL
), moments AS (
    SELECT device_type, serial, metric, CAST(ts AS DATE) AS day, count(DISTINCT ts) FILTER (top > 0) AS moments, sum(v) AS everything
    FROM v GROUP BY ALL
)
SELECT device_type, serial, metric, day,
       row_number() OVER (PARTITION BY device_type, serial, metric, day ORDER BY times_led DESC, total DESC, component) AS rank,
       component, times_led, moments, CAST(total AS DOUBLE) / CAST(nullif(everything, 0) AS DOUBLE) AS share
FROM led JOIN moments USING (device_type, serial, metric, day)
WHERE times_led > 0 QUALIFY rank <= 10
