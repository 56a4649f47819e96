-- Hourly means beside the mean of the same clock hour on all earlier days.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), hourly AS (
    SELECT device_type, serial, metric, component,
           date_trunc('hour', ts) AS bucket,
           count(v) AS n,
           CAST(sum(v) AS DECIMAL(38,4)) AS total,
           CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0
                AS DECIMAL(18,2)) AS avg,
           max(v) AS peak,
           first(ts ORDER BY v DESC, ts DESC) AS peak_ts
    FROM s
    WHERE v IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT h.device_type, h.serial, h.metric, h.component, h.bucket, h.avg, count(*) AS baseline_days,
           CAST((sign(sum(e.avg)) * ((abs(sum(e.avg) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)))) / 100.0 AS DECIMAL(18,2)) AS baseline
    FROM hourly h JOIN hourly e
      ON e.device_type = h.device_type AND e.serial = h.serial AND e.metric = h.metric AND e.component = h.component
     AND hour(e.bucket) = hour(h.bucket) AND e.bucket < h.bucket
    GROUP BY ALL
)
SELECT *, CAST(avg - baseline AS DECIMAL(19,2)) AS change,
       CASE WHEN baseline <> 0 THEN avg::DOUBLE / baseline::DOUBLE END AS ratio
FROM compared
