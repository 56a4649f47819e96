-- The split of each series' hourly means with the least squared error.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), hours AS (
    SELECT device_type, serial, metric, component, date_trunc('hour', ts) AS bucket,
           CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)))) / 100.0 AS DOUBLE) AS a
    FROM s WHERE v IS NOT NULL GROUP BY ALL
), splits AS (
    SELECT x.device_type, x.serial, x.metric, x.component, x.bucket AS shift_at,
           count(*) FILTER (y.bucket < x.bucket) AS hours_before, count(*) FILTER (y.bucket >= x.bucket) AS hours_after,
           avg(y.a) FILTER (y.bucket < x.bucket) AS mean_before, avg(y.a) FILTER (y.bucket >= x.bucket) AS mean_after,
           var_pop(y.a) * count(*) AS whole,
           var_pop(y.a) FILTER (y.bucket < x.bucket) * count(*) FILTER (y.bucket < x.bucket)
           + var_pop(y.a) FILTER (y.bucket >= x.bucket) * count(*) FILTER (y.bucket >= x.bucket) AS error
    FROM hours x JOIN hours y USING (device_type, serial, metric, component)
    GROUP BY ALL HAVING min(y.a) <> max(y.a) AND hours_before > 0
), least AS (
    SELECT *, min(error) OVER (PARTITION BY device_type, serial, metric, component) AS lowest FROM splits
)
SELECT device_type, serial, metric, component, shift_at, hours_before, hours_after, mean_before, mean_after, 1 - error / whole AS explained
FROM least WHERE error <= lowest + 1e-9 * whole
QUALIFY row_number() OVER (PARTITION BY device_type, serial, metric, component ORDER BY shift_at) = 1
