-- Neighbouring sample times of a device's metric that are at least two sampling intervals apart.
WITH times AS (
    SELECT DISTINCT device_type, serial, metric, timezone('UTC', ts) AS ts FROM perf_samples
), steps AS (
    SELECT device_type, serial, metric, ts AS last_before,
           lead(ts) OVER (PARTITION BY device_type, serial, metric ORDER BY ts) AS first_after,
           CASE WHEN contains(metric, '_Long_') THEN 900000000 ELSE 60000000 END AS step
    FROM times
)
SELECT device_type, serial, metric, last_before, first_after,
       (epoch_us(first_after) - epoch_us(last_before)) // step - 1 AS missed,
       CASE WHEN device_type = 'array'
            THEN strftime(last_before, '%Y%m%d%H%M') || ':' || strftime(first_after, '%Y%m%d%H%M') END AS request_range
FROM steps
WHERE epoch_us(first_after) - epoch_us(last_before) >= 2 * step
