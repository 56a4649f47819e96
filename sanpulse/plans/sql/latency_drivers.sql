-- Correlation of each series' hourly mean with the mean response time of its device.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), response AS (
    SELECT device_type, serial, date_trunc('hour', ts) AS hour, CAST(sum(v) AS DOUBLE) / count(*) AS reply
    FROM s WHERE metric = 'Port_Response' AND v IS NOT NULL AND v <> -3 GROUP BY ALL
), load AS (
    SELECT device_type, serial, metric, component, date_trunc('hour', ts) AS hour, CAST(sum(v) AS DOUBLE) / count(*) AS busy
    FROM s WHERE NOT contains(metric, 'Response') AND v IS NOT NULL GROUP BY ALL
)
SELECT device_type, serial, metric, component, count(*) AS hours, corr(reply, busy) AS correlation
FROM load JOIN response USING (device_type, serial, hour)
GROUP BY device_type, serial, metric, component
HAVING count(*) >= 3 AND max(reply) - min(reply) > 1e-9 AND max(busy) - min(busy) > 1e-9
