-- One line per device and day: deliveries, unusable values, load, response time and optics.
WITH ranked AS (
    SELECT *, timezone('UTC', ts) AS sampled, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT *, CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), listed AS (
    SELECT * FROM devices QUALIFY row_number() OVER (PARTITION BY device_type, serial ORDER BY device_id DESC) = 1
), known AS (SELECT device_type, serial FROM devices UNION SELECT device_type, serial FROM perf_samples),
days AS (SELECT DISTINCT CAST(sampled AS DATE) AS day FROM ranked)
SELECT d.day, k.device_type, k.serial, any_value(l.host_name) AS host_name, any_value(l.site) AS site,
       count(s.seq) AS delivered, count(s.seq) FILTER (s.v IS NULL) AS unusable, max(s.sampled) AS last_ts,
       max(s.v) FILTER (s.metric = 'PHY_Short_MP') AS top_busy,
       max(s.v) FILTER (s.metric IN ('Port_Response', 'LDEV_Response') AND s.v <> -3) AS top_response,
       min(s.v) FILTER (contains(s.metric, 'SFP')) AS lowest_optics,
       count(*) FILTER (s.metric = 'CRC' AND s.v > 0) AS crc_times
FROM known k CROSS JOIN days d
LEFT JOIN listed l ON k.device_type = l.device_type AND k.serial = l.serial
LEFT JOIN s ON s.device_type = k.device_type AND s.serial = k.serial AND CAST(s.sampled AS DATE) = d.day
GROUP BY d.day, k.device_type, k.serial
