-- Daily load per device and metric, with subtotals per site and for the fleet.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), totals AS (
    SELECT device_type, serial, metric, ts, sum(v) AS total FROM s
    WHERE v IS NOT NULL AND metric IN ('Port_IOPS', 'Port_KBPS', 'LDEV_IOPS', 'throughput') GROUP BY ALL
), loads AS (
    SELECT device_type, serial, metric, CAST(ts AS DATE) AS day,
           CAST((sign(sum(total)) * ((abs(sum(total) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)))) / 100.0 AS DECIMAL(38,2)) AS load
    FROM totals GROUP BY ALL
), placed AS (
    SELECT l.*, d.site FROM loads l LEFT JOIN (
        SELECT * FROM devices QUALIFY row_number() OVER (PARTITION BY device_type, serial ORDER BY device_id DESC) = 1
    ) d ON l.device_type = d.device_type AND l.serial = d.serial
)
SELECT day, metric, 'device' AS level, site, device_type, serial, 1 AS devices, load FROM placed
UNION ALL SELECT day, metric, 'site', site, NULL, NULL, count(*), sum(load) FROM placed GROUP BY day, metric, site
UNION ALL SELECT day, metric, 'fleet', NULL, NULL, NULL, count(*), sum(load) FROM placed GROUP BY day, metric
