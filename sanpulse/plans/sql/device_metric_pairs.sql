-- Every device of a vendor paired with every metric of that vendor, with whether samples exist.
WITH devices_of AS (
    SELECT device_type, serial FROM perf_samples UNION SELECT device_type, serial FROM devices
), metrics_of AS (SELECT DISTINCT device_type, metric FROM perf_samples),
seen AS (SELECT DISTINCT device_type, serial, metric FROM perf_samples)
SELECT d.device_type, d.serial, m.metric, seen.metric IS NOT NULL AS has_samples
FROM devices_of d JOIN metrics_of m ON d.device_type = m.device_type
LEFT JOIN seen ON seen.device_type = d.device_type AND seen.serial = d.serial AND seen.metric = m.metric
