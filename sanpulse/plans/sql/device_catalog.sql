-- Devices found in the samples or in the device list.
WITH seen AS (SELECT DISTINCT device_type, serial FROM perf_samples),
     listed AS (SELECT DISTINCT device_type, serial FROM devices)
SELECT coalesce(seen.device_type, listed.device_type) AS device_type, coalesce(seen.serial, listed.serial) AS serial,
       seen.serial IS NOT NULL AS in_samples, listed.serial IS NOT NULL AS known
FROM seen FULL OUTER JOIN listed ON seen.device_type = listed.device_type AND seen.serial = listed.serial
