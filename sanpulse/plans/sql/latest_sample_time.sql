-- The newest sample time of each device.
SELECT device_type, serial, max(timezone('UTC', ts)) AS latest_ts FROM perf_samples GROUP BY ALL
