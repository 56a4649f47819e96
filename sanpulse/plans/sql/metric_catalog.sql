-- The distinct metrics per vendor with the number of devices reporting them.
SELECT device_type, metric, count(DISTINCT serial) AS devices FROM perf_samples GROUP BY ALL
