-- The samples of the UTC day of 2026-03-04 12:05.
SELECT seq, device_type, serial, metric, component, timezone('UTC', ts) AS ts, value, timezone('UTC', pulled_at) AS pulled_at FROM perf_samples
WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2026-03-04'
