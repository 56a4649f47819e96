-- The samples of the last completed clock hour before 2026-03-04 12:05.
SELECT seq, device_type, serial, metric, component, timezone('UTC', ts) AS ts, value, timezone('UTC', pulled_at) AS pulled_at FROM perf_samples
WHERE timezone('UTC', ts) >= TIMESTAMP '2026-03-04 11:00:00' AND timezone('UTC', ts) < TIMESTAMP '2026-03-04 12:00:00'
