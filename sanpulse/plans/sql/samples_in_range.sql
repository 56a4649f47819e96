-- Samples with 2026-03-03 00:00 <= ts < 2026-03-04 00:00, every metric.
SELECT seq, device_type, serial, metric, component, timezone('UTC', ts) AS ts, value, timezone('UTC', pulled_at) AS pulled_at FROM perf_samples
WHERE timezone('UTC', ts) >= TIMESTAMP '2026-03-03 00:00:00' AND timezone('UTC', ts) < TIMESTAMP '2026-03-04 00:00:00'
