-- One row per series and ts: the row with the largest seq, all columns unchanged.
SELECT seq, device_type, serial, metric, component, timezone('UTC', ts) AS ts, value, timezone('UTC', pulled_at) AS pulled_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
) WHERE rn = 1
