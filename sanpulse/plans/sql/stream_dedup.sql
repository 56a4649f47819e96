-- One row per series and ts: the first arrival (smallest seq), the table read in one batch.
SELECT seq, device_type, serial, metric, component, timezone('UTC', ts) AS ts, value, timezone('UTC', pulled_at) AS pulled_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq ASC) AS rn
    FROM perf_samples
) WHERE rn = 1
