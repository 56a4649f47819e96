-- Rows whose value is missing or not a usable number, with the reason.
SELECT seq, device_type, serial, metric, component, timezone('UTC', ts) AS ts, value, timezone('UTC', pulled_at) AS pulled_at,
       CASE WHEN value IS NULL THEN 'null'
            WHEN NOT regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?') THEN 'not_a_number'
            ELSE 'overflow' END AS reason
FROM perf_samples
WHERE value IS NULL OR (CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END) IS NULL
