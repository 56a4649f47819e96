-- Series and times delivered more than once; conflict when the copies' texts differ (NULL is one text).
SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
       count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(value, seq) AS first_value, arg_max_null(value, seq) AS last_value,
       count(DISTINCT coalesce(value, chr(0) || 'null')) > 1 AS conflict
FROM perf_samples
GROUP BY device_type, serial, metric, component, ts
HAVING count(*) > 1
