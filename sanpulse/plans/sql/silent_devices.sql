-- Times of more than 15 minutes in which nothing was pulled from a device; without an end if they still last.
WITH heard AS (SELECT DISTINCT device_type, serial, timezone('UTC', pulled_at) AS heard_at FROM perf_samples),
steps AS (SELECT *, lead(heard_at) OVER (PARTITION BY device_type, serial ORDER BY heard_at) AS next FROM heard)
SELECT device_type, serial, heard_at AS silent_from, next AS heard_again
FROM steps WHERE coalesce(next, (SELECT max(heard_at) FROM heard)) - heard_at > INTERVAL 15 MINUTE
