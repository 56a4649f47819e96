-- Series written within two days before 2026-03-06 00:00, unchanged.
SELECT series_key, points, timezone('UTC', last_write) AS last_write FROM series_store
WHERE timezone('UTC', last_write) > TIMESTAMP '2026-03-04 00:00:00'
