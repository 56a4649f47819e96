-- Per device and clock hour, the distinct snapshot times, newest first.
WITH t AS (
    SELECT device_type, split_part(snap_key, '::', 2) AS serial,
           TRY_CAST(strptime(split_part(snap_key, '::', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
    FROM device_snapshots
)
SELECT device_type, serial, date_trunc('hour', ts) AS hour, list_sort(list_distinct(list(ts)), 'DESC') AS times
FROM t WHERE ts IS NOT NULL GROUP BY ALL
