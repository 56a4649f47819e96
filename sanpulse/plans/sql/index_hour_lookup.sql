-- Snapshot cells listed by each hour-index entry; a time listed twice counts once.
WITH e AS (
    SELECT DISTINCT index_key, split_part(index_key, '_latest_time_', 1) AS device_type,
           regexp_replace(split_part(index_key, '_latest_time_', 2), '_[^_]*$', '') AS serial,
           right(index_key, 13) AS index_hour, unnest(times) AS time_text
    FROM time_index
), c AS (
    SELECT device_type, split_part(snap_key, '::', 1) AS time_text, split_part(snap_key, '::', 2) AS serial,
           split_part(snap_key, '::', 3) AS metric, unnest(cells) AS c
    FROM device_snapshots
)
SELECT e.index_hour, e.device_type, e.serial, c.metric, c.c.port AS component,
       TRY_CAST(strptime(c.time_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
       CASE WHEN regexp_full_match(trim(c.c.value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.c.value) AS DECIMAL(18,4)) END AS value
FROM e JOIN c ON e.device_type = c.device_type AND e.serial = c.serial AND e.time_text = c.time_text
