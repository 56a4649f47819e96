-- One typed sample per snapshot cell.
WITH c AS (SELECT snap_key, device_type, unnest(cells) AS c FROM device_snapshots)
SELECT device_type, split_part(snap_key, '::', 2) AS serial, split_part(snap_key, '::', 3) AS metric,
       c.port AS component, TRY_CAST(strptime(split_part(snap_key, '::', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
       CASE WHEN regexp_full_match(trim(c.value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DECIMAL(18,4)) END AS value
FROM c
