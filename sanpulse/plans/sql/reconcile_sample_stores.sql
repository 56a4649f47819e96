-- Samples of the landing table, the snapshot store and the per-series store side by side.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), cells AS (
    SELECT device_type, split_part(snap_key, '::', 2) AS serial, split_part(snap_key, '::', 3) AS metric, c.port AS component,
           TRY_CAST(strptime(split_part(snap_key, '::', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           CASE WHEN regexp_full_match(trim(c.value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DECIMAL(18,4)) END AS v
    FROM (SELECT snap_key, device_type, unnest(cells) AS c FROM device_snapshots)
), snapshots AS (
    SELECT device_type, serial, metric, component, ts, max(v) AS v FROM cells WHERE ts IS NOT NULL GROUP BY ALL
), points AS (
    SELECT series_key, split_part(series_key, '.', 1) AS serial, split_part(series_key, '.', 2) AS flag, unnest(points) AS p
    FROM series_store
), named AS (
    SELECT alias, min(file_name) AS file_name FROM monitor_list WHERE alias IS NOT NULL GROUP BY alias
), series AS (
    SELECT 'array' AS device_type, CASE WHEN length(serial) < 20 THEN lpad(serial, 20, '0') ELSE serial END AS serial,
           coalesce(regexp_replace(file_name, '\.csv$', ''), flag) AS metric,
           substr(series_key, length(serial) + length(flag) + 3) AS component,
           TRY_CAST(strptime(p.t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           max(CASE WHEN regexp_full_match(trim(p.v), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(p.v) AS DECIMAL(18,4)) END) AS v
    FROM points LEFT JOIN named ON flag = alias
    GROUP BY ALL
)
SELECT device_type, serial, metric, component, ts,
       l.here IS NOT NULL AS in_landing, n.here IS NOT NULL AS in_snapshots, p.here IS NOT NULL AS in_series,
       l.v AS landing_value, n.v AS snapshot_value, p.v AS series_value,
       coalesce(l.v <> n.v, false) OR coalesce(l.v <> p.v, false) OR coalesce(n.v <> p.v, false) AS conflict
FROM (SELECT *, true AS here FROM s) l
FULL JOIN (SELECT *, true AS here FROM snapshots) n USING (device_type, serial, metric, component, ts)
FULL JOIN (SELECT *, true AS here FROM series WHERE ts IS NOT NULL) p USING (device_type, serial, metric, component, ts)
