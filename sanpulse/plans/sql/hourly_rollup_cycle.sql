-- The cycle's rollups for the hour 2026-03-05 23:00 to 2026-03-06 00:00 from snapshot samples in that hour.
WITH c AS (SELECT snap_key, device_type, unnest(cells) AS c FROM device_snapshots),
s0 AS (
    SELECT device_type, split_part(snap_key, '::', 2) AS serial, split_part(snap_key, '::', 3) AS metric, c.port AS component,
           TRY_CAST(strptime(split_part(snap_key, '::', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           CASE WHEN regexp_full_match(trim(c.value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DECIMAL(18,4)) END AS x
    FROM c
), s AS (
    SELECT device_type, serial, metric, component, ts, max(x) AS v FROM s0 WHERE x IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
h AS (SELECT * FROM s WHERE ts >= TIMESTAMP '2026-03-05 23:00:00' AND ts < TIMESTAMP '2026-03-06 00:00:00'),
g AS (
    SELECT *, '10min' AS grain, time_bucket(INTERVAL 10 MINUTE, ts) AS bucket FROM h
    UNION ALL
    SELECT *, 'hour' AS grain, date_trunc('hour', ts) AS bucket FROM h
)
SELECT device_type, serial, metric, component, bucket, count(v) AS n, CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0 AS DECIMAL(18,2)) AS avg,
       CASE WHEN contains(metric, 'SFP') THEN min(v) ELSE max(v) END AS peak,
       CASE WHEN contains(metric, 'SFP') THEN first(ts ORDER BY v ASC, ts DESC)
            ELSE first(ts ORDER BY v DESC, ts DESC) END AS peak_ts,
       grain
FROM g GROUP BY device_type, serial, metric, component, grain, bucket
