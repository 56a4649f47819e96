-- Requests, throughput and request-weighted response time of each port and hour.
WITH cells AS (
    SELECT device_type, split_part(snap_key, '::', 2) AS serial, split_part(snap_key, '::', 3) AS metric, c.port AS component,
           TRY_CAST(strptime(split_part(snap_key, '::', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
           CASE WHEN regexp_full_match(trim(c.value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DECIMAL(18,4)) END AS v
    FROM (SELECT snap_key, device_type, unnest(cells) AS c FROM device_snapshots)
), once AS (
    SELECT device_type, serial, metric, component, ts, max(v) AS v FROM cells WHERE v IS NOT NULL GROUP BY ALL
), readings AS (
    SELECT i.device_type, i.serial, i.component, i.ts, i.v AS iops, k.v AS kbps, r.v AS reply
    FROM (FROM once WHERE metric = 'Port_IOPS') i
    JOIN (FROM once WHERE metric = 'Port_KBPS') k USING (device_type, serial, component, ts)
    LEFT JOIN (FROM once WHERE metric = 'Port_Response' AND v <> -3) r USING (device_type, serial, component, ts)
)
SELECT device_type, serial, component, date_trunc('hour', ts) AS hour, count(*) AS n,
       CAST(sign(sum(iops)) * ((abs(sum(iops) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*))) / 100.0 AS DECIMAL(18,2)) AS avg_iops,
       CAST(sign(sum(kbps)) * ((abs(sum(kbps) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*))) / 100.0 AS DECIMAL(18,2)) AS avg_kbps,
       CASE WHEN sum(iops) <> 0 THEN sum(kbps)::DOUBLE / sum(iops)::DOUBLE END AS kb_per_io,
       sum(reply::DOUBLE * iops::DOUBLE) FILTER (iops > 0)
           / sum(iops::DOUBLE) FILTER (iops > 0 AND reply IS NOT NULL) AS response
FROM readings
GROUP BY ALL
