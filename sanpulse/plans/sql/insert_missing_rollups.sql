-- The stored table plus the fresh hourly records whose key is not stored.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts, seq,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
),
h AS (
    SELECT device_type, serial, metric, component, date_trunc('hour', ts) AS bucket, CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0 AS DECIMAL(18,2)) AS avg,
           CASE WHEN contains(metric, 'SFP') THEN min(v) ELSE max(v) END AS peak,
           CASE WHEN contains(metric, 'SFP') THEN first(ts ORDER BY v ASC, ts DESC)
                ELSE first(ts ORDER BY v DESC, ts DESC) END AS peak_ts
    FROM s WHERE v IS NOT NULL
    GROUP BY device_type, serial, metric, component, date_trunc('hour', ts)
), fresh AS (
    SELECT strftime(bucket, '%Y-%m-%d') AS ins_date, strftime(bucket, '%Y-%m-%d %H') AS check_date, device_type,
           serial AS flag_1, metric AS flag_2, '' AS flag_3, component AS flag_4,
           CAST(peak AS DOUBLE) AS cols_value_max, CAST(avg AS DOUBLE) AS cols_value_avg,
           strftime(peak_ts, '%H:%M:%S') AS cols_max_date, serial || '::' || metric AS mdb_key
    FROM h
)
SELECT ins_date, check_date, device_type, flag_1, flag_2, flag_3, flag_4, cols_value_max, cols_value_avg, cols_max_date, mdb_key FROM stored_rollups
UNION ALL
SELECT ins_date, check_date, device_type, flag_1, flag_2, flag_3, flag_4, cols_value_max, cols_value_avg, cols_max_date, mdb_key FROM fresh f WHERE NOT EXISTS (SELECT 1 FROM stored_rollups t WHERE f.check_date = t.check_date AND f.device_type = t.device_type AND f.flag_1 = t.flag_1 AND f.flag_2 = t.flag_2 AND f.flag_4 = t.flag_4)
