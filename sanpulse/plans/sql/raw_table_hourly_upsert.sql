-- Hourly rollups of last-write samples as seven-column text records.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts, seq,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
)
SELECT strftime(date_trunc('hour', ts), '%Y-%m-%d %H') AS check_date, serial AS ctrl_unum, metric AS flag_nm,
       component AS cols_nm,
       CASE WHEN contains(CAST(max(v) AS VARCHAR), '.')
            THEN rtrim(rtrim(CAST(max(v) AS VARCHAR), '0'), '.') ELSE CAST(max(v) AS VARCHAR) END AS cols_value_max,
       strftime(first(ts ORDER BY v DESC, ts DESC), '%Y-%m-%d %H:%M:%S') AS cols_value_max_datetime,
       CAST(CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0 AS DECIMAL(18,2)) AS VARCHAR) AS cols_value_avg
FROM s WHERE v IS NOT NULL
GROUP BY serial, metric, component, device_type, date_trunc('hour', ts)
