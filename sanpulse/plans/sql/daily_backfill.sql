-- Daily rows for the closed days before 2026-03-05 whose daily key is not stored.
WITH days AS (
    SELECT DISTINCT strftime(timezone('UTC', ts), '%Y-%m-%d') AS d FROM perf_samples
    WHERE CAST(timezone('UTC', ts) AS DATE) < DATE '2026-03-05'
), d AS (
    SELECT CAST(substr(check_date, 1, 10) AS DATE) AS day, device_type, flag_1 AS serial, flag_2 AS metric, flag_4 AS component,
           max(cols_value_max) AS peak,
           CAST(strptime(substr(check_date, 1, 10) || ' ' || arg_max(cols_max_date, (cols_value_max, cols_max_date)), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS peak_ts,
           CAST(CAST(round(avg(TRY_CAST(CAST(cols_value_avg AS VARCHAR) AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS DOUBLE) AS avg
    FROM stored_rollups WHERE length(check_date) = 13 AND substr(check_date, 1, 10) IN (SELECT d FROM days)
    GROUP BY substr(check_date, 1, 10), device_type, flag_1, flag_2, flag_4
)
SELECT * FROM d WHERE NOT EXISTS (
    SELECT 1 FROM stored_rollups t WHERE t.check_date = strftime(d.day, '%Y-%m-%d') AND t.device_type = d.device_type
      AND t.flag_1 = d.serial AND t.flag_2 = d.metric AND t.flag_4 = d.component)
