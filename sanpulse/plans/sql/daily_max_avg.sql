-- Daily rows from stored hourly records: numeric peak, its latest time, exact 2-place mean of the means.
SELECT CAST(substr(check_date, 1, 10) AS DATE) AS day, device_type, flag_1 AS serial, flag_2 AS metric, flag_4 AS component,
           max(cols_value_max) AS peak,
           CAST(strptime(substr(check_date, 1, 10) || ' ' || arg_max(cols_max_date, (cols_value_max, cols_max_date)), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS peak_ts,
           CAST(CAST(round(avg(TRY_CAST(CAST(cols_value_avg AS VARCHAR) AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) AS DOUBLE) AS avg
FROM stored_rollups WHERE length(check_date) = 13
GROUP BY substr(check_date, 1, 10), device_type, flag_1, flag_2, flag_4
