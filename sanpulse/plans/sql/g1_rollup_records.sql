-- Stored hourly and daily records as seven-column text with 2 decimals (half away from zero from the shortest decimal).
SELECT check_date, flag_1 AS ctrl_unum, flag_2 AS flag_nm, flag_4 AS cols_nm,
       CAST(CAST(round(TRY_CAST(CAST(cols_value_max AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR) AS cols_value_max,
       substr(check_date, 1, 10) || ' ' || cols_max_date AS cols_value_max_datetime,
       CAST(CAST(round(TRY_CAST(CAST(cols_value_avg AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR) AS cols_value_avg
FROM stored_rollups
WHERE length(check_date) IN (13, 10) AND cols_value_avg IS NOT NULL
