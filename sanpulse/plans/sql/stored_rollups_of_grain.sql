-- Hourly records of the switch vendor stored for 2026-03-03.
SELECT ins_date, check_date, device_type, flag_1, flag_2, flag_3, flag_4, cols_value_max, cols_value_avg, cols_max_date, mdb_key FROM stored_rollups
WHERE ins_date = '2026-03-03' AND device_type = 'switch' AND length(check_date) = 13
