-- The table after recomputing the switch vendor's daily records of 2026-03-03 from its hourly records.
SELECT ins_date, check_date, device_type, flag_1, flag_2, flag_3, flag_4, cols_value_max, cols_value_avg, cols_max_date, mdb_key FROM stored_rollups
WHERE NOT (ins_date = '2026-03-03' AND device_type = 'switch' AND length(check_date) = 10)
UNION ALL
SELECT '2026-03-03', '2026-03-03', 'switch', flag_1, flag_2, '', flag_4, max(cols_value_max), avg(cols_value_avg),
       max(cols_max_date), mdb_key
FROM stored_rollups
WHERE ins_date = '2026-03-03' AND device_type = 'switch' AND length(check_date) = 13
GROUP BY flag_1, flag_2, flag_4, mdb_key
