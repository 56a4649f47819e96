-- Stored records whose peak is below their mean, metrics without 'SFP'.
SELECT ins_date, check_date, device_type, flag_1, flag_2, flag_3, flag_4, cols_value_max, cols_value_avg, cols_max_date, mdb_key FROM stored_rollups
WHERE cols_value_max IS NOT NULL AND cols_value_avg IS NOT NULL AND cols_value_max < cols_value_avg
  AND NOT contains(flag_2, 'SFP')
