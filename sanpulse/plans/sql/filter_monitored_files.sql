-- Export CSV files whose base name is a monitored metric file.
SELECT path, timezone('UTC', modification_time) AS modification_time, length, content FROM export_files
WHERE ends_with(path, '.csv')
  AND regexp_extract(path, '[^/]*$') IN (SELECT file_name FROM monitor_list WHERE monitored)
