-- Each file's name, stem and metric (the alias of monitored metrics, else the stem).
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM export_files)
SELECT f.path, f.file_name, regexp_replace(f.file_name, '\.[^.]*$', '') AS stem,
       coalesce(m.alias, regexp_replace(f.file_name, '\.[^.]*$', '')) AS metric
FROM f LEFT JOIN (SELECT file_name, alias FROM monitor_list WHERE alias IS NOT NULL) m ON m.file_name = f.file_name
