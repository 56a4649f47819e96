-- The per-series store as raw text rows, each with the day of its own time.
WITH p AS (SELECT series_key, unnest(points) AS pt FROM series_store)
SELECT pt.t AS check_date, split_part(series_key, '.', 1) AS ctrl_unum, split_part(series_key, '.', 2) AS flag_nm,
       substr(series_key, length(split_part(series_key, '.', 1)) + length(split_part(series_key, '.', 2)) + 3) AS cols_nm,
       pt.v AS cols_value, TRY_CAST(substr(pt.t, 1, 10) AS DATE) AS day
FROM p
