-- One typed sample per stored point; the key splits at its first two dots.
WITH p AS (
    SELECT series_key, unnest(points) AS pt FROM series_store
), k AS (
    SELECT split_part(series_key, '.', 1) AS serial, split_part(series_key, '.', 2) AS metric,
           substr(series_key, length(split_part(series_key, '.', 1)) + length(split_part(series_key, '.', 2)) + 3) AS component,
           pt.t AS t, pt.v AS v
    FROM p
)
SELECT 'array' AS device_type, serial, metric, component,
       TRY_CAST(strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, CASE WHEN regexp_full_match(trim(v), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(v) AS DECIMAL(18,4)) END AS value
FROM k
