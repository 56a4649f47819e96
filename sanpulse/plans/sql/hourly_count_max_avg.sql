-- Per stored series and hour: count, maximum and exact 2-place mean of the valued points.
WITH p AS (SELECT series_key, unnest(points) AS pt FROM series_store),
k AS (
    SELECT split_part(series_key, '.', 1) AS serial, split_part(series_key, '.', 2) AS metric,
           substr(series_key, length(split_part(series_key, '.', 1)) + length(split_part(series_key, '.', 2)) + 3) AS component,
           substr(pt.t, 1, 13) AS hour, pt.v AS v
    FROM p
), s AS (SELECT serial, metric, component, hour, CASE WHEN regexp_full_match(trim(v), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(v) AS DECIMAL(18,4)) END AS x FROM k)
SELECT serial, metric, component, hour, max(x) AS max_value,
       CAST((sign(sum(x)) * ((abs(sum(x) * 10000)::HUGEINT + 50 * count(x)) // (100 * count(x)))) / 100.0 AS DECIMAL(18,2)) AS avg_value,
       count(x) AS n
FROM s WHERE x IS NOT NULL GROUP BY ALL
