-- Per series and hour of the raw table (all rows): maximum, exact 2-place mean, last valued sample time.
WITH s AS (
    SELECT serial, metric, component, timezone('UTC', ts) AS ts, CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v FROM perf_samples
)
SELECT serial, metric, component, strftime(ts, '%Y-%m-%d %H') AS hour,
       max(v) AS max_value, CAST((sign(sum(v)) * ((abs(sum(v) * 10000)::HUGEINT + 50 * count(v)) // (100 * count(v)))) / 100.0 AS DECIMAL(18,2)) AS avg_value, max(ts) AS last_ts
FROM s WHERE v IS NOT NULL
GROUP BY ALL
