-- Per row: the number rule, rounding to 2 places and to a whole number (half away from zero), the -3 test.
WITH s AS (SELECT seq, CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v FROM perf_samples)
SELECT seq, v AS value_num, CAST(round(v, 2) AS DECIMAL(18,2)) AS value_2dp,
       CAST(round(v, 0) AS BIGINT) AS value_int, CAST(CAST(round(v, 0) AS BIGINT) AS VARCHAR) AS value_int_text,
       v = -3 AS is_sentinel
FROM s
