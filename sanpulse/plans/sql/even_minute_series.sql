-- One value per series and minute; gaps of up to 15 minutes are filled on a straight line.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), minutes AS (
    SELECT device_type, serial, metric, component, date_trunc('minute', ts) AS minute, first(v ORDER BY ts DESC) AS v
    FROM s WHERE v IS NOT NULL AND v <> -3 GROUP BY ALL
), steps AS (
    SELECT *, lead(v) OVER w AS v1, date_diff('minute', minute, lead(minute) OVER w) AS gap
    FROM minutes WINDOW w AS (PARTITION BY device_type, serial, metric, component ORDER BY minute)
), filled AS (
    SELECT *, unnest(range(1, gap)) AS k FROM steps WHERE gap BETWEEN 2 AND 15
), line AS (
    SELECT *, (v * 10000)::HUGEINT * (gap - k) + (v1 * 10000)::HUGEINT * k AS x FROM filled
)
SELECT device_type, serial, metric, component, minute, v AS value, false AS filled FROM minutes
UNION ALL
SELECT device_type, serial, metric, component, minute + to_minutes(k),
       CAST(sign(x) * ((2 * abs(x) + gap) // (2 * gap)) / 10000.0 AS DECIMAL(18,4)), true
FROM line
