-- Per series and hour, the samples holding the maximum and the minimum, the latest on ties.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts, seq,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
)
SELECT device_type, serial, metric, component, date_trunc('hour', ts) AS bucket, 'max' AS kind,
       first(ts ORDER BY v DESC, ts DESC) AS ts, max(v) AS value, first(seq ORDER BY v DESC, ts DESC) AS seq
FROM s WHERE v IS NOT NULL GROUP BY device_type, serial, metric, component, date_trunc('hour', ts)
UNION ALL
SELECT device_type, serial, metric, component, date_trunc('hour', ts) AS bucket, 'min' AS kind,
       first(ts ORDER BY v ASC, ts DESC) AS ts, min(v) AS value, first(seq ORDER BY v ASC, ts DESC) AS seq
FROM s WHERE v IS NOT NULL GROUP BY device_type, serial, metric, component, date_trunc('hour', ts)
