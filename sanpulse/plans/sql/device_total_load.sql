-- Load of all components of a device at each moment, per hour: mean, peak, its latest time and its top component.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), moments AS (
    SELECT device_type, serial, metric, ts, sum(v) AS total, first(component ORDER BY v DESC, component) AS top
    FROM s
    WHERE v IS NOT NULL AND metric IN ('Port_IOPS', 'Port_KBPS', 'LDEV_IOPS', 'throughput')
    GROUP BY ALL
)
SELECT device_type, serial, metric, date_trunc('hour', ts) AS hour, count(*) AS n,
       CAST((sign(sum(total)) * ((abs(sum(total) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)))) / 100.0 AS DECIMAL(38,2)) AS avg_total,
       CAST(max(total) AS DECIMAL(38,4)) AS peak_total,
       first(ts ORDER BY total DESC, ts DESC) AS peak_ts,
       first(top ORDER BY total DESC, ts DESC) AS top_component
FROM moments
GROUP BY ALL
