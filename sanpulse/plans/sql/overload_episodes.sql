-- Overload spells of each device: values above their metric's limit that are at most 10 minutes apart, and the worst of them.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), breaches AS (
    SELECT s.*, v * (6000 // lim) AS load, ts - lag(ts) OVER (PARTITION BY device_type, serial ORDER BY ts) > INTERVAL 10 MINUTE AS apart
    FROM s JOIN (VALUES ('PHY_Short_MP', 80), ('PHY_Short_Write_Pending_Rate', 30), ('Port_Response', 1000), ('LDEV_Response', 1000)) l(metric, lim) USING (metric)
    WHERE v > lim
), spells AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY device_type, serial ORDER BY ts RANGE UNBOUNDED PRECEDING) AS spell
    FROM breaches
)
SELECT device_type, serial, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS breaches,
       count(DISTINCT (metric, component)) AS series, list_sort(list(DISTINCT metric)) AS metrics,
       first(ts ORDER BY load DESC, ts DESC, metric, component) AS worst_ts,
       first(metric ORDER BY load DESC, ts DESC, metric, component) AS worst_metric,
       first(component ORDER BY load DESC, ts DESC, metric, component) AS worst_component,
       first(v ORDER BY load DESC, ts DESC, metric, component) AS worst_value
FROM spells
GROUP BY device_type, serial, spell
