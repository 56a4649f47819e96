-- Least-squares trend and lowest reading of optical power, with the CRC errors of the same port.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), power AS (
    SELECT device_type, serial, metric, component, count(*) AS n, min(v) AS lowest,
           first(ts ORDER BY v, ts DESC) AS lowest_ts,
           regr_slope(v::DOUBLE, (epoch_us(ts) - (SELECT epoch_us(min(ts)) FROM s)) / 86400000000.0) AS slope_per_day
    FROM s WHERE v IS NOT NULL AND contains(metric, 'SFP')
    GROUP BY ALL HAVING count(DISTINCT ts::DATE) >= 2
)
SELECT device_type, serial, metric, component, n, lowest, lowest_ts, slope_per_day,
       (SELECT count(*) FROM s WHERE s.metric = 'CRC' AND s.v > 0 AND s.device_type = power.device_type
           AND s.serial = power.serial AND s.component = power.component) AS crc_times
FROM power
