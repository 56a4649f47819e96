-- CRC errors of each port with its latest optical power readings at or before them.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_type, serial, metric, component, ts ORDER BY seq DESC) AS rn
    FROM perf_samples
), s AS (
    SELECT device_type, serial, metric, component, timezone('UTC', ts) AS ts,
           CASE WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS v
    FROM ranked WHERE rn = 1
), crc AS (SELECT * FROM s WHERE metric = 'CRC' AND v > 0),
tx AS (SELECT * FROM s WHERE metric = 'SFP_TX_POWOR' AND v IS NOT NULL),
rx AS (SELECT * FROM s WHERE metric = 'SFP_RX_POWOR' AND v IS NOT NULL)
SELECT c.device_type, c.serial, c.component, c.ts, c.v AS crc, tx.v AS tx_power, tx.ts AS tx_ts, rx.v AS rx_power, rx.ts AS rx_ts
FROM crc c
ASOF LEFT JOIN tx ON c.device_type = tx.device_type AND c.serial = tx.serial AND c.component = tx.component AND c.ts >= tx.ts
ASOF LEFT JOIN rx ON c.device_type = rx.device_type AND c.serial = rx.serial AND c.component = rx.component AND c.ts >= rx.ts
