-- Per row: composite keys, serial without leading zeros, the optical-power test, trimmed value and its length.
SELECT seq,
       serial || '.' || metric || '.' || component AS series_key,
       strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') || '::' || serial || '::' || metric AS snap_key,
       serial || '::' || metric AS mdb_key,
       CASE WHEN ltrim(serial, '0') = '' THEN '0' ELSE ltrim(serial, '0') END AS serial_plain,
       contains(metric, 'SFP') AS is_sfp,
       trim(value) AS value_trimmed,
       CAST(length(trim(value)) AS INTEGER) AS value_length
FROM perf_samples
