-- Per row: export-style time, buckets, day labels, time of day and delivery delay, all in UTC.
SELECT seq,
       strftime(timezone('UTC', ts), '%Y/%m/%d %H:%M') AS export_time,
       time_bucket(INTERVAL 10 MINUTE, timezone('UTC', ts)) AS bucket_10min,
       date_trunc('hour', timezone('UTC', ts)) AS bucket_hour,
       CAST(timezone('UTC', ts) AS DATE) AS day,
       strftime(timezone('UTC', ts), '%Y-%m-%d %H') AS hour_label,
       strftime(timezone('UTC', ts), '%Y%m%d') AS day_compact,
       strftime(timezone('UTC', ts), 'y%Ym%md%d') AS day_table,
       strftime(timezone('UTC', ts), '%H:%M:%S') AS time_of_day,
       CAST(epoch(pulled_at) - epoch(ts) AS BIGINT) AS delay_seconds
FROM perf_samples
