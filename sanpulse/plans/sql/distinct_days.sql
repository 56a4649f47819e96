-- The UTC days present, with their row counts.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows FROM perf_samples GROUP BY ALL
