-- Log rows per (day, type) over the whole log.
SELECT CAST(log_time AS DATE) AS log_date, anomaly_type, count(*) AS cnt FROM anomaly_log GROUP BY 1, 2
