-- Log rows per type since 2025-10-16 12:00:00.
SELECT anomaly_type, count(*) AS cnt FROM anomaly_log
WHERE log_time >= TIMESTAMP '2025-10-16 12:00:00' GROUP BY anomaly_type
