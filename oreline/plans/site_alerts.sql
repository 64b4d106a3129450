-- Accepted alert requests as anomaly log rows with dense new log ids.
WITH a AS (SELECT *, 'Site ' || coalesce(CAST(site_id AS VARCHAR), '') || ': ' || coalesce(nullif(message, ''), '') AS details
           FROM alert_request),
ok AS (SELECT * FROM a WHERE strlen(details) <= 4000 AND coalesce(strlen(alert_type), 0) <= 50)
SELECT (SELECT max(log_id) FROM anomaly_log) + row_number() OVER (ORDER BY submitted_at, request_seq) AS log_id,
       CAST(NULL AS BIGINT) AS event_id, submitted_at AS log_time, alert_type AS anomaly_type, details, request_seq
FROM ok
