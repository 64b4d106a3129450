-- Runs of log rows of one site with at most six hours between neighbours.
WITH e AS (SELECT DISTINCT event_id, site_id FROM extraction_event),
l AS (SELECT coalesce(e.site_id, TRY_CAST(regexp_extract(details, '^Site (-?[0-9]+): ', 1) AS BIGINT)) AS site_id, log_time, upper(anomaly_type) AS type
      FROM anomaly_log LEFT JOIN e USING (event_id)),
f AS (SELECT *, coalesce(log_time - lag(log_time) OVER (PARTITION BY site_id ORDER BY log_time) > INTERVAL 6 HOURS, true) AS fresh FROM l),
i AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY site_id ORDER BY log_time ROWS UNBOUNDED PRECEDING) AS k FROM f)
SELECT site_id, min(log_time) AS started_at, max(log_time) AS ended_at, count(*) AS entries, count(*) FILTER (type = 'VOLUME_DEVIATION') AS deviations,
       coalesce(list_sort(list(DISTINCT type) FILTER (type IS NOT NULL)), []) AS anomaly_types
FROM i GROUP BY site_id, k
