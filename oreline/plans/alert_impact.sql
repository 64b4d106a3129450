-- Tonnes of the alert's site in the 24 hours before and after each alert.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time IS NOT NULL),
r AS (SELECT a.request_seq, a.site_id, a.alert_type, a.submitted_at,
             coalesce(sum(e.quantity_tonnes) FILTER (e.event_time < a.submitted_at), 0) AS x,
             coalesce(sum(e.quantity_tonnes) FILTER (e.event_time >= a.submitted_at), 0) AS y
      FROM alert_request a LEFT JOIN e ON e.site_id = a.site_id AND e.event_time >= a.submitted_at - INTERVAL 24 HOURS
       AND e.event_time < a.submitted_at + INTERVAL 24 HOURS
      WHERE a.site_id IS NOT NULL GROUP BY ALL)
SELECT request_seq, site_id, alert_type, submitted_at, CAST(x AS DECIMAL(22,3)) AS tonnes_before, CAST(y AS DECIMAL(22,3)) AS tonnes_after,
       CASE WHEN x <> 0 THEN CAST(y - x AS DOUBLE) / CAST(x AS DOUBLE) * 100 END AS change_pct
FROM r
