-- Gaps between a machine's events longer than eight times its median gap, with the alerts of its site in them.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time IS NOT NULL),
g AS (SELECT equip_id, event_time AS a, lead(event_time) OVER (PARTITION BY equip_id ORDER BY event_time) AS b FROM e),
m AS (SELECT equip_id, median(CAST(date_diff('microsecond', a, b) AS DOUBLE)) AS m FROM g WHERE b IS NOT NULL GROUP BY equip_id),
s AS (SELECT g.equip_id, a, b, date_diff('microsecond', a, b) AS w, q.site_id FROM g JOIN m USING (equip_id) LEFT JOIN equipment q USING (equip_id)
      WHERE b IS NOT NULL AND date_diff('microsecond', a, b) > 8 * m)
SELECT equip_id, a AS stopped_at, b AS resumed_at, w / 3.6e9 AS hours, s.site_id, count(r.request_seq) AS alerts,
       coalesce(list_sort(list(DISTINCT upper(alert_type)) FILTER (alert_type IS NOT NULL)), []) AS alert_types
FROM s LEFT JOIN alert_request r ON r.site_id = s.site_id AND r.submitted_at >= a AND r.submitted_at < b GROUP BY equip_id, a, b, w, s.site_id
