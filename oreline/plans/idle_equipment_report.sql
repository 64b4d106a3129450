-- Machines without events since midnight 2025-10-16, with status, last event time and days since it.
WITH l AS (SELECT equip_id, max(event_time) AS last_event_time FROM extraction_event
           WHERE event_time IS NOT NULL GROUP BY equip_id)
SELECT q.equip_id, q.equip_name, q.site_id, q.status, l.last_event_time,
       CAST(date_diff('day', CAST(l.last_event_time AS DATE), DATE '2025-11-15') AS INTEGER) AS idle_days
FROM equipment q LEFT JOIN l USING (equip_id)
WHERE l.last_event_time IS NULL OR l.last_event_time < TIMESTAMP '2025-10-16 00:00:00'
