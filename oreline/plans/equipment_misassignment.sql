-- Events recorded at a site other than their machine's, per (event site, machine).
WITH e AS (SELECT DISTINCT event_id, site_id, equip_id, quantity_tonnes FROM extraction_event),
q AS (SELECT DISTINCT equip_id, site_id AS equip_site FROM equipment)
SELECT e.site_id, e.equip_id, q.equip_site, count(*) AS events, CAST(sum(e.quantity_tonnes) AS DECIMAL(22,3)) AS tonnes
FROM e JOIN q USING (equip_id) WHERE e.site_id <> q.equip_site
GROUP BY 1, 2, 3
