-- Stored events breaking no rule, once each, with their event date.
WITH e AS (SELECT DISTINCT * FROM extraction_event)
SELECT *, CAST(event_time AS DATE) AS event_date FROM e
WHERE site_id IN (SELECT site_id FROM mine_site) AND equip_id IN (SELECT equip_id FROM equipment)
  AND crew_id IN (SELECT crew_id FROM crew)
  AND (quantity_tonnes IS NULL OR quantity_tonnes >= 0)
  AND coalesce(strlen(material_type), 0) <= 50 AND coalesce(strlen(recorded_by), 0) <= 100
