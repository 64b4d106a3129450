-- Rule breaks of the stored event table.
WITH e AS (SELECT DISTINCT * FROM extraction_event)
SELECT DISTINCT event_id, rule FROM (
  SELECT event_id, 'NULL_SITE' AS rule FROM e WHERE site_id IS NULL
  UNION ALL SELECT event_id, 'NULL_EQUIPMENT' FROM e WHERE equip_id IS NULL
  UNION ALL SELECT event_id, 'NULL_CREW' FROM e WHERE crew_id IS NULL
  UNION ALL SELECT event_id, 'NEGATIVE_QUANTITY' FROM e WHERE quantity_tonnes < 0
  UNION ALL SELECT event_id, 'LONG_MATERIAL' FROM e WHERE strlen(material_type) > 50
  UNION ALL SELECT event_id, 'LONG_RECORDER' FROM e WHERE strlen(recorded_by) > 100)
