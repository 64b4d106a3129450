-- Rule breaks of the extraction requests; empty text counts as NULL.
WITH r AS (SELECT DISTINCT * FROM extraction_request)
SELECT DISTINCT request_seq, rule FROM (
  SELECT request_seq, 'NEGATIVE_QUANTITY' AS rule FROM r WHERE quantity_tonnes < 0
  UNION ALL SELECT request_seq, 'OVERFLOW_QUANTITY' FROM r
    WHERE quantity_tonnes IS NOT NULL AND TRY_CAST(quantity_tonnes AS DECIMAL(12,3)) IS NULL
  UNION ALL SELECT request_seq, 'NULL_SITE' FROM r WHERE site_id IS NULL
  UNION ALL SELECT request_seq, 'NULL_EQUIPMENT' FROM r WHERE equip_id IS NULL
  UNION ALL SELECT request_seq, 'NULL_CREW' FROM r WHERE crew_id IS NULL
  UNION ALL SELECT request_seq, 'UNKNOWN_SITE' FROM r WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM mine_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT request_seq, 'UNKNOWN_EQUIPMENT' FROM r WHERE equip_id IS NOT NULL AND equip_id NOT IN (SELECT equip_id FROM equipment WHERE equip_id IS NOT NULL)
  UNION ALL SELECT request_seq, 'UNKNOWN_CREW' FROM r WHERE crew_id IS NOT NULL AND crew_id NOT IN (SELECT crew_id FROM crew WHERE crew_id IS NOT NULL)
  UNION ALL SELECT request_seq, 'LONG_MATERIAL' FROM r WHERE strlen(nullif(material_type, '')) > 50
  UNION ALL SELECT request_seq, 'LONG_RECORDER' FROM r WHERE strlen(nullif(recorded_by, '')) > 100)
