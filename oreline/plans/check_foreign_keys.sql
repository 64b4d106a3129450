-- Child rows whose reference has no parent, for every declared reference.
SELECT DISTINCT * FROM (
  SELECT 'equipment' AS child_table, 'site_id' AS child_column, coalesce(CAST(equip_id AS VARCHAR), 'NULL') AS child_key, site_id AS missing_id
    FROM equipment WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM mine_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'extraction_event', 'site_id', coalesce(CAST(event_id AS VARCHAR), 'NULL'), site_id
    FROM extraction_event WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM mine_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'extraction_event', 'equip_id', coalesce(CAST(event_id AS VARCHAR), 'NULL'), equip_id
    FROM extraction_event WHERE equip_id IS NOT NULL AND equip_id NOT IN (SELECT equip_id FROM equipment WHERE equip_id IS NOT NULL)
  UNION ALL SELECT 'extraction_event', 'crew_id', coalesce(CAST(event_id AS VARCHAR), 'NULL'), crew_id
    FROM extraction_event WHERE crew_id IS NOT NULL AND crew_id NOT IN (SELECT crew_id FROM crew WHERE crew_id IS NOT NULL)
  UNION ALL SELECT 'lab_sample', 'event_id', coalesce(CAST(sample_id AS VARCHAR), 'NULL'), event_id
    FROM lab_sample WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM extraction_event WHERE event_id IS NOT NULL)
  UNION ALL SELECT 'production_daily', 'site_id',
         coalesce(CAST(report_date AS VARCHAR), 'NULL') || '|' || coalesce(CAST(site_id AS VARCHAR), 'NULL'), site_id
    FROM production_daily WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM mine_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'forecast_7day', 'site_id',
         coalesce(CAST(forecast_date AS VARCHAR), 'NULL') || '|' || coalesce(CAST(site_id AS VARCHAR), 'NULL'), site_id
    FROM forecast_7day WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM mine_site WHERE site_id IS NOT NULL))
