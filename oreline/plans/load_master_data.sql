-- Rule breaks of the master tables; empty text counts as NULL.
WITH es AS (SELECT *, count(*) OVER (PARTITION BY equip_id) AS k FROM equipment),
ms AS (SELECT *, count(*) OVER (PARTITION BY site_id) AS k FROM mine_site),
cs AS (SELECT *, count(*) OVER (PARTITION BY crew_id) AS k FROM crew),
hs AS (SELECT *, count(*) OVER (PARTITION BY holiday_date) AS k FROM public_holidays)
SELECT DISTINCT * FROM (
  SELECT 'mine_site' AS table_name, coalesce(CAST(site_id AS VARCHAR), 'NULL') AS row_key, 'NOT_NULL' AS rule FROM ms WHERE nullif(site_name, '') IS NULL
  UNION ALL SELECT 'mine_site', coalesce(CAST(site_id AS VARCHAR), 'NULL'), 'PRIMARY_KEY' FROM ms WHERE site_id IS NULL OR k > 1
  UNION ALL SELECT 'mine_site', coalesce(CAST(site_id AS VARCHAR), 'NULL'), 'LENGTH' FROM ms WHERE strlen(site_name) > 100 OR strlen(location) > 100
  UNION ALL SELECT 'equipment', coalesce(CAST(equip_id AS VARCHAR), 'NULL'), 'NOT_NULL' FROM es WHERE nullif(equip_name, '') IS NULL OR site_id IS NULL
  UNION ALL SELECT 'equipment', coalesce(CAST(equip_id AS VARCHAR), 'NULL'), 'PRIMARY_KEY' FROM es WHERE equip_id IS NULL OR k > 1
  UNION ALL SELECT 'equipment', coalesce(CAST(equip_id AS VARCHAR), 'NULL'), 'LENGTH' FROM es WHERE strlen(equip_name) > 100 OR strlen(equip_type) > 50 OR strlen(status) > 20
  UNION ALL SELECT 'equipment', coalesce(CAST(equip_id AS VARCHAR), 'NULL'), 'FOREIGN_KEY' FROM es WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM mine_site WHERE site_id IS NOT NULL)
  UNION ALL SELECT 'crew', coalesce(CAST(crew_id AS VARCHAR), 'NULL'), 'NOT_NULL' FROM cs WHERE nullif(crew_name, '') IS NULL
  UNION ALL SELECT 'crew', coalesce(CAST(crew_id AS VARCHAR), 'NULL'), 'PRIMARY_KEY' FROM cs WHERE crew_id IS NULL OR k > 1
  UNION ALL SELECT 'crew', coalesce(CAST(crew_id AS VARCHAR), 'NULL'), 'LENGTH' FROM cs WHERE strlen(crew_name) > 100 OR strlen(shift) > 20
  UNION ALL SELECT 'public_holidays', coalesce(CAST(holiday_date AS VARCHAR), 'NULL'), 'PRIMARY_KEY' FROM hs WHERE holiday_date IS NULL OR k > 1
  UNION ALL SELECT 'public_holidays', coalesce(CAST(holiday_date AS VARCHAR), 'NULL'), 'LENGTH' FROM hs WHERE strlen(description) > 200)
