-- Offending keys per (table, rule): request, event and sample rules, references and primary keys.
WITH vr AS (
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
),
ve AS (
WITH e AS (SELECT DISTINCT * FROM extraction_event)
SELECT DISTINCT event_id, rule FROM (
  SELECT event_id, 'NULL_SITE' AS rule FROM e WHERE site_id IS NULL
  UNION ALL SELECT event_id, 'NULL_EQUIPMENT' FROM e WHERE equip_id IS NULL
  UNION ALL SELECT event_id, 'NULL_CREW' FROM e WHERE crew_id IS NULL
  UNION ALL SELECT event_id, 'NEGATIVE_QUANTITY' FROM e WHERE quantity_tonnes < 0
  UNION ALL SELECT event_id, 'LONG_MATERIAL' FROM e WHERE strlen(material_type) > 50
  UNION ALL SELECT event_id, 'LONG_RECORDER' FROM e WHERE strlen(recorded_by) > 100)
),
vs AS (
WITH s AS (SELECT DISTINCT * FROM lab_sample)
SELECT DISTINCT sample_id, rule FROM (
  SELECT sample_id, 'NULL_EVENT' AS rule FROM s WHERE event_id IS NULL
  UNION ALL SELECT sample_id, 'GRADE_RANGE' FROM s WHERE assay_grade < 0 OR assay_grade > 100
  UNION ALL SELECT sample_id, 'LONG_TECHNICIAN' FROM s WHERE strlen(lab_technician) > 100)
),
fk AS (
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
),
pk AS (
SELECT table_name, key_value, problem, CAST(rows AS BIGINT) AS rows, CAST(versions AS BIGINT) AS versions FROM (
  SELECT 'mine_site' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(site_id AS VARCHAR), 'NULL') AS k, CASE WHEN site_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM mine_site GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'equipment' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(equip_id AS VARCHAR), 'NULL') AS k, CASE WHEN equip_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM equipment GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'crew' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(crew_id AS VARCHAR), 'NULL') AS k, CASE WHEN crew_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM crew GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'public_holidays' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(holiday_date AS VARCHAR), 'NULL') AS k, CASE WHEN holiday_date IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM public_holidays GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'extraction_event' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(event_id AS VARCHAR), 'NULL') AS k, CASE WHEN event_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM extraction_event GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'lab_sample' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(sample_id AS VARCHAR), 'NULL') AS k, CASE WHEN sample_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM lab_sample GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'anomaly_log' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(log_id AS VARCHAR), 'NULL') AS k, CASE WHEN log_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM anomaly_log GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'production_daily' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(report_date AS VARCHAR), 'NULL') || '|' || coalesce(CAST(site_id AS VARCHAR), 'NULL') AS k, CASE WHEN report_date IS NULL OR site_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM production_daily GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
  UNION ALL
  SELECT 'forecast_7day' AS table_name, k AS key_value,
         CASE WHEN max(nk) = 1 THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS problem,
         sum(c) AS rows, count(*) AS versions
  FROM (SELECT coalesce(CAST(forecast_date AS VARCHAR), 'NULL') || '|' || coalesce(CAST(site_id AS VARCHAR), 'NULL') AS k, CASE WHEN forecast_date IS NULL OR site_id IS NULL THEN 1 ELSE 0 END AS nk, count(*) AS c , * FROM forecast_7day GROUP BY ALL) g
  GROUP BY k HAVING sum(c) > 1 OR max(nk) = 1
)
)
SELECT 'extraction_request' AS table_name, rule, count(DISTINCT request_seq) AS rows FROM vr GROUP BY rule
UNION ALL SELECT 'extraction_event', rule, count(DISTINCT event_id) FROM ve GROUP BY rule
UNION ALL SELECT 'lab_sample', rule, count(DISTINCT sample_id) FROM vs GROUP BY rule
UNION ALL SELECT child_table, 'FK_' || upper(child_column), count(DISTINCT child_key) FROM fk GROUP BY 1, 2
UNION ALL SELECT table_name, problem, count(DISTINCT key_value) FROM pk GROUP BY 1, 2
