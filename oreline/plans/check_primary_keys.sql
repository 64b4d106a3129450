-- NULL and repeated primary keys per table, with rows and distinct versions.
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
