-- Loaded rows alone make 31 daily summaries, and these alone the forecasts.
WITH broken AS (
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
    UNION ALL SELECT 'public_holidays', coalesce(CAST(holiday_date AS VARCHAR), 'NULL'), 'LENGTH' FROM hs WHERE strlen(description) > 200)),
site AS (SELECT DISTINCT site_id FROM mine_site WHERE site_id IS NOT NULL
         AND CAST(site_id AS VARCHAR) NOT IN (SELECT row_key FROM broken WHERE table_name = 'mine_site')),
machine AS (SELECT equip_id FROM equipment WHERE equip_id IS NOT NULL AND site_id IN (SELECT site_id FROM site)
            AND CAST(equip_id AS VARCHAR) NOT IN (SELECT row_key FROM broken WHERE table_name = 'equipment')),
team AS (SELECT crew_id FROM crew WHERE crew_id IS NOT NULL
         AND CAST(crew_id AS VARCHAR) NOT IN (SELECT row_key FROM broken WHERE table_name = 'crew')),
e AS (SELECT DISTINCT * FROM extraction_event
      WHERE site_id IN (SELECT site_id FROM site) AND equip_id IN (SELECT equip_id FROM machine) AND crew_id IN (SELECT crew_id FROM team)
        AND (quantity_tonnes IS NULL OR quantity_tonnes >= 0)
        AND coalesce(strlen(material_type), 0) <= 50 AND coalesce(strlen(recorded_by), 0) <= 100),
s AS (SELECT DISTINCT * FROM lab_sample
      WHERE (assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100) AND coalesce(strlen(lab_technician), 0) <= 100),
g AS (SELECT CAST(e.event_time AS DATE) AS day, e.site_id, coalesce(sum(e.quantity_tonnes), 0) AS t,
             CAST(sum(s.assay_grade) * 10000 AS HUGEINT) AS gs, count(s.assay_grade) AS gn
      FROM e LEFT JOIN s ON s.event_id = e.event_id
      WHERE CAST(e.event_time AS DATE) BETWEEN DATE '2025-10-16' AND DATE '2025-11-15' GROUP BY 1, 2),
k AS (SELECT * FROM (SELECT site_id, t, row_number() OVER (PARTITION BY site_id ORDER BY day DESC) AS i FROM g) WHERE i <= 14),
n AS (SELECT site_id, count(*) AS n FROM k GROUP BY site_id),
w AS (SELECT k.site_id, n.n, CAST(sum(k.t * (n.n - k.i + 1)) * 1000 AS HUGEINT) AS ws FROM k JOIN n USING (site_id) GROUP BY ALL)
SELECT day, site_id, CAST(t AS DECIMAL(14,3)) AS total_tonnes,
       CASE WHEN gn = 0 THEN CAST(0 AS DECIMAL(6,4))
            ELSE CAST(CAST((2 * gs + gn) // (2 * gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4)) END AS avg_grade,
       CAST(NULL AS DECIMAL(14,3)) AS predicted_tonnes
FROM g
UNION ALL
SELECT DATE '2025-11-15' + CAST(d.range AS INTEGER), site_id, NULL, NULL,
       CAST(CAST((2 * ws + n * (n + 1) // 2) // (n * (n + 1)) AS DECIMAL(20,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(14,3))
FROM w, range(1, 8) d
