-- Rebuild 2025-11-14, then forecast every site with history and publish at 2025-11-15 12:00.
WITH fresh AS (
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time IS NOT NULL),
s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100),
p AS (SELECT CAST(e.event_time AS DATE) AS report_date, e.site_id, e.quantity_tonnes, s.assay_grade
      FROM e LEFT JOIN s ON s.event_id = e.event_id),
g AS (SELECT report_date, site_id, coalesce(sum(quantity_tonnes), 0) AS t,
             CAST(sum(assay_grade) * 10000 AS HUGEINT) AS gs, count(assay_grade) AS gn
      FROM p WHERE report_date = DATE '2025-11-14' GROUP BY report_date, site_id)
SELECT report_date, site_id, CAST(t AS DECIMAL(14,3)) AS total_tonnes,
       CASE WHEN gn = 0 THEN CAST(0 AS DECIMAL(6,4))
            ELSE CAST(CAST((2 * gs + gn) // (2 * gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4))
       END AS avg_grade,
       TIMESTAMP '2025-11-15 12:00:00' AS created_at
FROM g
),
summary AS (SELECT report_date, site_id, total_tonnes FROM production_daily
            WHERE report_date <> DATE '2025-11-14' OR report_date IS NULL
            UNION ALL SELECT report_date, site_id, total_tonnes FROM fresh),
r AS (SELECT site_id, total_tonnes,
                  row_number() OVER (PARTITION BY site_id ORDER BY report_date DESC) AS i
           FROM summary),
k AS (SELECT * FROM r WHERE i <= 14),
n AS (SELECT site_id, count(*) AS n, count(total_tonnes) AS nn FROM k GROUP BY site_id),
w AS (SELECT k.site_id, n.n, n.nn, CAST(sum(k.total_tonnes * (n.n - k.i + 1)) * 1000 AS HUGEINT) AS ws
      FROM k JOIN n USING (site_id) GROUP BY k.site_id, n.n, n.nn),
v AS (SELECT site_id,
             CASE WHEN nn < n THEN NULL
                  ELSE CAST(CAST(sign(ws) * ((2 * abs(ws) + n * (n + 1) // 2) // (n * (n + 1))) AS DECIMAL(20,0))
                            * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(14,3)) END AS predicted_tonnes
      FROM w)
SELECT forecast_date, site_id, predicted_tonnes, prediction_generated_at FROM forecast_7day
WHERE site_id NOT IN (SELECT DISTINCT site_id FROM summary WHERE site_id IS NOT NULL)
   OR forecast_date <= DATE '2025-11-15' OR site_id IS NULL
UNION ALL
SELECT CAST(DATE '2025-11-15' + CAST(d.range AS INTEGER) AS DATE) AS forecast_date, v.site_id,
       v.predicted_tonnes, TIMESTAMP '2025-11-15 12:00:00' AS prediction_generated_at
FROM v, range(1, 8) d
