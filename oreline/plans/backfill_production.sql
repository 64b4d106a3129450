-- Summary for 2025-10-16 through 2025-11-15.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time IS NOT NULL),
s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100),
p AS (SELECT CAST(e.event_time AS DATE) AS report_date, e.site_id, e.quantity_tonnes, s.assay_grade
      FROM e LEFT JOIN s ON s.event_id = e.event_id),
g AS (SELECT report_date, site_id, coalesce(sum(quantity_tonnes), 0) AS t,
             CAST(sum(assay_grade) * 10000 AS HUGEINT) AS gs, count(assay_grade) AS gn
      FROM p WHERE report_date BETWEEN DATE '2025-10-16' AND DATE '2025-11-15' GROUP BY report_date, site_id)
SELECT report_date, site_id, CAST(t AS DECIMAL(14,3)) AS total_tonnes,
       CASE WHEN gn = 0 THEN CAST(0 AS DECIMAL(6,4))
            ELSE CAST(CAST((2 * gs + gn) // (2 * gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4))
       END AS avg_grade,
       TIMESTAMP '2025-11-15 12:00:00' AS created_at
FROM g
