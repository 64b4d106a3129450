-- Stored summary rows that disagree with a rebuild, or exist on one side only.
WITH fresh AS (
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time IS NOT NULL),
s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100),
p AS (SELECT CAST(e.event_time AS DATE) AS report_date, e.site_id, e.quantity_tonnes, s.assay_grade
      FROM e LEFT JOIN s ON s.event_id = e.event_id),
g AS (SELECT report_date, site_id, coalesce(sum(quantity_tonnes), 0) AS t,
             CAST(sum(assay_grade) * 10000 AS HUGEINT) AS gs, count(assay_grade) AS gn
      FROM p WHERE true GROUP BY report_date, site_id)
SELECT report_date, site_id, CAST(t AS DECIMAL(14,3)) AS total_tonnes,
       CASE WHEN gn = 0 THEN CAST(0 AS DECIMAL(6,4))
            ELSE CAST(CAST((2 * gs + gn) // (2 * gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4))
       END AS avg_grade,
       TIMESTAMP '2025-11-15 12:00:00' AS created_at
FROM g
)
SELECT coalesce(d.report_date, f.report_date) AS report_date, coalesce(d.site_id, f.site_id) AS site_id,
       CASE WHEN d.site_id IS NULL AND d.report_date IS NULL THEN 'MISSING'
            WHEN f.report_date IS NULL THEN 'EXTRA' ELSE 'CHANGED' END AS status,
       CAST(d.total_tonnes AS DECIMAL(14,3)) AS stored_total, f.total_tonnes AS fresh_total,
       CAST(d.avg_grade AS DECIMAL(6,4)) AS stored_grade, f.avg_grade AS fresh_grade
FROM production_daily d FULL OUTER JOIN fresh f ON d.report_date = f.report_date AND d.site_id = f.site_id
WHERE f.report_date IS NULL OR (d.report_date IS NULL AND d.site_id IS NULL)
   OR d.total_tonnes IS DISTINCT FROM f.total_tonnes OR d.avg_grade IS DISTINCT FROM f.avg_grade
