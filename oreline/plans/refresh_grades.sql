-- Stored summary with the mean grade recomputed on site-days the samples touch.
WITH e AS (SELECT DISTINCT event_id, site_id, event_time FROM extraction_event WHERE event_time IS NOT NULL),
s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100),
g AS (SELECT CAST(e.event_time AS DATE) AS report_date, e.site_id,
             CAST(sum(s.assay_grade) * 10000 AS HUGEINT) AS gs, count(s.assay_grade) AS gn
      FROM s JOIN e ON e.event_id = s.event_id GROUP BY 1, 2)
SELECT d.report_date, d.site_id, d.total_tonnes,
       CASE WHEN g.report_date IS NULL THEN d.avg_grade
            WHEN g.gn = 0 THEN CAST(0 AS DECIMAL(6,4))
            ELSE CAST(CAST((2 * g.gs + g.gn) // (2 * g.gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4))
       END AS avg_grade,
       d.created_at
FROM production_daily d LEFT JOIN g USING (report_date, site_id)
