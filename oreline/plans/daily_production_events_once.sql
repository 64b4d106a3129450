-- Yesterday's summary with each event's tonnes counted once; grades over all samples.
WITH e AS (SELECT DISTINCT * FROM extraction_event
           WHERE event_time IS NOT NULL AND CAST(event_time AS DATE) = DATE '2025-11-14'),
s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100),
tt AS (SELECT CAST(event_time AS DATE) AS report_date, site_id, coalesce(sum(quantity_tonnes), 0) AS t
       FROM e GROUP BY 1, 2),
gg AS (SELECT CAST(e.event_time AS DATE) AS report_date, e.site_id,
              CAST(sum(s.assay_grade) * 10000 AS HUGEINT) AS gs, count(s.assay_grade) AS gn
       FROM e JOIN s ON s.event_id = e.event_id GROUP BY 1, 2)
SELECT tt.report_date, tt.site_id, CAST(tt.t AS DECIMAL(14,3)) AS total_tonnes,
       CASE WHEN coalesce(gg.gn, 0) = 0 THEN CAST(0 AS DECIMAL(6,4))
            ELSE CAST(CAST((2 * gg.gs + gg.gn) // (2 * gg.gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4))
       END AS avg_grade,
       TIMESTAMP '2025-11-15 12:00:00' AS created_at
FROM tt LEFT JOIN gg USING (report_date, site_id)
