-- Mean assay grade per site and folded material since midnight 2025-10-16, samples counted as in the daily summary.
WITH e AS (SELECT DISTINCT event_id, site_id, event_time, material_type FROM extraction_event
           WHERE event_time >= TIMESTAMP '2025-10-16 00:00:00'),
s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100),
g AS (SELECT event_id, count(*) AS k, sum(assay_grade) AS gs, count(assay_grade) AS gn FROM s GROUP BY event_id),
m AS (SELECT e.site_id, nullif(trim(regexp_replace(lower(e.material_type), '[\s\x{00A0}]+', ' ', 'g')), '') AS material,
             count(*) AS events, coalesce(sum(g.k), 0) AS samples,
             CAST(sum(g.gs) * 10000 AS HUGEINT) AS gs, coalesce(sum(g.gn), 0) AS gn
      FROM e LEFT JOIN g USING (event_id) GROUP BY 1, 2)
SELECT site_id, material, events, CAST(samples AS BIGINT) AS samples,
       CASE WHEN gn > 0 THEN CAST(CAST((2 * gs + gn) // (2 * gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4)) END AS avg_grade
FROM m
