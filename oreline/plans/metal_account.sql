-- Tonnes extracted and assayed, and dry metal contained, per month, site and material.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time IS NOT NULL AND quantity_tonnes IS NOT NULL),
s AS (SELECT event_id, avg(CAST(assay_grade AS DOUBLE)) AS g, avg(CAST(moisture_pct AS DOUBLE)) AS m
      FROM (SELECT DISTINCT * FROM lab_sample) WHERE assay_grade BETWEEN 0 AND 100 AND moisture_pct BETWEEN 0 AND 100 GROUP BY event_id)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, site_id,
       nullif(trim(regexp_replace(lower(material_type), '[\s\x{00A0}]+', ' ', 'g')), '') AS material,
       CAST(sum(quantity_tonnes) AS DECIMAL(22,3)) AS total_tonnes,
       CAST(coalesce(sum(quantity_tonnes) FILTER (g IS NOT NULL), 0) AS DECIMAL(22,3)) AS assayed_tonnes,
       coalesce(sum(CAST(quantity_tonnes AS DOUBLE) * (1 - m / 100) * g / 100), 0) AS metal_tonnes
FROM e LEFT JOIN s USING (event_id) GROUP BY ALL
