-- Tonnes per site and folded material since midnight 2025-10-16, with each material's share in percent.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time >= TIMESTAMP '2025-10-16 00:00:00'),
m AS (SELECT site_id, nullif(trim(regexp_replace(lower(material_type), '[\s\x{00A0}]+', ' ', 'g')), '') AS material,
             count(*) AS events, sum(quantity_tonnes) AS tonnes
      FROM e GROUP BY 1, 2),
t AS (SELECT *, sum(tonnes) OVER (PARTITION BY site_id) AS site_total FROM m)
SELECT site_id, material, events, CAST(tonnes AS DECIMAL(22,3)) AS tonnes,
       CASE WHEN site_total > 0 THEN
         CAST(CAST(sign(tonnes) * ((2 * abs(CAST(tonnes * 1000 AS HUGEINT)) * 10000 + CAST(site_total * 1000 AS HUGEINT))
                                   // (2 * CAST(site_total * 1000 AS HUGEINT))) AS DECIMAL(20,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS share_pct
FROM t
