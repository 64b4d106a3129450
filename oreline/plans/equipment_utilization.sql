-- Thirty-day tonnes per machine against capacity * 30, percent rounded half up to 2 places.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time >= TIMESTAMP '2025-10-16 00:00:00'),
t AS (SELECT equip_id, sum(quantity_tonnes) AS total_30d FROM e GROUP BY equip_id),
j AS (SELECT q.equip_id, q.equip_name, t.total_30d, q.capacity_tonnes,
             CAST(t.total_30d * 1000 AS HUGEINT) AS n,
             CAST(coalesce(q.capacity_tonnes, 1) * 1000 AS HUGEINT) * 30 AS d
      FROM t JOIN equipment q USING (equip_id))
SELECT equip_id, equip_name, CAST(total_30d AS DECIMAL(22,3)) AS total_30d,
       CAST(capacity_tonnes AS DECIMAL(12,3)) AS capacity_tonnes,
       CASE WHEN d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * ((2 * abs(n) * 10000 + d) // (2 * d)) AS DECIMAL(20,0))
                      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) END AS est_util_pct
FROM j
