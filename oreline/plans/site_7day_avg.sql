-- Mean tonnes per event since midnight 2025-11-08 (clock 2025-11-15 12:00), per site.
WITH e AS (SELECT DISTINCT * FROM extraction_event),
w AS (SELECT site_id, count(quantity_tonnes) AS n, sum(quantity_tonnes) AS s
      FROM e WHERE event_time >= TIMESTAMP '2025-11-08 00:00:00' GROUP BY site_id)
SELECT m.site_id, CAST(coalesce(w.n, 0) AS BIGINT) AS events,
       CAST(coalesce(w.s, 0) AS DECIMAL(22,3)) AS tonnes_sum,
       CASE WHEN coalesce(w.n, 0) > 0 THEN CAST(w.s AS DOUBLE) / CAST(w.n AS DOUBLE) ELSE 0.0 END AS avg_tonnes
FROM (SELECT DISTINCT site_id FROM mine_site) m LEFT JOIN w USING (site_id)
