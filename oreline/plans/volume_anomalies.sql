-- Stored events deviating more than 30% from the site's mean since midnight 2025-11-08.
WITH e AS (SELECT DISTINCT * FROM extraction_event),
m AS (SELECT site_id, sum(quantity_tonnes) AS s, count(quantity_tonnes) AS n FROM e
      WHERE event_time >= TIMESTAMP '2025-11-08 00:00:00' GROUP BY site_id),
f AS (SELECT e.event_id, e.site_id, e.quantity_tonnes, m.s, m.n FROM e JOIN m USING (site_id)
      WHERE e.quantity_tonnes IS NOT NULL AND m.s > 0 AND 10 * abs(e.quantity_tonnes * m.n - m.s) > 3 * m.s),
g AS (SELECT *, (2 * CAST(abs(quantity_tonnes * n - s) * 1000 AS HUGEINT) * 10000 + CAST(s * 1000 AS HUGEINT)) // (2 * CAST(s * 1000 AS HUGEINT)) AS p FROM f)
SELECT event_id, site_id, CAST(quantity_tonnes AS DECIMAL(12,3)) AS quantity_tonnes,
       CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS mean_tonnes,
       CAST(abs(quantity_tonnes * n - s) AS DOUBLE) * 100.0 / CAST(s AS DOUBLE) AS deviation_pct,
       'VOLUME_DEVIATION' AS anomaly_type,
       'Deviation ' || CASE WHEN p >= 10000 THEN '######'
                            ELSE lpad(CAST(p // 100 AS VARCHAR) || '.' || lpad(CAST(p % 100 AS VARCHAR), 2, '0'), 6, ' ')
                       END || '% from 7-day avg' AS details,
       TIMESTAMP '2025-11-15 12:00:00' AS log_time FROM g
