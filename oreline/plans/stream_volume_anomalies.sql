-- Events scored in arrival (id) order against events arrived no later dated on or after date(event) - 7.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE quantity_tonnes IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT a.event_id, a.site_id, a.quantity_tonnes, a.event_time, sum(b.quantity_tonnes) AS s, count(*) AS n
      FROM e a JOIN e b ON b.site_id = a.site_id AND b.event_id <= a.event_id
       AND CAST(b.event_time AS DATE) >= CAST(a.event_time AS DATE) - 7
      GROUP BY a.event_id, a.site_id, a.quantity_tonnes, a.event_time),
f AS (SELECT * FROM r WHERE s > 0 AND 10 * abs(quantity_tonnes * n - s) > 3 * s),
g AS (SELECT *, (2 * CAST(abs(quantity_tonnes * n - s) * 1000 AS HUGEINT) * 10000 + CAST(s * 1000 AS HUGEINT))
               // (2 * CAST(s * 1000 AS HUGEINT)) AS p FROM f)
SELECT event_id, site_id, CAST(quantity_tonnes AS DECIMAL(12,3)) AS quantity_tonnes,
       CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS mean_tonnes,
       CAST(abs(quantity_tonnes * n - s) AS DOUBLE) * 100.0 / CAST(s AS DOUBLE) AS deviation_pct,
       'VOLUME_DEVIATION' AS anomaly_type,
       'Deviation ' || CASE WHEN p >= 10000 THEN '######'
                            ELSE lpad(CAST(p // 100 AS VARCHAR) || '.' || lpad(CAST(p % 100 AS VARCHAR), 2, '0'), 6, ' ')
                       END || '% from 7-day avg' AS details,
       event_time AS log_time
FROM g
