-- Insert-time scoring at one clock: each mean covers in-window events with ids up to the event's.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE quantity_tonnes IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN event_time >= TIMESTAMP '2025-11-08 00:00:00' THEN quantity_tonnes END)
                  OVER (PARTITION BY site_id ORDER BY event_id ROWS UNBOUNDED PRECEDING) AS s,
                count(CASE WHEN event_time >= TIMESTAMP '2025-11-08 00:00:00' THEN quantity_tonnes END)
                  OVER (PARTITION BY site_id ORDER BY event_id ROWS UNBOUNDED PRECEDING) AS n
      FROM e),
f AS (SELECT * FROM r WHERE s > 0 AND 10 * abs(quantity_tonnes * n - s) > 3 * s),
g AS (SELECT *, (2 * CAST(abs(quantity_tonnes * n - s) * 1000 AS HUGEINT) * 10000 + CAST(s * 1000 AS HUGEINT)) // (2 * CAST(s * 1000 AS HUGEINT)) AS p FROM f)
SELECT event_id, site_id, CAST(quantity_tonnes AS DECIMAL(12,3)) AS quantity_tonnes,
       CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS mean_tonnes,
       CAST(abs(quantity_tonnes * n - s) AS DOUBLE) * 100.0 / CAST(s AS DOUBLE) AS deviation_pct,
       'VOLUME_DEVIATION' AS anomaly_type,
       'Deviation ' || CASE WHEN p >= 10000 THEN '######'
                            ELSE lpad(CAST(p // 100 AS VARCHAR) || '.' || lpad(CAST(p % 100 AS VARCHAR), 2, '0'), 6, ' ')
                       END || '% from 7-day avg' AS details,
       TIMESTAMP '2025-11-15 12:00:00' AS log_time FROM g
