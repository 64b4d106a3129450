-- Weighted mean of each site's newest <= 14 stored totals, half up to 3 places, for 2025-11-16 .. 2025-11-22.
WITH r AS (SELECT site_id, total_tonnes,
                  row_number() OVER (PARTITION BY site_id ORDER BY report_date DESC) AS i
           FROM production_daily),
k AS (SELECT * FROM r WHERE i <= 14),
n AS (SELECT site_id, count(*) AS n, count(total_tonnes) AS nn FROM k GROUP BY site_id),
w AS (SELECT k.site_id, n.n, n.nn, CAST(sum(k.total_tonnes * (n.n - k.i + 1)) * 1000 AS HUGEINT) AS ws
      FROM k JOIN n USING (site_id) GROUP BY k.site_id, n.n, n.nn),
v AS (SELECT site_id,
             CASE WHEN nn < n THEN NULL
                  ELSE CAST(CAST(sign(ws) * ((2 * abs(ws) + n * (n + 1) // 2) // (n * (n + 1))) AS DECIMAL(20,0))
                            * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(14,3)) END AS predicted_tonnes
      FROM w)
SELECT CAST(DATE '2025-11-15' + CAST(d.range AS INTEGER) AS DATE) AS forecast_date, v.site_id,
       v.predicted_tonnes, TIMESTAMP '2025-11-15 12:00:00' AS prediction_generated_at
FROM v, range(1, 8) d
