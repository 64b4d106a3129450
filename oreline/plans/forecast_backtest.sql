-- The forecast as issued on each day 2025-10-01 .. 2025-11-15 from rows dated before it, beside actuals.
WITH days AS (SELECT CAST(x AS DATE) AS issue_date
              FROM generate_series(DATE '2025-10-01', DATE '2025-11-15', INTERVAL 1 DAY) g(x)),
r AS (SELECT d.issue_date, p.site_id, p.total_tonnes,
             row_number() OVER (PARTITION BY d.issue_date, p.site_id ORDER BY p.report_date DESC) AS i
      FROM days d JOIN production_daily p ON p.report_date < d.issue_date),
k AS (SELECT * FROM r WHERE i <= 14),
n AS (SELECT issue_date, site_id, count(*) AS n, count(total_tonnes) AS nn FROM k GROUP BY 1, 2),
w AS (SELECT k.issue_date, k.site_id, n.n, n.nn,
             CAST(sum(k.total_tonnes * (n.n - k.i + 1)) * 1000 AS HUGEINT) AS ws
      FROM k JOIN n USING (issue_date, site_id) GROUP BY 1, 2, 3, 4),
v AS (SELECT issue_date, site_id,
             CASE WHEN nn < n THEN NULL
                  ELSE CAST(CAST(sign(ws) * ((2 * abs(ws) + n * (n + 1) // 2) // (n * (n + 1))) AS DECIMAL(20,0))
                            * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(14,3)) END AS predicted_tonnes
      FROM w)
SELECT v.issue_date, v.site_id, CAST(v.issue_date + CAST(h.range AS INTEGER) AS DATE) AS forecast_date,
       v.predicted_tonnes, CAST(a.total_tonnes AS DECIMAL(14,3)) AS actual
FROM v CROSS JOIN range(1, 8) h
LEFT JOIN production_daily a ON a.site_id = v.site_id AND a.report_date = v.issue_date + CAST(h.range AS INTEGER)
