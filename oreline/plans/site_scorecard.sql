-- One row per site: 30-day stored tonnes, 7-day mean, recent volume anomalies, tomorrow's forecast.
WITH e AS (SELECT DISTINCT * FROM extraction_event),
w AS (SELECT site_id, count(quantity_tonnes) AS n, sum(quantity_tonnes) AS s
      FROM e WHERE event_time >= TIMESTAMP '2025-11-08 00:00:00' GROUP BY site_id),
t AS (SELECT site_id, sum(total_tonnes) AS total_30d FROM production_daily
      WHERE report_date >= DATE '2025-10-16' GROUP BY site_id),
a AS (SELECT e.site_id, count(*) AS anomalies_30d
      FROM anomaly_log l JOIN (SELECT DISTINCT event_id, site_id FROM e) e ON e.event_id = l.event_id
      WHERE l.anomaly_type = 'VOLUME_DEVIATION' AND l.log_time >= TIMESTAMP '2025-10-16 12:00:00'
      GROUP BY e.site_id),
f AS (SELECT site_id, predicted_tonnes FROM forecast_7day WHERE forecast_date = DATE '2025-11-16')
SELECT m.site_id, m.site_name, CAST(t.total_30d AS DECIMAL(24,3)) AS total_30d,
       CASE WHEN coalesce(w.n, 0) > 0 THEN CAST(w.s AS DOUBLE) / CAST(w.n AS DOUBLE) ELSE 0.0 END AS avg_7d,
       CAST(coalesce(a.anomalies_30d, 0) AS BIGINT) AS anomalies_30d,
       CAST(f.predicted_tonnes AS DECIMAL(14,3)) AS next_forecast
FROM mine_site m LEFT JOIN t USING (site_id) LEFT JOIN w USING (site_id)
LEFT JOIN a USING (site_id) LEFT JOIN f USING (site_id)
