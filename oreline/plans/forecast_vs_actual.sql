-- Site 1's stored forecasts beside the stored actuals.
SELECT f.forecast_date, CAST(f.predicted_tonnes AS DECIMAL(14,3)) AS predicted_tonnes,
       CAST(d.total_tonnes AS DECIMAL(14,3)) AS actual
FROM forecast_7day f
LEFT JOIN production_daily d ON d.site_id = f.site_id AND d.report_date = f.forecast_date
WHERE f.site_id = 1
