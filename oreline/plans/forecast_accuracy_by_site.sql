-- Forecast error per site over stored (forecast, actual) pairs.
SELECT f.site_id, count(*) AS pairs,
       avg(CAST(abs(f.predicted_tonnes - d.total_tonnes) AS DOUBLE)) AS mean_abs_error,
       avg(CAST(f.predicted_tonnes - d.total_tonnes AS DOUBLE)) AS bias,
       avg(CASE WHEN d.total_tonnes > 0 THEN CAST(abs(f.predicted_tonnes - d.total_tonnes) AS DOUBLE)
                / CAST(d.total_tonnes AS DOUBLE) * 100.0 END) AS mean_abs_pct_error
FROM forecast_7day f
JOIN production_daily d ON d.site_id = f.site_id AND d.report_date = f.forecast_date
WHERE f.predicted_tonnes IS NOT NULL AND d.total_tonnes IS NOT NULL
GROUP BY f.site_id
