-- Stored tonnes per site since 2025-10-16.
SELECT site_id, CAST(sum(total_tonnes) AS DECIMAL(24,3)) AS total_30d
FROM production_daily WHERE report_date >= DATE '2025-10-16' GROUP BY site_id
