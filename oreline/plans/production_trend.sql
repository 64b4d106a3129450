-- Stored tonnes per (day, site) since 2025-10-16.
SELECT report_date, site_id, CAST(sum(total_tonnes) AS DECIMAL(24,3)) AS total
FROM production_daily WHERE report_date >= DATE '2025-10-16' GROUP BY report_date, site_id
