-- Samples received more than 72 hours after their event, per lab and week, with the stored summary days they changed.
WITH e AS (SELECT DISTINCT * FROM extraction_event), s AS (SELECT DISTINCT * FROM lab_sample),
l AS (SELECT nullif(trim(regexp_replace(lower(lab_technician), '[\s\x{00A0}]+', ' ', 'g')), '') AS lab,
             CAST(date_trunc('week', received_time) AS DATE) AS week_start, p.report_date, p.site_id, s.assay_grade BETWEEN 0 AND 100 AS counts
      FROM s JOIN e USING (event_id) LEFT JOIN production_daily p ON p.report_date = CAST(e.event_time AS DATE) AND p.site_id = e.site_id
      WHERE s.received_time > e.event_time + INTERVAL 72 HOURS)
SELECT lab, week_start, count(*) AS late_samples, count(DISTINCT (report_date, site_id)) FILTER (counts AND report_date IS NOT NULL) AS changed_rows,
       coalesce(list_sort(list(DISTINCT report_date) FILTER (counts AND report_date IS NOT NULL)), []) AS changed_days
FROM l GROUP BY lab, week_start
