-- Lab samples judged once each: unknown event, grade range, technician length; event day and site if accepted.
WITH s AS (SELECT DISTINCT * FROM lab_sample),
e AS (SELECT DISTINCT event_id, site_id, event_time FROM extraction_event),
j AS (SELECT s.sample_id, e.site_id, CAST(e.event_time AS DATE) AS event_date,
             CASE WHEN e.event_id IS NULL THEN 'UNKNOWN_EVENT'
                  WHEN s.assay_grade < 0 OR s.assay_grade > 100 THEN 'GRADE_RANGE'
                  WHEN strlen(s.lab_technician) > 100 THEN 'TOO_LONG' END AS reason
      FROM s LEFT JOIN e ON e.event_id = s.event_id)
SELECT sample_id, CASE WHEN reason IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS status, reason,
       CASE WHEN reason IS NULL THEN event_date END AS event_date,
       CASE WHEN reason IS NULL THEN site_id END AS site_id
FROM j
