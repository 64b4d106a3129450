-- One audit entry per extraction call that reached the change calendar.
WITH r AS (SELECT DISTINCT * FROM extraction_request),
h AS (SELECT DISTINCT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL),
j AS (SELECT r.*,
             submitted_at IS NULL OR isodow(submitted_at) < 6 OR h.holiday_date IS NOT NULL AS closed,
             site_id IN (SELECT site_id FROM mine_site) AND equip_id IN (SELECT equip_id FROM equipment)
               AND crew_id IN (SELECT crew_id FROM crew)
               AND (quantity_tonnes IS NULL OR TRY_CAST(quantity_tonnes AS DECIMAL(12,3)) IS NOT NULL)
               AND coalesce(strlen(nullif(material_type, '')), 0) <= 50
               AND coalesce(strlen(nullif(recorded_by, '')), 0) <= 100 AS fits
      FROM r LEFT JOIN h ON h.holiday_date = CAST(r.submitted_at AS DATE)
      WHERE quantity_tonnes IS NULL OR quantity_tonnes >= 0),
e AS (SELECT * FROM j WHERE closed OR coalesce(fits, false))
SELECT request_seq, 3999 + row_number() OVER (ORDER BY submitted_at, request_seq) AS audit_id,
       CAST(date_trunc('second', submitted_at) AS TIMESTAMP) AS audit_time, 'svc_ingest' AS username,
       CASE WHEN closed THEN 'BATCH_CHECK' ELSE 'DML' END AS operation, 'EXTRACTION_EVENT' AS table_name,
       CASE WHEN closed THEN NULL ELSE 'rows=1' END AS row_id,
       CASE WHEN closed THEN 'DENIED' ELSE 'ALLOWED' END AS status,
       CASE WHEN closed THEN 'DML operations are not allowed today (weekday/holiday)'
            ELSE 'DML operation completed successfully' END AS details
FROM e
