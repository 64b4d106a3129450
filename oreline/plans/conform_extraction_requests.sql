-- Requests in the stored event shape: times cut to seconds, tonnes rounded to 3 places, empty text NULL.
SELECT request_seq, CAST(date_trunc('second', submitted_at) AS TIMESTAMP) AS submitted_at,
       site_id, equip_id, crew_id, CAST(date_trunc('second', event_time) AS TIMESTAMP) AS event_time,
       TRY_CAST(quantity_tonnes AS DECIMAL(12,3)) AS quantity_tonnes,
       nullif(material_type, '') AS material_type, nullif(recorded_by, '') AS recorded_by,
       CASE WHEN quantity_tonnes IS NOT NULL AND TRY_CAST(quantity_tonnes AS DECIMAL(12,3)) IS NULL
            THEN ['quantity_tonnes'] ELSE CAST([] AS VARCHAR[]) END AS conform_errors
FROM extraction_request
