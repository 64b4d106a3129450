-- Dense event ids above the largest stored id in (submitted_at, request_seq) order.
WITH r AS (SELECT DISTINCT request_seq, submitted_at FROM extraction_request)
SELECT request_seq,
       (SELECT max(event_id) FROM extraction_event)
         + row_number() OVER (ORDER BY submitted_at NULLS FIRST, request_seq) AS event_id
FROM r
