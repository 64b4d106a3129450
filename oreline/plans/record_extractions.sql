-- Extraction calls judged in order; accepted calls numbered and scored against the arrival-time mean
-- (brute force: stored events plus earlier accepted calls with event date >= submission date - 7).
WITH r AS (SELECT DISTINCT * FROM extraction_request),
h AS (SELECT DISTINCT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL),
j AS (SELECT r.request_seq, r.submitted_at, r.site_id,
             CAST(date_trunc('second', r.event_time) AS TIMESTAMP) AS event_time,
             TRY_CAST(r.quantity_tonnes AS DECIMAL(12,3)) AS q,
             CASE WHEN r.quantity_tonnes < 0 THEN 'NEGATIVE_QUANTITY'
                  WHEN r.submitted_at IS NULL OR isodow(r.submitted_at) < 6 OR h.holiday_date IS NOT NULL THEN 'GATE_CLOSED'
                  WHEN NOT coalesce(r.site_id IN (SELECT site_id FROM mine_site)
                                    AND r.equip_id IN (SELECT equip_id FROM equipment)
                                    AND r.crew_id IN (SELECT crew_id FROM crew), false)
                       OR (r.quantity_tonnes IS NOT NULL AND TRY_CAST(r.quantity_tonnes AS DECIMAL(12,3)) IS NULL)
                       OR coalesce(strlen(nullif(r.material_type, '')), 0) > 50
                       OR coalesce(strlen(nullif(r.recorded_by, '')), 0) > 100 THEN 'CONSTRAINT' END AS reason
      FROM r LEFT JOIN h ON h.holiday_date = CAST(r.submitted_at AS DATE)),
a AS (SELECT *, row_number() OVER (ORDER BY submitted_at, request_seq) AS k FROM j WHERE reason IS NULL),
se AS (SELECT DISTINCT event_id, site_id, event_time, quantity_tonnes FROM extraction_event
       WHERE event_time IS NOT NULL AND quantity_tonnes IS NOT NULL),
ss AS (SELECT a.request_seq, sum(se.quantity_tonnes) AS s, count(*) AS n
       FROM a JOIN se ON se.site_id = a.site_id AND CAST(se.event_time AS DATE) >= CAST(a.submitted_at AS DATE) - 7
       GROUP BY a.request_seq),
cs AS (SELECT a.request_seq, sum(b.q) AS s, count(*) AS n
       FROM a JOIN a b ON b.site_id = a.site_id AND b.k <= a.k AND b.q IS NOT NULL
        AND CAST(b.event_time AS DATE) >= CAST(a.submitted_at AS DATE) - 7
       GROUP BY a.request_seq),
f AS (SELECT a.*, coalesce(ss.s, 0) + coalesce(cs.s, 0) AS s, coalesce(ss.n, 0) + coalesce(cs.n, 0) AS n
      FROM a LEFT JOIN ss USING (request_seq) LEFT JOIN cs USING (request_seq))
SELECT request_seq, 'ACCEPTED' AS status, CAST(NULL AS VARCHAR) AS reason,
       (SELECT max(event_id) FROM extraction_event) + k AS event_id,
       coalesce(q IS NOT NULL AND s > 0 AND 10 * abs(q * n - s) > 3 * s, false) AS flagged
FROM f
UNION ALL
SELECT request_seq, 'REJECTED', reason, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN) FROM j WHERE reason IS NOT NULL
