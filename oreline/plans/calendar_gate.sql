-- Weekend-only, holiday-free change calendar per statement.
WITH s AS (SELECT statement_id, min(submitted_at) AS submitted_at FROM event_change GROUP BY statement_id),
h AS (SELECT DISTINCT holiday_date FROM public_holidays WHERE holiday_date IS NOT NULL),
j AS (SELECT s.*, h.holiday_date IS NOT NULL AS hol FROM s LEFT JOIN h ON h.holiday_date = CAST(s.submitted_at AS DATE))
SELECT statement_id, submitted_at,
       coalesce(submitted_at IS NOT NULL AND isodow(submitted_at) >= 6 AND NOT hol, false) AS allowed,
       CASE WHEN submitted_at IS NULL THEN 'NO_TIME' WHEN isodow(submitted_at) < 6 THEN 'WEEKDAY'
            WHEN hol THEN 'HOLIDAY' END AS reason
FROM j
