-- Five crews with the most tonnes since midnight 2025-11-01; all-NULL totals first.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time >= TIMESTAMP '2025-11-01 00:00:00'),
t AS (SELECT crew_id, sum(quantity_tonnes) AS total FROM e GROUP BY crew_id)
SELECT c.crew_id, c.crew_name, CAST(t.total AS DECIMAL(22,3)) AS total
FROM t JOIN crew c USING (crew_id)
ORDER BY t.total DESC NULLS FIRST, c.crew_id
LIMIT 5
