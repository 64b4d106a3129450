-- Weekly tonnes per known crew with its shift name in one spelling.
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE event_time IS NOT NULL)
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, crew_id, crew_name,
       nullif(trim(regexp_replace(lower(shift), '[\s\x{00A0}]+', ' ', 'g')), '') AS shift, CAST(sum(quantity_tonnes) AS DECIMAL(22,3)) AS total_tonnes
FROM e JOIN crew USING (crew_id) GROUP BY ALL
