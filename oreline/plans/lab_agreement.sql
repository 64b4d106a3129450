-- Each lab's grades against the mean of other labs' for the same events.
WITH s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade BETWEEN 0 AND 100),
l AS (SELECT event_id, nullif(trim(regexp_replace(lower(lab_technician), '[\s\x{00A0}]+', ' ', 'g')), '') AS lab, avg(CAST(assay_grade AS DOUBLE)) AS g
      FROM s GROUP BY ALL HAVING lab IS NOT NULL),
d AS (SELECT a.lab, a.event_id, a.g - avg(b.g) AS d FROM l a JOIN l b ON b.event_id = a.event_id AND b.lab <> a.lab GROUP BY a.lab, a.event_id, a.g)
SELECT lab, count(*) AS shared_events, avg(d) AS mean_difference, CASE WHEN count(*) > 1 THEN stddev_samp(d) / sqrt(count(*)) END AS std_error
FROM d GROUP BY lab
