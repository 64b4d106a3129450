-- Requested deletions of events that still have lab samples.
SELECT c.statement_id, c.event_id, count(DISTINCT s.sample_id) AS samples
FROM (SELECT DISTINCT statement_id, event_id FROM event_change WHERE op = 'DELETE') c
JOIN lab_sample s ON s.event_id = c.event_id
GROUP BY c.statement_id, c.event_id
