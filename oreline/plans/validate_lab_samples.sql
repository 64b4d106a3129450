-- Rule breaks of the lab samples.
WITH s AS (SELECT DISTINCT * FROM lab_sample)
SELECT DISTINCT sample_id, rule FROM (
  SELECT sample_id, 'NULL_EVENT' AS rule FROM s WHERE event_id IS NULL
  UNION ALL SELECT sample_id, 'GRADE_RANGE' FROM s WHERE assay_grade < 0 OR assay_grade > 100
  UNION ALL SELECT sample_id, 'LONG_TECHNICIAN' FROM s WHERE strlen(lab_technician) > 100)
