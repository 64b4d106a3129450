-- One row per sample with the number of copies delivered.
SELECT sample_id, event_id, assay_grade, moisture_pct, received_time, lab_technician, count(*) AS copies
FROM lab_sample GROUP BY ALL
