-- One row per event with the number of copies loaded.
SELECT event_id, site_id, equip_id, crew_id, event_time, quantity_tonnes, material_type, sample_id,
       recorded_by, count(*) AS copies
FROM extraction_event GROUP BY ALL
