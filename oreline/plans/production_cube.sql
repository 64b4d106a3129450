-- Events, tonnes and crews at every level of month, location, machine type and material.
WITH e AS (SELECT DISTINCT * FROM extraction_event),
d AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, s.location, q.equip_type,
             nullif(trim(regexp_replace(lower(material_type), '[\s\x{00A0}]+', ' ', 'g')), '') AS material, quantity_tonnes, crew_id
      FROM e LEFT JOIN mine_site s ON s.site_id = e.site_id LEFT JOIN equipment q ON q.equip_id = e.equip_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(location) = 0 THEN 'location' END,
                 CASE WHEN grouping(equip_type) = 0 THEN 'equip_type' END, CASE WHEN grouping(material) = 0 THEN 'material' END) AS level,
       month, location, equip_type, material, count(*) AS events, CAST(sum(quantity_tonnes) AS DECIMAL(22,3)) AS total_tonnes,
       count(DISTINCT crew_id) AS crews
FROM d GROUP BY CUBE (month, location, equip_type, material)
