-- uses: catch_records
SELECT h.fishing_entity_id, h.fao_area_id, h.year, list_sort(list(DISTINCT e.eez_id)) AS eezs
FROM (SELECT DISTINCT fishing_entity_id, fao_area_id, year FROM catch_records WHERE area_type = 'Hybrid') h
JOIN eez_zone e ON e.is_currently_used_for_reconstruction AND e.declaration_year > h.year
  AND e.is_home_eez_of_fishing_entity_id <> h.fishing_entity_id
WHERE EXISTS (SELECT 1 FROM zone_combo z WHERE z.combo_kind = 'fao' AND z.eez_id = e.eez_id
              AND z.fao_area_id = h.fao_area_id)
GROUP BY h.fishing_entity_id, h.fao_area_id, h.year
