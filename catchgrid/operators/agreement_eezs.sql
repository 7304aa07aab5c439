-- uses: catch_records
SELECT h.fishing_entity_id, h.fao_area_id, h.year, h.taxon_key, list_sort(list(DISTINCT a.eez_id)) AS eezs
FROM (SELECT DISTINCT fishing_entity_id, fao_area_id, year, taxon_key
      FROM catch_records WHERE area_type = 'Hybrid') h
JOIN taxon t ON t.taxon_key = h.taxon_key
JOIN access_agreement a ON a.fishing_entity_id = h.fishing_entity_id
  AND a.start_year <= h.year AND h.year <= a.end_year
WHERE (a.functional_group_id IS NULL
       OR list_contains(string_split(a.functional_group_id, ';'), CAST(t.functional_group_id AS VARCHAR)))
  AND EXISTS (SELECT 1 FROM zone_combo z WHERE z.combo_kind = 'fao' AND z.eez_id = a.eez_id
              AND z.fao_area_id = h.fao_area_id)
GROUP BY h.fishing_entity_id, h.fao_area_id, h.year, h.taxon_key
