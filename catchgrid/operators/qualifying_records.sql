-- uses: resolved_records
SELECT r.* FROM resolved_records r
JOIN taxon t ON t.taxon_key = r.taxon_key
JOIN code_list g ON g.list_name = 'functional_group' AND g.code_id = t.functional_group_id AND g.flag
WHERE r.allocation_area_type_id = 1 AND r.data_layer_id = 1 AND r.sector_type_id = 1
  AND r.taxon_key <> 100339
