-- uses: adjusted_records, weight_totals, cell_weights
SELECT r.universal_data_id, w.allocation_simple_area_id AS allocation_simple_id, w.cell_id,
  r.catch_amount / t.sum_relative_abundance AS allocated_catch, r.original_fishing_entity_id
FROM adjusted_records r
JOIN weight_totals t ON t.universal_data_id = r.universal_data_id
JOIN cell_weights w ON w.unique_area_id = r.unique_area_id AND w.taxon_key = r.taxon_key
WHERE r.original_fishing_entity_id IN (SELECT code_id FROM code_list WHERE list_name = 'fishing_entity')
