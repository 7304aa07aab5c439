-- uses:
SELECT g.row_id AS source_id, CAST(g.row_id + 300000000 AS BIGINT) AS raw_catch_id, 3 AS layer,
  g.fishing_entity_id, 999 AS eez_id, 0 AS fao_area_id, g.year, g.taxon_key, g.catch AS amount,
  'Industrial' AS sector, g.catch_type_id,
  CASE g.catch_type_id WHEN 1 THEN 1 WHEN 2 THEN 2 END AS reporting_status_id,
  CASE g.catch_type_id WHEN 1 THEN 'FAO' WHEN 2 THEN 'Reconstructed' END AS input,
  g.layer3_gear_id AS gear_type_id, CAST(NULL AS VARCHAR) AS ices_area, g.big_cell_id,
  CAST(NULL AS VARCHAR) AS ccamlr_area, CAST(NULL AS VARCHAR) AS nafo_division,
  CAST(NULL AS INTEGER) AS area_id, 'Hybrid' AS area_type
FROM gridded_catch g
WHERE g.year IN (SELECT code_id FROM code_list WHERE list_name = 'year' AND flag)
  AND g.big_cell_id IN (SELECT code_id FROM code_list WHERE list_name = 'big_cell' AND flag = false)
