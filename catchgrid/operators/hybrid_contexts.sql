-- uses: catch_records, agreement_eezs, undeclared_eezs
SELECT k.layer, k.fishing_entity_id, k.fao_area_id, k.year, k.taxon_key, k.ices_area, k.big_cell_id,
  k.ccamlr_area, k.nafo_division, a.eezs AS agreement_eezs, u.eezs AS undeclared_eezs
FROM (SELECT DISTINCT layer, fishing_entity_id, fao_area_id, year, taxon_key, ices_area, big_cell_id,
        ccamlr_area, nafo_division FROM catch_records WHERE area_type = 'Hybrid') k
LEFT JOIN agreement_eezs a ON a.fishing_entity_id = k.fishing_entity_id AND a.fao_area_id = k.fao_area_id
  AND a.year = k.year AND a.taxon_key = k.taxon_key
LEFT JOIN undeclared_eezs u ON u.fishing_entity_id = k.fishing_entity_id AND u.fao_area_id = k.fao_area_id
  AND u.year = k.year
