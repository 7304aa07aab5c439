-- uses: gridded_feed_rows
SELECT raw_catch_id, layer, fishing_entity_id, eez_id, fao_area_id, year, taxon_key, amount, sector,
  catch_type_id, reporting_status_id, input, gear_type_id, ices_area, big_cell_id, ccamlr_area,
  nafo_division, area_id, area_type
FROM gridded_feed_rows
