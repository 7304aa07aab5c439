-- uses: simple_areas
SELECT s.allocation_simple_area_id, a.cell_id, a.water_area
FROM area_cell_assignment a
JOIN simple_areas s ON s.active = 1 AND s.marine_layer_id = a.marine_layer_id
  AND s.area_id = a.area_id AND s.fao_area_id = a.fao_area_id
