-- uses: hybrid_areas, simple_areas
WITH t AS (
  SELECT allocation_hybrid_area_id AS hybrid_area_id, marine_layer_id_1 AS ml,
    unnest(string_split(area_ids_1, ',')) AS tok
  FROM hybrid_areas WHERE area_ids_1 IS NOT NULL AND area_ids_1 <> ''
  UNION ALL
  SELECT allocation_hybrid_area_id, marine_layer_id_2, unnest(string_split(area_ids_2, ','))
  FROM hybrid_areas WHERE area_ids_2 IS NOT NULL AND area_ids_2 <> ''
)
SELECT t.hybrid_area_id, s.allocation_simple_area_id AS contains_simple_area_id
FROM t JOIN simple_areas s ON s.marine_layer_id = t.ml AND s.area_id = CAST(t.tok AS INTEGER)
