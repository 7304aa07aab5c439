-- uses: depth_eligible_records, depth_areas
WITH g AS (
  SELECT DISTINCT generic_allocation_area_id, taxon_key, year, peak_catch_ratio_ratchet_effect AS r
  FROM depth_eligible_records
)
SELECT g.generic_allocation_area_id, g.taxon_key, g.year, d.depth_adjustment_function_area_id,
  d.coverage_ratio
FROM g JOIN depth_areas d ON d.allocation_simple_area_id = g.generic_allocation_area_id
  AND d.taxon_key = g.taxon_key
WHERE d.coverage_ratio = (SELECT MIN(e.coverage_ratio) FROM depth_areas e
                          WHERE e.allocation_simple_area_id = g.generic_allocation_area_id
                            AND e.taxon_key = g.taxon_key AND e.coverage_ratio >= g.r)
