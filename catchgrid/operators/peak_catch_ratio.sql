-- uses: annual_catch
SELECT a.generic_allocation_area_id, a.year, a.taxon_key, a.sum_catch_amount,
  a.sum_catch_amount / NULLIF(m.peak, 0) AS ratio
FROM annual_catch a
JOIN (SELECT generic_allocation_area_id, taxon_key, MAX(sum_catch_amount) AS peak
      FROM annual_catch GROUP BY generic_allocation_area_id, taxon_key) m
  ON m.generic_allocation_area_id = a.generic_allocation_area_id AND m.taxon_key = a.taxon_key
