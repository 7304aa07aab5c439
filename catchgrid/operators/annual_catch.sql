-- uses: qualifying_records
SELECT generic_allocation_area_id, year, taxon_key, SUM(catch_amount) AS sum_catch_amount
FROM qualifying_records GROUP BY generic_allocation_area_id, year, taxon_key
