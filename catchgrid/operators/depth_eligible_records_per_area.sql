-- uses: qualifying_records, peak_catch_ratio
SELECT q.universal_data_id, q.generic_allocation_area_id, q.year, q.taxon_key,
  c.ratchet AS peak_catch_ratio_ratchet_effect
FROM qualifying_records q
JOIN (SELECT p.generic_allocation_area_id, p.year, p.taxon_key,
        (SELECT MAX(x.ratio) FROM peak_catch_ratio x WHERE x.taxon_key = p.taxon_key
           AND x.generic_allocation_area_id = p.generic_allocation_area_id AND x.year <= p.year) AS ratchet
      FROM peak_catch_ratio p) c
  ON c.generic_allocation_area_id = q.generic_allocation_area_id AND c.year = q.year AND c.taxon_key = q.taxon_key
WHERE c.ratchet < 0.99
