-- uses: peak_catch_ratio
SELECT p.generic_allocation_area_id, p.year, p.taxon_key, p.ratio,
  (SELECT MAX(q.ratio) FROM peak_catch_ratio q WHERE q.taxon_key = p.taxon_key AND q.year <= p.year) AS ratchet
FROM peak_catch_ratio p
