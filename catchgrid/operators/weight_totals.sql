-- uses: adjusted_records, cell_weights
SELECT a.universal_data_id, SUM(w.weight) AS sum_relative_abundance
FROM adjusted_records a
JOIN cell_weights w ON w.unique_area_id = a.unique_area_id AND w.taxon_key = a.taxon_key
GROUP BY a.universal_data_id
HAVING SUM(w.weight) > 0
