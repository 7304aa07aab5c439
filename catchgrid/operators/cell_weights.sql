-- uses: adjusted_records, unique_area_cells
SELECT p.unique_area_id, p.taxon_key, c.allocation_simple_area_id, c.cell_id,
  c.water_area * d.relative_abundance AS weight
FROM (SELECT DISTINCT unique_area_id, taxon_key FROM adjusted_records) p
JOIN unique_area_cells c ON c.unique_area_id = p.unique_area_id
JOIN taxon_distribution d ON d.cell_id = c.cell_id AND d.taxon_key = p.taxon_key
