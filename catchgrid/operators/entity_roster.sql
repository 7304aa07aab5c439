-- uses: adjusted_records
SELECT f.code_id AS fishing_entity_id, f.name, COUNT(*) AS n_records
FROM code_list f JOIN adjusted_records a ON a.original_fishing_entity_id = f.code_id
WHERE f.list_name = 'fishing_entity'
GROUP BY f.code_id, f.name
ORDER BY n_records, fishing_entity_id
