SELECT row_key, family, COUNT(*) AS versions, MIN(cell_ts) AS first_ts, MAX(cell_ts) AS last_ts
FROM kv_cells WHERE qualifier = 'dc' GROUP BY 1, 2 HAVING COUNT(*) > 1
