-- Declared and occurring cell types, with their order and size.
WITH sizes AS (
    SELECT cell_type, COUNT(*) AS n_cells FROM cells WHERE cell_type IS NOT NULL GROUP BY ALL
),
levels AS (
    SELECT entry AS cell_type, MIN(entry_no) AS level_no FROM curated_lists WHERE list_name = 'type_levels' GROUP BY ALL
),
matched AS (
    SELECT *, CASE WHEN level_no IS NULL THEN 'unlisted' WHEN n_cells IS NULL THEN 'unused' ELSE 'used' END AS status
    FROM levels FULL JOIN sizes USING (cell_type)
)
SELECT
    cell_type,
    level_no,
    IF(status = 'used', COUNT(*) FILTER (status = 'used') OVER (ORDER BY level_no), NULL)::INT AS used_no,
    COALESCE(n_cells, 0) AS n_cells,
    status
FROM matched
