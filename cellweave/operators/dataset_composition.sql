-- Datasets against cell types, zeros included.
WITH observed AS (
    SELECT dataset, cell_type, COUNT(*) AS n FROM cells WHERE cell_type IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT dataset, SUM(n) AS total, UNNEST((SELECT LIST(DISTINCT cell_type) FROM observed)) AS cell_type
    FROM observed
    GROUP BY dataset
)
SELECT dataset, cell_type, COALESCE(n, 0) AS n_cells, 1e2 * n_cells / total AS percentage
FROM grid LEFT JOIN observed USING (dataset, cell_type)
