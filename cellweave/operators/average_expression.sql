-- Every gene's mean normalized expression per cell type.
WITH counts AS (
    SELECT cell_id, gene, SUM(umis)::BIGINT AS umis
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
    GROUP BY ALL
),
normalized AS (
    SELECT *, LN(1 + 1e4 * umis / SUM(umis) OVER (PARTITION BY cell_id)) AS logn FROM counts
),
sizes AS (
    SELECT cell_type, COUNT(*) AS n_cells FROM cells WHERE cell_type IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT cell_type, gene, COUNT(*) AS n, SUM(EXP(logn) - 1) AS total
    FROM normalized JOIN cells USING (cell_id)
    GROUP BY ALL
)
SELECT
    cell_type,
    gene,
    n_cells,
    COALESCE(n, 0) AS n_expressing,
    COALESCE(total, 0) / n_cells AS mean_expr,
    LN(1 + mean_expr) AS log_mean
FROM (SELECT *, UNNEST((SELECT LIST(gene) FROM genes)) AS gene FROM sizes) LEFT JOIN sums USING (cell_type, gene)
