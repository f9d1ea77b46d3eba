-- Quartiles and trimean of each signaling gene per cell type, relative to the largest value.
WITH counts AS (
    SELECT cell_id, gene, SUM(umis)::BIGINT AS umis
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
    GROUP BY ALL
),
normalized AS (
    SELECT *, LN(1 + 1e4 * umis / SUM(umis) OVER (PARTITION BY cell_id)) AS logn FROM counts
),
signaling AS (
    SELECT LIST(gene) FROM genes
    WHERE gene IN (SELECT UNNEST(FLATTEN([ligands, receptors, agonists, antagonists, co_stim, co_inhib])) FROM lr_pairs)
),
filled AS (
    SELECT cell_type, gene, COALESCE(logn / MAX(logn) OVER (), 0) AS x
    FROM (SELECT cell_id, cell_type, UNNEST((FROM signaling)) AS gene FROM cells WHERE cell_type IS NOT NULL)
    LEFT JOIN normalized USING (cell_id, gene)
)
SELECT
    cell_type,
    gene,
    COUNT(*) AS n_cells,
    QUANTILE_CONT(x, 0.25) AS q1,
    QUANTILE_CONT(x, 0.5) AS q2,
    QUANTILE_CONT(x, 0.75) AS q3,
    (q1 + 2 * q2 + q3) / 4 AS trimean
FROM filled
GROUP BY cell_type, gene
