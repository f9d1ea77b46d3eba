-- The distribution of each panel gene per cell type, zeros included.
WITH counts AS (
    SELECT cell_id, gene, SUM(umis)::BIGINT AS umis
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
    GROUP BY ALL
),
normalized AS (
    SELECT *, LN(1 + 1e4 * umis / SUM(umis) OVER (PARTITION BY cell_id)) AS logn FROM counts
),
panel AS (
    SELECT LIST(gene) FROM genes WHERE gene IN (SELECT entry FROM curated_lists WHERE list_name = 'violin_panel')
),
filled AS (
    SELECT cell_type, gene, umis, COALESCE(logn, 0) AS x
    FROM (SELECT cell_id, cell_type, UNNEST((FROM panel)) AS gene FROM cells WHERE cell_type IS NOT NULL)
    LEFT JOIN normalized USING (cell_id, gene)
)
SELECT
    cell_type,
    gene,
    COUNT(*) AS n_cells,
    COUNT(umis) AS n_expressing,
    MIN(x) AS min_value,
    QUANTILE_CONT(x, 0.25) AS q1,
    QUANTILE_CONT(x, 0.5) AS median_value,
    AVG(x) AS mean_value,
    QUANTILE_CONT(x, 0.75) AS q3,
    MAX(x) AS max_value
FROM filled
GROUP BY ALL
