-- The atlas's shape per sample.
WITH counts AS (
    SELECT cell_id, gene, SUM(umis)::BIGINT AS umis
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
    GROUP BY ALL
)
SELECT
    sample_id,
    COUNT(DISTINCT cell_id) AS n_cells,
    COUNT(DISTINCT cell_id) FILTER (embedding IS NOT NULL) AS n_embedded,
    COUNT(DISTINCT gene) AS n_genes,
    COUNT(umis) AS n_entries,
    COALESCE(SUM(umis), 0)::BIGINT AS umis
FROM cells LEFT JOIN counts USING (cell_id)
GROUP BY ALL
