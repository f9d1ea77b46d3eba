-- The sizes of an atlas and of its cell annotations.
WITH entries AS (
    SELECT DISTINCT cell_id, gene
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
)
SELECT 'genes' AS measure, COUNT(*) AS n FROM genes
UNION ALL SELECT 'expressed_genes', COUNT(DISTINCT gene) FROM entries
UNION ALL SELECT 'entries', COUNT(*) FROM entries
UNION ALL SELECT 'cells', COUNT(*) FROM cells
UNION ALL SELECT 'embedding_dimensions', COALESCE(MAX(LEN(embedding)), 0) FROM cells
UNION ALL SELECT 'distinct_sample_id', COUNT(DISTINCT sample_id) FROM cells
UNION ALL SELECT 'distinct_dataset', COUNT(DISTINCT dataset) FROM cells
UNION ALL SELECT 'distinct_tissue', COUNT(DISTINCT tissue) FROM cells
UNION ALL SELECT 'distinct_cell_type', COUNT(DISTINCT cell_type) FROM cells
