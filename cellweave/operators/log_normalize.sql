-- The sparse matrix at 10,000 counts per cell, on a log scale.
WITH counts AS (
    SELECT cell_id, gene, SUM(umis)::BIGINT AS umis
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
    GROUP BY ALL
),
normalized AS (
    SELECT *, LN(1 + 1e4 * umis / SUM(umis) OVER (PARTITION BY cell_id)) AS logn FROM counts
)
SELECT * FROM normalized
