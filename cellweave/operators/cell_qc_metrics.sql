-- Each cell's quality metrics and verdict.
WITH counts AS (
    SELECT cell_id, gene, SUM(umis)::BIGINT AS umis
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
    GROUP BY ALL
),
metrics AS (
    SELECT
        cell_id,
        dataset,
        sample_id,
        COALESCE(SUM(umis), 0)::BIGINT AS n_count,
        COUNT(umis) AS n_feature,
        1e2 * SUM(IF(STARTS_WITH(gene, 'MT-'), umis, 0)) / SUM(umis) AS percent_mt,
        1e2 * SUM(IF(STARTS_WITH(gene, 'IG'), umis, 0)) / SUM(umis) AS percent_ig
    FROM cells LEFT JOIN counts USING (cell_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (dataset, sample_id),
    COALESCE(n_feature > 200 AND n_count < 50000 AND percent_mt < 25 AND percent_ig < 2, FALSE) AS passes
FROM metrics
