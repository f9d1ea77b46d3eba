-- Cells left per dataset after the quality, dataset and marker filters.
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
),
verdicts AS (
    SELECT
        dataset,
        n_feature > 200 AND n_count < 50000 AND percent_mt < 25 AND percent_ig < 2 AS is_good,
        dataset NOT IN ('DS05', 'DS07') AS is_wanted,
        cell_id NOT IN (
            SELECT cell_id FROM counts WHERE gene IN ('PTPRC', 'EPCAM', 'HBB', 'HBA2', 'JCHAIN', 'CD79A', 'CD79B')
        ) AS is_clean
    FROM metrics
)
SELECT
    dataset,
    COUNT(*) AS n_cells,
    COUNT(*) FILTER (is_good) AS after_quality,
    COUNT(*) FILTER (is_good AND is_wanted) AS after_datasets,
    COUNT(*) FILTER (is_good AND is_wanted AND is_clean) AS after_markers
FROM verdicts
GROUP BY ALL
