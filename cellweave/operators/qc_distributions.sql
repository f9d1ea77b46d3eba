-- Six-number summaries of the quality metrics per dataset and per sample.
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
by_group AS (
    SELECT *, UNNEST(['dataset', 'sample_id']) AS group_kind, UNNEST([dataset, sample_id]) AS group_name
    FROM metrics
),
by_metric AS (
    SELECT
        group_kind,
        group_name,
        UNNEST(['n_count', 'n_feature', 'percent_mt', 'percent_ig']) AS metric,
        UNNEST([n_count, n_feature, percent_mt, percent_ig]) AS x
    FROM by_group
)
SELECT
    group_kind,
    group_name,
    metric,
    COUNT(x) AS n_cells,
    MIN(x) AS min_value,
    QUANTILE_CONT(x, 0.25) AS q1,
    QUANTILE_CONT(x, 0.5) AS median_value,
    AVG(x) AS mean_value,
    QUANTILE_CONT(x, 0.75) AS q3,
    MAX(x) AS max_value
FROM by_metric
GROUP BY ALL
