-- The immunoglobulin percentage in 1000 equal, right-closed bins.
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
placed AS (
    SELECT
        MIN(percent_ig) OVER () AS low,
        (MAX(percent_ig) OVER () - low) / 1000 AS width,
        IF(width = 0, 1, GREATEST(CEIL(ROUND((percent_ig - low) / width, 9)), 1))::INT AS bin
    FROM metrics
    WHERE n_count > 0
),
bins AS (
    SELECT low, width, UNNEST(RANGE(1, 1001))::INT AS bin FROM (SELECT DISTINCT low, width FROM placed)
)
SELECT bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high, COALESCE(n, 0) AS n_cells
FROM bins LEFT JOIN (SELECT bin, COUNT(*) AS n FROM placed GROUP BY ALL) USING (bin)
