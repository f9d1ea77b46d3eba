-- Feature genes standardized over all cells, zeros included.
WITH counts AS (
    SELECT cell_id, gene, SUM(umis)::BIGINT AS umis
    FROM umi_counts SEMI JOIN cells USING (cell_id) SEMI JOIN genes USING (gene)
    WHERE umis > 0
    GROUP BY ALL
),
normalized AS (
    SELECT *, LN(1 + 1e4 * umis / SUM(umis) OVER (PARTITION BY cell_id)) AS logn FROM counts
),
features AS (
    SELECT * FROM normalized
    WHERE gene IN (SELECT entry FROM curated_lists WHERE list_name = 'features') AND NOT STARTS_WITH(gene, 'IG')
),
filled AS (
    SELECT cell_id, gene, umis, COALESCE(logn, 0) AS x
    FROM (SELECT cell_id, UNNEST((SELECT LIST(DISTINCT gene) FROM features)) AS gene FROM cells)
    LEFT JOIN features USING (cell_id, gene)
),
scaling AS (
    SELECT gene, AVG(x) AS mean, STDDEV_SAMP(x) AS deviation FROM filled GROUP BY ALL
)
SELECT
    cell_id,
    gene,
    IF(deviation > 0, LEAST(10, (x - mean) / deviation), 0) AS scaled,
    IF(deviation > 0, -mean / deviation, 0) AS zero_scaled
FROM filled JOIN scaling USING (gene)
WHERE umis > 0
