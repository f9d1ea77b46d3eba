-- The types' minimum spanning tree, grown from the start one edge at a time, and its paths to the leaves.
WITH RECURSIVE types AS (
    SELECT
        cell_type, COUNT(*) AS n_cells, AVG(x) AS center_x, AVG(y) AS center_y,
        VAR_SAMP(x) AS xx, COVAR_SAMP(x, y) AS xy, VAR_SAMP(y) AS yy
    FROM (SELECT *, embedding[1]::DOUBLE AS x, embedding[2]::DOUBLE AS y FROM cells)
    WHERE cell_type IS NOT NULL AND LEN(embedding) = 30 AND LEN(LIST_FILTER(embedding, lambda v: ISFINITE(v))) = 30
    GROUP BY cell_type
    HAVING COUNT(*) >= 3
),
pairs AS (
    SELECT
        a.cell_type AS one, b.cell_type AS other, a.center_x - b.center_x AS dx, a.center_y - b.center_y AS dy,
        a.xx + b.xx AS xx, a.xy + b.xy AS xy, a.yy + b.yy AS yy
    FROM types AS a JOIN types AS b ON a.cell_type <> b.cell_type
),
gaps AS (
    SELECT one, other, SQRT(CASE
        WHEN xx * yy - xy * xy < 1e-12 THEN dx * dx + dy * dy
        ELSE (yy * dx * dx - 2 * xy * dx * dy + xx * dy * dy) / (xx * yy - xy * xy)
    END) AS gap
    FROM pairs
),
grown AS (
    SELECT [cell_type] AS joined, [[cell_type]] AS paths FROM types WHERE cell_type = 'VS0:Origin'
    UNION ALL
    SELECT LIST_APPEND(joined, other), LIST_APPEND(paths, LIST_APPEND(paths[LIST_POSITION(joined, one)], other))
    FROM grown JOIN gaps ON LIST_CONTAINS(joined, one) AND NOT LIST_CONTAINS(joined, other)
    QUALIFY ROW_NUMBER() OVER (ORDER BY gap, LEAST(one, other), GREATEST(one, other)) = 1
),
tree AS (
    SELECT UNNEST(ARG_MAX(paths, LEN(joined))) AS path FROM grown
),
lineages AS (
    SELECT ROW_NUMBER() OVER (ORDER BY LEN(path) DESC, path[-1]) AS lineage, path
    FROM tree
    WHERE LEN(path) > 1 AND path[-1] NOT IN (SELECT path[-2] FROM tree WHERE LEN(path) > 1)
),
steps AS (
    SELECT lineage, path, UNNEST(path) AS cell_type, GENERATE_SUBSCRIPTS(path, 1) AS step_no FROM lineages
)
SELECT lineage, step_no, cell_type, n_cells, center_x, center_y, gap
FROM steps JOIN types USING (cell_type) LEFT JOIN gaps ON one = path[step_no - 1] AND other = cell_type
