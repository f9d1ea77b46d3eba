-- The cell map as a grid per sample, with each square's leading type.
WITH embedded AS (
    SELECT *, embedding[1]::DOUBLE AS map_x, embedding[2]::DOUBLE AS map_y
    FROM cells
    WHERE LEN(embedding) = 30 AND LEN(LIST_FILTER(embedding, lambda x: ISFINITE(x))) = 30
),
by_type AS (
    SELECT
        sample_id,
        LEAST(FLOOR(2 * map_x), 19)::INT AS grid_x,
        LEAST(FLOOR(2 * map_y), 19)::INT AS grid_y,
        cell_type,
        COUNT(*) AS n,
        COUNT(cell_type) AS n_typed
    FROM embedded
    WHERE ABS(map_x) <= 10 AND ABS(map_y) <= 10
    GROUP BY ALL
)
SELECT
    sample_id,
    grid_x,
    grid_y,
    SUM(n)::BIGINT AS n_cells,
    FIRST(cell_type ORDER BY n_typed DESC, cell_type) AS top_type,
    MAX(n_typed) AS top_cells
FROM by_type
GROUP BY ALL
