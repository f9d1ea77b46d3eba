-- Molecule totals of the barcodes that are cells on the map.
WITH hits AS (
    SELECT r.*, gene, exons, repeats, read_start::BIGINT + read_len - 1 AS read_end
    FROM (SELECT DISTINCT * FROM aligned_reads WHERE barcode IS NOT NULL AND umi IS NOT NULL) r
    JOIN genes g USING (chrom, strand)
    WHERE read_start >= start_pos AND read_end <= end_pos
    QUALIFY COUNT(*) OVER (PARTITION BY sample_id, barcode, umi, chrom, strand, read_start, read_len) = 1
),
kept AS (
    SELECT *, LEN(LIST_FILTER(exons, lambda e: e.from_pos <= read_start AND read_end <= e.to_pos)) > 0 AS exonic
    FROM hits
    WHERE COALESCE(LEN(LIST_FILTER(repeats, lambda m: m.from_pos <= read_start AND read_end <= m.to_pos)), 0) = 0
),
molecules AS (
    SELECT sample_id, barcode, gene, umi, COUNT(*) AS n_reads, COUNT(*) FILTER (exonic) AS n_exonic
    FROM kept
    GROUP BY ALL
),
embedded AS (
    SELECT *, embedding[1]::DOUBLE AS map_x, embedding[2]::DOUBLE AS map_y
    FROM cells
    WHERE LEN(embedding) = 30 AND LEN(LIST_FILTER(embedding, lambda x: ISFINITE(x))) = 30
)
SELECT
    cell_id,
    sample_id,
    cell_type,
    map_x,
    map_y,
    COUNT(DISTINCT gene) AS n_genes,
    COUNT(*) FILTER (n_exonic = n_reads) AS spliced,
    COUNT(*) FILTER (n_exonic = 0) AS unspliced,
    COUNT(*) FILTER (n_exonic BETWEEN 1 AND n_reads - 1) AS ambiguous,
    unspliced / COUNT(*) AS unspliced_share
FROM molecules JOIN embedded USING (sample_id, barcode)
GROUP BY cell_id, sample_id, cell_type, map_x, map_y
