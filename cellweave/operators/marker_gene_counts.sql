-- Each cell's raw counts of the contamination markers.
SELECT
    cell_id,
    SUM(IF(gene = 'PTPRC', umis, 0))::BIGINT AS count_ptprc,
    SUM(IF(gene = 'EPCAM', umis, 0))::BIGINT AS count_epcam,
    SUM(IF(gene = 'HBB', umis, 0))::BIGINT AS count_hbb,
    SUM(IF(gene = 'HBA2', umis, 0))::BIGINT AS count_hba2,
    SUM(IF(gene = 'JCHAIN', umis, 0))::BIGINT AS count_jchain,
    SUM(IF(gene = 'CD79A', umis, 0))::BIGINT AS count_cd79a,
    SUM(IF(gene = 'CD79B', umis, 0))::BIGINT AS count_cd79b,
    SUM(IF(gene IN ('PTPRC', 'EPCAM', 'HBB', 'HBA2', 'JCHAIN', 'CD79A', 'CD79B'), umis, 0)) = 0 AS is_clean
FROM cells LEFT JOIN umi_counts USING (cell_id)
GROUP BY ALL
