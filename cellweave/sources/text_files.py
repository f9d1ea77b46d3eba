"""Read delivered text files as numbered lines, and convert between dense CSV matrices and sparse counts."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_first,
    btrim,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    format_string,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from cellweave.functions.counts import (
    MAX_GROUPS,
    broadcast_if_small,
    collect_bounded,
    build_count_matrix,
)
from cellweave.functions.storage import (
    CSV_NO_TRIM_OPTIONS,
    ensure_checkpoint_dir,
    resolve_output_dir,
    glob_paths,
    rename_part_file,
)

LINE_SCHEMA = (
    "file_path string, delivered_at timestamp_ntz, line_no long, line_text string"
)
WHITESPACE = " \t\r\n\f\v"

SUBSET_FILE_GLOB = "downsampled_atlas_*_filtered_counts.csv"
SUBSET_PATH_PATTERN = (
    r"^filtered_counts/downsampled_atlas_([^/]+)_filtered_counts\.csv\z"
)
# Matches a field after a comma. A quoted field may contain commas; an unclosed quote runs to the end of the line.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+[^,]*+|[^,]*+)'
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
MAX_DENSE_COUNT = 1e9
MIN_EXPORTED_CELLS = 10


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching a glob pattern into rows of full path, modification time, line number and text.

    A large file is read in several splits. Row order is preserved within a split, so a line's number is its
    position in the split plus the line counts of the file's earlier splits.
    """
    ensure_checkpoint_dir(spark)
    lines = (
        spark.read.schema("value string")
        .text(pattern)
        .select(
            url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B"))).alias(
                "file_path"
            ),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("delivered_at"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line_text"),
        )
        .checkpoint()
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_path", "split")
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_row"))
        .select(
            "file_path", "split", (cumulative_lines - col("last_row")).alias("shift")
        )
    )
    return lines.join(offsets, ["file_path", "split"]).select(
        "file_path",
        "delivered_at",
        (col("row_id") + col("shift")).alias("line_no"),
        "line_text",
    )


def read_delivered_lines(
    spark: SparkSession, root: str, area: str, pattern: str
) -> DataFrame:
    """Read the lines delivered to one landing ``area``, with file paths prefixed by the area name.

    ``root`` either contains the table ``sample_files.parquet``, which stores every delivery line by line, or is
    the area's own folder, which is searched with the glob ``pattern``. In the latter case, the files in a folder
    form one delivery, timestamped with their latest modification time, and may be gzipped.
    """
    if glob_paths(spark, f"{root}/sample_files.parquet"):
        lines = spark.read.schema(LINE_SCHEMA).parquet(f"{root}/sample_files.parquet")
        return lines.filter(col("file_path").startswith(f"{area}/"))

    rel_path = regexp_replace(
        substring_index("file_path", "/", -1 - pattern.count("/")), r"\.gz$", ""
    )
    lines = read_text_lines(spark, f"{root}/{pattern}").withColumns(
        {
            "file_path": concat(lit(f"{area}/"), rel_path),
            "folder": regexp_replace("file_path", "[^/]*$", ""),
        }
    )
    dates = lines.groupBy("folder").agg(F.max("delivered_at").alias("delivered_at"))
    return (
        lines.drop("delivered_at")
        .join(dates, "folder")
        .select("file_path", "delivered_at", "line_no", "line_text")
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the trimmed, non-empty, deduplicated lines of each file's latest delivery.

    ``is_first`` flags the first such line in each file.
    """
    latest_deliveries = lines.groupBy("file_path").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    current = (
        lines.join(latest_deliveries, ["file_path", "delivered_at"], "left_semi")
        .select(
            "file_path", "line_no", btrim("line_text", lit(WHITESPACE)).alias("text")
        )
        .filter(col("text") != "")
        .distinct()
        .checkpoint()
    )
    first_rows = broadcast_if_small(
        current.groupBy("file_path")
        .agg(F.min("line_no").alias("first_line"))
        .checkpoint()
    )
    is_first = col("line_no") == col("first_line")
    return current.join(first_rows, "file_path").select(
        *current.columns, is_first.alias("is_first")
    )


class DenseMatrices(NamedTuple):
    """Tables parsed from the per-subset dense CSV files."""

    cells: DataFrame  # subset, cell_name
    genes: DataFrame  # subset, gene
    counts: DataFrame  # subset, cell_name, gene, umis (> 0)
    rejects: DataFrame  # subset, line_no, field_no, reason, text


def _unquote_csv_field(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = replace(
        regexp_replace(field, r'(?s)^"((?:[^"]++|"")*+)"?', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_dense_csv(lines: DataFrame, genes_in_rows: bool = True) -> DenseMatrices:
    """Parse wide CSV matrices, one file per subset, into long-format tables.

    Each line is split into an array and exploded into rows rather than one column per cell, so the query plan
    does not grow with the width of a file. Zeros are dropped before the values are shuffled.
    """
    row_name, column_name = (
        ("gene", "cell_name") if genes_in_rows else ("cell_name", "gene")
    )
    table = get_latest_lines(
        lines.filter(col("file_path").rlike(SUBSET_PATH_PATTERN))
    ).withColumns(
        {
            "subset": regexp_extract("file_path", SUBSET_PATH_PATTERN, 1),
            "fields": regexp_extract_all(
                concat(lit(","), "text"), lit(CSV_FIELD_PATTERN)
            ),
        }
    )
    table = table.checkpoint()
    headers = table.filter(col("is_first"))
    columns = (
        headers.select("subset", posexplode("fields").alias("field_no", "field"))
        .filter(col("field_no") > 0)
        .select(
            "subset", "field_no", _unquote_csv_field(col("field")).alias(column_name)
        )
    )
    body = table.filter(~col("is_first")).join(
        headers.select("subset", size("fields").alias("width")), "subset"
    )
    has_valid_width = size("fields") == col("width")
    valid_rows = body.filter(has_valid_width).withColumn(
        row_name, _unquote_csv_field(col("fields")[0])
    )

    number = when(
        col("text").rlike(DECIMAL_NUMBER_PATTERN), col("text").try_cast("double")
    )
    is_valid_count = col("number").between(0, MAX_DENSE_COUNT) & (
        col("number") % 1 == 0
    )
    values = (
        valid_rows.select(
            "subset",
            "line_no",
            row_name,
            posexplode("fields").alias("field_no", "field"),
        )
        .filter((col("field_no") > 0) & (col("field") != "0"))
        .withColumn("text", _unquote_csv_field(col("field")))
        .withColumn("number", number)
        .withColumn("umis", when(is_valid_count, col("number").cast("long")))
    )
    counts = (
        values.join(columns, ["subset", "field_no"])
        .groupBy("subset", "cell_name", "gene")
        .agg(F.sum("umis").alias("umis"))
        .filter(col("umis") > 0)
    )
    invalid_values = values.filter(isnull("umis")).select(
        "subset", "line_no", "field_no", lit("unreadable_value").alias("reason"), "text"
    )
    malformed = body.filter(~has_valid_width).select(
        "subset", "line_no", lit("wrong_length").alias("reason"), "text"
    )

    labels = {
        row_name: valid_rows.select("subset", row_name),
        column_name: columns.select("subset", column_name),
    }
    rejects = invalid_values.unionByName(malformed, allowMissingColumns=True)
    return DenseMatrices(
        labels["cell_name"].distinct(), labels["gene"].distinct(), counts, rejects
    )


def dense_csv_to_sparse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    genes_in_rows: bool = True,
) -> DataFrame:
    """Return the nonzero counts in each subset's dense CSV file. Writes ``counts`` per subset and ``quarantine``."""
    output_dir = resolve_output_dir(spark, output_dir, "dense_csv_to_sparse")
    lines = read_delivered_lines(spark, data_dir, "filtered_counts", SUBSET_FILE_GLOB)

    matrices = parse_dense_csv(lines, genes_in_rows)

    matrices.rejects.write.parquet(f"{output_dir}/quarantine", mode="overwrite")
    counts = matrices.counts.hint("rebalance", "subset")
    counts.write.parquet(f"{output_dir}/counts", mode="overwrite", partitionBy="subset")
    return (
        spark.read.schema(counts.schema)
        .parquet(f"{output_dir}/counts")
        .select(*counts.columns)
    )


def export_regulon_subsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subset_column: str = "dataset",
    group_column: str = "cell_type",
    cells_per_group: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample non-empty cells, stratified by subset and group, and write dense CSV files for regulon inference.

    Each file in ``filtered_counts`` contains the genes expressed in at least ten of a subset's sampled cells, and
    gets its final name only once fully written. ``cells.csv`` contains the sampled cells' metadata. Returns those
    cells, numbered by ``draw_no``, with their stratum size, their file's gene count and their UMI total in that file.
    """
    output_dir = resolve_output_dir(spark, output_dir, "export_regulon_subsets")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    # Taking the k smallest hashes gives a uniform sample, and each task only shuffles its local k smallest.
    stratum_key = ["subset", group_column]
    non_empty = (
        umi_counts.filter(col("umis") > 0)
        .join(genes, "gene", "left_semi")
        .select("cell_id")
        .distinct()
    )
    eligible = (
        cells.select(
            "cell_id", col(subset_column).cast("string").alias("subset"), group_column
        )
        .dropna()
        .join(non_empty, "cell_id")
        .checkpoint()
    )
    sampling_window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "cell_id"), "cell_id"
    )
    sampled = broadcast_if_small(
        eligible.withColumn("draw_no", row_number().over(sampling_window))
        .filter(col("draw_no") <= cells_per_group)
        .withColumns(
            {
                "draw_no": row_number().over(
                    Window.partitionBy(*stratum_key).orderBy("cell_id")
                ),
                "column": row_number().over(
                    Window.partitionBy("subset").orderBy("cell_id")
                ),
                "n_columns": count("*").over(Window.partitionBy("subset")).cast("int"),
            }
        )
        .checkpoint()
    )

    gene_window = Window.partitionBy("subset", "gene")
    zeros_before = (
        col("column") - 1 - lag("column", default=0).over(gene_window.orderBy("column"))
    )
    counts = (
        build_count_matrix(
            umi_counts.join(sampled, "cell_id", "left_semi"),
            sampled.drop(group_column),
            genes,
        )
        .withColumns(
            {"n_expressing": count("*").over(gene_window), "zeros_before": zeros_before}
        )
        .filter(col("n_expressing") >= MIN_EXPORTED_CELLS)
        .checkpoint()
    )

    # Build each line from its row label and its fields in column order, prefixing each count with the zeros before it.
    fields = array_join(
        sort_array(collect_list(struct("column", "field")))["field"], ""
    )
    headers = (
        sampled.withColumn("field", format_string(',"%d"', "cell_id"))
        .groupBy("subset")
        .agg(concat(lit('""'), fields).alias("line"))
    )
    row_label = format_string('"%s"', replace("gene", lit('"'), lit('""')))
    gene_lines = (
        counts.withColumn(
            "field", concat(repeat(lit(",0"), col("zeros_before")), lit(","), "umis")
        )
        .groupBy("subset", "gene")
        .agg(
            concat(
                row_label,
                fields,
                repeat(lit(",0"), F.max("n_columns") - F.max("column")),
            ).alias("line")
        )
    )
    subsets = [
        row.subset
        for row in collect_bounded(sampled.select("subset").distinct(), MAX_GROUPS)
    ]
    folder = f"{output_dir}/filtered_counts"
    (
        headers.unionByName(gene_lines, allowMissingColumns=True)
        .withColumn(
            "file_no", array_position(lit(subsets).cast("array<string>"), col("subset"))
        )
        .repartition("file_no")
        .sortWithinPartitions("file_no", asc_nulls_first("gene"))
        .select("file_no", "line")
        .write.partitionBy("file_no")
        .mode("overwrite")
        .text(folder)
    )
    for file_no, subset in enumerate(subsets, start=1):
        # Percent-encode the subset, as file names cannot contain slashes or, in Hadoop, colons.
        stem = re.sub("[/:%]", lambda match: f"%{ord(match[0]):02X}", subset)
        rename_part_file(
            spark,
            f"{folder}/file_no={file_no}",
            f"{folder}/{SUBSET_FILE_GLOB.replace('*', stem)}",
        )

    scalar_columns = [
        column
        for column, dtype in cells.dtypes
        if not dtype.startswith(("array", "struct", "map"))
    ]
    metadata = cells.join(sampled, "cell_id", "left_semi").select(*scalar_columns)
    metadata.write.csv(
        f"{output_dir}/cells.csv", mode="overwrite", header=True, **CSV_NO_TRIM_OPTIONS
    )
    return (
        sampled.join(
            eligible.groupBy(*stratum_key).agg(count("*").alias("n_available")),
            stratum_key,
        )
        .join(
            counts.groupBy("subset").agg(count_distinct("gene").alias("n_genes")),
            "subset",
            "left",
        )
        .join(
            counts.groupBy("cell_id").agg(F.sum("umis").alias("umis")),
            "cell_id",
            "left",
        )
        .fillna(0, ["n_genes", "umis"])
        .select(*stratum_key, "draw_no", "cell_id", "n_available", "n_genes", "umis")
    )
