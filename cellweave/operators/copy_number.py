"""Infer copy-number profiles from gene expression (Tirosh et al., 2016).

A gain or loss shifts the expression of all genes in a chromosomal region. A moving average along the genome
smooths out gene-specific regulation and preserves that shift, measured against groups of normal reference cells.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    try_divide,
    when,
)

from cellweave.functions.blocks import (
    GLOBAL_SCOPE,
    block_to_dense,
    iter_rows,
    build_matrix_blocks,
    join_models_to_blocks,
    sum_over_blocks,
)
from cellweave.functions.counts import (
    broadcast_if_small,
    build_counts_with_totals,
    join_cells,
)
from cellweave.functions.ranks import exact_quantiles
from cellweave.functions.storage import (
    CSV_NO_TRIM_OPTIONS,
    ensure_checkpoint_dir,
    resolve_output_dir,
    glob_paths,
)
from cellweave.sources.text_files import (
    LINE_SCHEMA,
    read_delivered_lines,
    get_latest_lines,
    read_text_lines,
)

REFERENCE_GROUPS = ("Guard_cell", "Wall_cell")
MIN_MEAN_COUNT = 0.1
MAX_DEVIATION = 3.0
HALF_WINDOW = 50
NOISE_THRESHOLD_SD = 1.5
MAX_RATIOS_PER_BATCH = 2**18
# Genes and positions repeat for every cell, so large Parquet pages spanning many cells compress well.
RATIO_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 2**19,
    "parquet.page.size": 4 * 2**20,
}

EXPERIMENT_FILE_GLOB = "*/{counts.mat,label.txt,ref.txt}"
EXPERIMENT_PATH_PATTERN = r"^cnv/[^/]+/(counts\.mat|label\.txt|ref\.txt)\z"
COUNT_LINE_PATTERN = r"^[^\t]*+[0-9\t]*+\z"
GENE_ORDER_SCHEMA = "gene string, chrom string, start_pos int, end_pos int"


def _triangular_window_sums(values: np.ndarray) -> np.ndarray:
    """Compute row-wise window sums with weight 51 - k at distance k, using two rolling sums of width 51."""
    for _ in range(2):
        cumulative = np.pad(values, ((0, 0), (HALF_WINDOW + 1, HALF_WINDOW))).cumsum(
            axis=1
        )
        values = cumulative[:, HALF_WINDOW + 1 :] - cumulative[:, : -HALF_WINDOW - 1]
    return values[:, HALF_WINDOW:-HALF_WINDOW]


def _find_chromosome_starts(block) -> np.ndarray:
    """Return the index of each chromosome's first gene."""
    return np.flatnonzero(np.append(True, block.chrom[1:] != block.chrom[:-1]))


def _smooth_expression(block) -> np.ndarray:
    """Return a block's deviations from the reference range, smoothed per chromosome and median-centered per cell."""
    expression = block_to_dense(block, len(block.chrom))
    expression = (expression - expression.clip(block.low, block.high)).clip(
        -MAX_DEVIATION, MAX_DEVIATION
    )
    chromosomes = np.split(expression, _find_chromosome_starts(block)[1:], axis=1)
    expression = np.hstack(
        [
            _triangular_window_sums(chrom)
            / _triangular_window_sums(np.ones_like(chrom[:1]))
            for chrom in chromosomes
        ]
    )
    return expression - np.median(expression, axis=1, keepdims=True)


def _compute_raw_ratios(block) -> np.ndarray:
    """Convert a block's smoothed log2 deviations from the smoothed reference range to ratios."""
    smoothed = _smooth_expression(block)
    return 2 ** (smoothed - smoothed.clip(block.smoothed_low, block.smoothed_high))


def _compute_denoised_ratios(block) -> np.ndarray:
    """Return a profile block's cells-by-genes ratios, setting those within the noise threshold to the neutral value."""
    ratios = _compute_raw_ratios(block)
    return np.where(
        np.abs(ratios - block.neutral) <= block.noise, block.neutral, ratios
    )


def _compute_group_means(
    blocks: DataFrame, matrix_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Compute ``n_cells`` and the per-gene ``means`` of ``matrix_fn(block)`` by scope and group number (``part``)."""

    def sum_by_group(block) -> Iterator[tuple[int, np.ndarray]]:
        matrix = matrix_fn(block)
        for group_no in np.unique(block.group_no).tolist():
            group_mask = block.group_no == group_no
            yield group_no, np.append(group_mask.sum(), matrix[group_mask].sum(axis=0))

    total = col("total")
    means = transform(F.slice(total, 2, size(total)), lambda value: value / total[0])
    return sum_over_blocks(blocks, sum_by_group).select(
        "scope", "part", total[0].cast("long").alias("n_cells"), means.alias("means")
    )


def _compute_reference_ranges(
    reference_blocks: DataFrame, matrix_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Compute each gene's minimum and maximum mean across the reference groups, as arrays per scope."""
    return (
        _compute_group_means(reference_blocks, matrix_fn)
        .select("scope", posexplode("means").alias("gene_no", "mean"))
        .groupBy("scope", "gene_no")
        .agg(F.min("mean").alias("low"), F.max("mean").alias("high"))
        .groupBy("scope")
        .agg(sort_array(collect_list(struct("gene_no", "low", "high"))).alias("genes"))
        .select("scope", "genes.low", "genes.high")
    )


def build_profile_blocks(
    counts: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Build blocks of non-empty cells with the model used by ``compute_gene_ratios`` and ``summarize_by_chromosome``.

    ``counts`` has cell_id, gene and umis > 0; ``cells`` has scope, cell_id, group and is_reference. Each
    scope is an independent experiment, and scopes without reference cells produce no blocks. The dense ratios
    are cheaper to compute from a sparse block than to store, so each step recomputes them as needed.
    The join on cell_id is skipped if ``counts`` already has scope and ``n_count``.
    """
    cells = cells.join(
        counts.groupBy("cell_id").agg(F.sum("umis").alias("n_count")), "cell_id"
    ).checkpoint()
    scope_sizes = cells.groupBy("scope").agg(F.count("*").alias("n_cells"))
    median_depths = exact_quantiles(
        cells.withColumnRenamed("n_count", "value"),
        scope_sizes,
        ["scope"],
        {"median_total": 0.5},
    )
    if not {"scope", "n_count"} <= set(counts.columns):
        counts = join_cells(
            counts.select("cell_id", "gene", "umis"),
            cells.select("cell_id", "scope", "n_count"),
        )
    counts = counts.join(broadcast_if_small(median_depths.checkpoint()), "scope")

    genome_window = Window.partitionBy("scope").orderBy("chrom", "start_pos", "gene")
    expressed_genes = (
        counts.groupBy("scope", "gene", "n_cells")
        .agg(F.sum("umis").alias("total"))
        .filter(col("total") / col("n_cells") >= MIN_MEAN_COUNT)
        .join(genes.select("gene", "chrom", "start_pos").dropna(), "gene")
        .select(
            "scope",
            "gene",
            "chrom",
            "start_pos",
            (row_number().over(genome_window) - 1).alias("gene_no"),
        )
        .checkpoint()
    )
    entries = counts.join(
        broadcast_if_small(expressed_genes), ["scope", "gene"]
    ).withColumn("value", log2(1 + col("umis") * col("median_total") / col("n_count")))
    group_no = row_number().over(Window.partitionBy("scope").orderBy("group"))
    groups = broadcast_if_small(
        cells.select("scope", "group").distinct().withColumn("group_no", group_no)
    )
    # Put reference cells in separate blocks, since fitting the model reads only those cells.
    prefixed_scope = concat(when(col("is_reference"), "r").otherwise("o"), "scope")
    scoped_cells = (
        cells.join(groups, ["scope", "group"])
        .withColumn("scope", prefixed_scope)
        .drop("n_count", "is_reference")
    )
    blocks = build_matrix_blocks(scoped_cells, entries).withColumns(
        {"is_reference": col("scope").startswith("r"), "scope": substr("scope", lit(2))}
    )
    reference_blocks = blocks.filter(col("is_reference"))

    model = (
        expressed_genes.groupBy("scope")
        .agg(
            sort_array(
                collect_list(struct("gene_no", "gene", "chrom", "start_pos"))
            ).alias("genes")
        )
        .select("scope", "genes.gene", "genes.chrom", "genes.start_pos")
    )
    raw_ranges = _compute_reference_ranges(
        join_models_to_blocks(reference_blocks, model),
        lambda block: block_to_dense(block, len(block.chrom)),
    )
    model = model.join(raw_ranges, "scope").checkpoint()
    smoothed_ranges = _compute_reference_ranges(
        join_models_to_blocks(reference_blocks, model), _smooth_expression
    )
    model = model.join(
        smoothed_ranges.toDF("scope", "smoothed_low", "smoothed_high"), "scope"
    ).checkpoint()

    def compute_moments(block) -> Iterator[tuple[int, np.ndarray]]:
        deviations = _compute_raw_ratios(block) - 1
        yield 0, np.array([deviations.size, deviations.sum(), (deviations**2).sum()])

    count, total, sum_squares = (col("total")[i] for i in range(3))
    variance = greatest(
        try_divide(sum_squares - total * total / count, count - 1), lit(0.0)
    )
    noise_stats = sum_over_blocks(
        join_models_to_blocks(reference_blocks, model), compute_moments
    ).select(
        "scope",
        (1 + total / count).alias("neutral"),
        (NOISE_THRESHOLD_SD * sqrt(variance)).alias("noise"),
    )
    return join_models_to_blocks(blocks, model.join(noise_stats, "scope").checkpoint())


def compute_gene_ratios(profiles: DataFrame, cell_column: str) -> DataFrame:
    """Compute the ``ratio`` per cell and expressed gene from ``build_profile_blocks``; the reference baseline is 1."""

    def explode_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            ratios = _compute_denoised_ratios(block)
            scopes = pa.repeat(block.scope, len(ratios))
            cells = pa.record_batch(
                {
                    "scope": scopes,
                    cell_column: getattr(block, cell_column),
                    "group": block.group,
                }
            )
            genes = pa.record_batch(
                {"gene": block.gene, "chrom": block.chrom, "start_pos": block.start_pos}
            )
            for flat_indices in np.array_split(
                np.arange(ratios.size), 1 + ratios.size // MAX_RATIOS_PER_BATCH
            ):
                cell_idx, gene_idx = np.divmod(flat_indices, len(genes))
                columns = [
                    *cells.take(cell_idx).columns,
                    *genes.take(gene_idx).columns,
                    ratios[cell_idx, gene_idx],
                ]
                yield pa.record_batch(
                    columns, [*cells.column_names, *genes.column_names, "ratio"]
                )

    array_columns = (cell_column, "group", "gene", "chrom", "start_pos")
    schema_template = profiles.select(
        "scope", *(get(name, 0).alias(name) for name in array_columns)
    )
    return profiles.mapInArrow(
        explode_ratios, f"{schema_template.schema.toNullable().toDDL()}, ratio double"
    )


def summarize_by_chromosome(profiles: DataFrame, cell_column: str) -> DataFrame:
    """Compute the gene count and mean, min and max ratio per cell and chromosome from ``build_profile_blocks``."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            starts = _find_chromosome_starts(block)
            for chrom, ratios in zip(
                block.chrom[starts],
                np.split(_compute_denoised_ratios(block), starts[1:], axis=1),
            ):
                yield pa.record_batch(
                    {
                        "scope": pa.repeat(block.scope, len(ratios)),
                        cell_column: getattr(block, cell_column),
                        "chrom": pa.repeat(chrom, len(ratios)),
                        "group": block.group,
                        "n_genes": np.full(len(ratios), ratios.shape[1]),
                        "mean_ratio": ratios.mean(axis=1),
                        "min_ratio": ratios.min(axis=1),
                        "max_ratio": ratios.max(axis=1),
                    }
                )

    schema_template = profiles.select(
        "scope", *(get(name, 0).alias(name) for name in (cell_column, "chrom", "group"))
    )
    metrics_ddl = "n_genes long, mean_ratio double, min_ratio double, max_ratio double"
    return profiles.mapInArrow(
        summarize, f"{schema_template.schema.toNullable().toDDL()}, {metrics_ddl}"
    )


def copy_number_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reference_groups: Sequence[str] = REFERENCE_GROUPS,
    group_column: str = "cell_type",
    gene_models: str | None = None,
) -> DataFrame:
    """Return per-chromosome copy-number ratios for cells with a group, and write ``ratios`` per cell and gene.

    ``gene_models`` is the path to a Parquet table of gene positions, for atlases that do not include them.
    """
    output_dir = resolve_output_dir(spark, output_dir, "copy_number_profile")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").filter(
        isnotnull(group_column)
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    gene_positions = spark.read.parquet(gene_models) if gene_models else genes

    counts = build_counts_with_totals(
        umi_counts, cells.select("cell_id", lit(GLOBAL_SCOPE).alias("scope")), genes
    )
    cell_groups = cells.select(
        lit(GLOBAL_SCOPE).alias("scope"),
        "cell_id",
        col(group_column).alias("group"),
        col(group_column)
        .cast("string")
        .isin(list(reference_groups))
        .alias("is_reference"),
    )
    profiles = build_profile_blocks(counts, cell_groups, gene_positions)

    ratios = (
        compute_gene_ratios(profiles, "cell_id")
        .drop("scope")
        .withColumnRenamed("group", group_column)
    )
    ratios.write.options(**RATIO_WRITE_OPTIONS).parquet(
        f"{output_dir}/ratios", mode="overwrite"
    )
    return (
        summarize_by_chromosome(profiles, "cell_id")
        .drop("scope")
        .withColumnRenamed("group", group_column)
    )


def copy_number_by_type(
    spark: SparkSession,
    data_dir: str,
    reference_groups: Sequence[str] = REFERENCE_GROUPS,
    group_column: str = "cell_type",
) -> DataFrame:
    """Return the mean ratio per group and gene, an aggregate small enough to plot as a genome-wide heatmap."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").filter(
        isnotnull(group_column)
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    counts = build_counts_with_totals(
        umi_counts, cells.select("cell_id", lit(GLOBAL_SCOPE).alias("scope")), genes
    )
    cell_groups = cells.select(
        lit(GLOBAL_SCOPE).alias("scope"),
        "cell_id",
        col(group_column).alias("group"),
        col(group_column)
        .cast("string")
        .isin(list(reference_groups))
        .alias("is_reference"),
    )
    profiles = build_profile_blocks(counts, cell_groups, genes)

    group_names = (
        profiles.select(inline(arrays_zip("group_no", "group")))
        .toDF("part", group_column)
        .distinct()
    )
    gene_positions = profiles.select("scope", "gene", "chrom", "start_pos").limit(1)
    return (
        _compute_group_means(profiles, _compute_denoised_ratios)
        .join(group_names, "part")
        .join(broadcast(gene_positions), "scope")
        .select(
            group_column,
            "n_cells",
            inline(arrays_zip("gene", "chrom", "start_pos", "means")),
        )
        .select(
            group_column,
            "gene",
            "chrom",
            "start_pos",
            "n_cells",
            col("means").alias("mean_ratio"),
        )
    )


def _validate_experiments(
    lines: DataFrame, header: DataFrame, body: DataFrame
) -> DataFrame:
    """Return one row per experiment with its validation error in ``problem``, or null if it is valid."""
    header_checks = header.groupBy("experiment").agg(
        F.count("*").alias("width"),
        (F.count("*") > count_distinct("cell_name")).alias("repeats_cell"),
    )
    only_digits = col("text").rlike(COUNT_LINE_PATTERN) & ~col("text").contains("\t\t")
    body_checks = body.groupBy("experiment").agg(
        (F.count("*") > count_distinct("gene")).alias("repeats_gene"),
        collect_set(size("fields").cast("long") - 1).alias("widths"),
        bool_and(only_digits).alias("only_digits"),
    )
    validation_error = (
        when(col("n_files") < 3, "missing_file")
        .when(col("repeats_cell") | col("repeats_gene"), "repeated_name")
        .when(col("widths") != array("width"), "wrong_line_length")
        .when(~col("only_digits"), "bad_count")
    )
    return (
        lines.groupBy("experiment")
        .agg(count_if("is_first").alias("n_files"))
        .join(header_checks, "experiment", "left")
        .join(body_checks, "experiment", "left")
        .select("experiment", validation_error.alias("problem"))
    )


def _profile_experiments(
    lines: DataFrame, genes: DataFrame, output_dir: str
) -> DataFrame:
    """Parse, validate and profile the experiments in ``lines``, each with three files under cnv/<experiment>/."""
    spark = lines.sparkSession
    path_parts = split("file_path", "/")
    file_name = col("file")
    fields = col("fields")
    lines = get_latest_lines(lines).withColumns(
        {
            "experiment": get(path_parts, 1),
            "file": get(path_parts, 2),
            "fields": split("text", "\t"),
        }
    )
    matrix_lines = lines.filter(file_name == "counts.mat")
    header = matrix_lines.filter(col("is_first")).select(
        "experiment", posexplode(fields).alias("column", "cell_name")
    )
    body = matrix_lines.filter(~col("is_first")).withColumn("gene", fields[0])
    validation_results = _validate_experiments(lines, header, body).checkpoint()
    valid_experiments = validation_results.filter(isnull("problem"))

    # Normalize cell names before joining labels to the matrix, whose header uses '.' in place of '-'.
    labels = (
        lines.filter((file_name == "label.txt") & (size(fields) == 2))
        .groupBy("experiment", translate(fields[0], "-", ".").alias("cell_name"))
        .agg(min_by(get(fields, 1), "line_no").alias("group"))
    )
    reference_groups = (
        lines.filter(file_name == "ref.txt")
        .select("experiment", explode(split("text", ",")).alias("group"))
        .distinct()
    )
    joined_cells = (
        header.join(labels, ["experiment", "cell_name"], "full")
        .join(valid_experiments, "experiment", "left_semi")
        .join(
            reference_groups.withColumn("is_reference", lit(True)),
            ["experiment", "group"],
            "left",
        )
        .fillna(False, ["is_reference"])
        # These IDs are join keys for this run only; checkpoint immediately to keep them stable across task retries.
        .withColumn("cell_id", monotonically_increasing_id())
        .checkpoint()
    )
    cells = joined_cells.dropna(subset=["column", "group"])

    # Append labels for experiments not yet written, then report invalid and unmatched inputs.
    normalized_labels = joined_cells.filter(isnotnull("group")).select(
        "cell_name", "group", "experiment"
    )
    if glob_paths(spark, f"{output_dir}/labels.tsv"):
        existing_labels = spark.read.csv(
            f"{output_dir}/labels.tsv", schema=normalized_labels.schema, sep="\t"
        )
        normalized_labels = normalized_labels.join(
            existing_labels.select("experiment").distinct(), "experiment", "left_anti"
        )
    normalized_labels.write.partitionBy("experiment").csv(
        f"{output_dir}/labels.tsv", mode="append", sep="\t", **CSV_NO_TRIM_OPTIONS
    )

    unmatched_reason = when(isnull("group"), "cell_without_label").when(
        isnull("column"), "label_without_cell"
    )
    unmatched_references = reference_groups.join(
        valid_experiments, "experiment", "left_semi"
    ).join(cells, ["experiment", "group"], "left_anti")
    (
        joined_cells.select(
            "experiment",
            unmatched_reason.alias("problem"),
            col("cell_name").alias("name"),
        )
        .union(
            unmatched_references.select(
                "experiment", lit("reference_without_cells"), "group"
            )
        )
        .unionByName(validation_results, allowMissingColumns=True)
        .filter(isnotnull("problem"))
        .write.csv(
            f"{output_dir}/problems.csv",
            mode="overwrite",
            header=True,
            **CSV_NO_TRIM_OPTIONS,
        )
    )

    # Profile the labelled cells using only genes present in the gene table.
    counts = (
        body.join(genes, "gene", "left_semi")
        .select(
            "experiment",
            "gene",
            posexplode(F.slice(fields, 2, size(fields))).alias("column", "umis"),
        )
        .withColumn("umis", col("umis").try_cast("double"))
        .filter(col("umis") > 0)
        .join(broadcast_if_small(cells), ["experiment", "column"])
        .select("cell_id", "gene", "umis")
        .checkpoint()
    )
    profiles = build_profile_blocks(
        counts, cells.drop("column").withColumnRenamed("experiment", "scope"), genes
    )
    column_mapping = {"scope": "experiment", "group": "cell_group"}
    ratios = compute_gene_ratios(profiles, "cell_name").withColumnsRenamed(
        column_mapping
    )
    ratios.write.options(**RATIO_WRITE_OPTIONS).parquet(
        f"{output_dir}/ratios", mode="overwrite", partitionBy="experiment"
    )
    return summarize_by_chromosome(profiles, "cell_name").withColumnsRenamed(
        column_mapping
    )


def copy_number_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gene_order: str | None = None,
) -> DataFrame:
    """Return per-chromosome copy-number ratios for each experiment directory with counts.mat, label.txt and ref.txt.

    Gene positions come from the gene table, or from the tab-separated file ``gene_order``. Writes ``ratios``
    and ``labels.tsv`` partitioned by experiment; each experiment's labels are written only once. Also writes
    ``problems.csv``, which lists rejected experiments, unmatched cells and reference groups without cells.
    """
    output_dir = resolve_output_dir(spark, output_dir, "copy_number_from_files")
    lines = read_delivered_lines(spark, data_dir, "cnv", EXPERIMENT_FILE_GLOB).filter(
        col("file_path").rlike(EXPERIMENT_PATH_PATTERN)
    )
    if gene_order is None:
        genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    else:
        genes = spark.read.csv(
            gene_order, schema=GENE_ORDER_SCHEMA, sep="\t", mode="FAILFAST"
        )

    return _profile_experiments(lines, genes, output_dir)


def copy_number_experiment(
    spark: SparkSession,
    matrix: str,
    labels: str,
    gene_order: str,
    reference_groups: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Profile a single experiment from explicit file paths, using the same pipeline as ``copy_number_from_files``."""
    output_dir = resolve_output_dir(spark, output_dir, "copy_number_experiment")
    genes = spark.read.csv(
        gene_order, schema=GENE_ORDER_SCHEMA, sep="\t", mode="FAILFAST"
    )
    reference_lines = [
        ("cnv/experiment/ref.txt", datetime.now(), 1, ",".join(reference_groups))
    ]
    lines = (
        spark.createDataFrame(reference_lines, LINE_SCHEMA)
        .unionByName(
            read_text_lines(spark, matrix).withColumn(
                "file_path", lit("cnv/experiment/counts.mat")
            )
        )
        .unionByName(
            read_text_lines(spark, labels).withColumn(
                "file_path", lit("cnv/experiment/label.txt")
            )
        )
    )
    return _profile_experiments(lines, genes, output_dir).drop("experiment")
