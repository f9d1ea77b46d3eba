"""Gene expression by cell group: averages, distributions, marker genes and heatmaps.

The helper functions expect cells and counts with a ``group`` column containing a cell type or cluster.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    log2,
    pandas_udf,
    percentile_approx,
    rank,
    rint,
    sqrt,
    stddev_samp,
    when,
)

from cellweave.functions.counts import (
    COUNTS_PER_CELL,
    MAX_GROUPS,
    broadcast_if_small,
    collect_bounded,
    normalize_counts,
)
from cellweave.functions.ranks import (
    SUMMARY_QUANTILES,
    SUMMARY_COLUMNS,
    exact_quantiles,
    with_running_total,
    value_bucket,
)
from cellweave.functions.storage import CSV_NO_TRIM_OPTIONS, resolve_output_dir

MIN_GROUP_CELLS = 3
MIN_EXPRESSING_FRACTION = 0.25
MIN_LOG2_FOLD_CHANGE = 0.25
MAX_MARKER_P = 0.01
MIN_P_VALUE = 1e-300

TOP_MARKER_COUNTS = (5, 10, 20)
MARKER_ZSCORE_RANGE = (-1.5, 1.4)
PANEL_ZSCORE_RANGE = (-2.5, 2.5)

SKETCH_STEPS = 200
SKETCH_ACCURACY = 1000


def build_group_gene_grid(cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Return one row per group and gene with the group's ``n_cells``, used to densify sparse aggregates."""
    group_sizes = cells.groupBy("group").agg(count("*").alias("n_cells"))
    groups = [
        row.group for row in collect_bounded(group_sizes.select("group"), MAX_GROUPS)
    ]
    group_array = lit(groups).cast(f"array<{dict(cells.dtypes)['group']}>")
    return genes.withColumn("group", explode(group_array)).join(group_sizes, "group")


def compute_group_averages(
    counts: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Compute mean counts per 10,000 and its log1p for each group and row of ``genes``, including zeros."""
    sums = counts.groupBy("group", "gene").agg(
        count("*").alias("n_expressing"),
        F.sum(col("umis") / col("n_count") * COUNTS_PER_CELL).alias("total"),
    )
    return (
        build_group_gene_grid(cells, genes)
        .join(sums, ["group", "gene"], "left")
        .fillna(0, ["n_expressing", "total"])
        .withColumn("mean_expr", col("total") / col("n_cells"))
        .withColumn("log_mean", log1p("mean_expr"))
    )


def heat(low: float, high: float) -> Column:
    """Return the clipped z-score of each gene's ``log_mean`` across groups, or 0 for a constant gene."""
    gene_window = Window.partitionBy("gene")
    stddev = stddev_samp("log_mean").over(gene_window)
    zscore = (col("log_mean") - avg("log_mean").over(gene_window)) / stddev
    # Use a tolerance so that floating-point noise between equal means is not amplified into a signal.
    return when(stddev > 1e-12, greatest(least(zscore, lit(high)), lit(low))).otherwise(
        0.0
    )


def summarize_expression(
    counts: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Compute exact six-number summaries of ``logn`` for each group and row of ``genes``, including zeros."""
    values = counts.join(
        broadcast_if_small(genes), "gene", "left_semi"
    ).withColumnRenamed("logn", "value")
    return exact_quantiles(
        values,
        build_group_gene_grid(cells, genes),
        ["group", "gene"],
        SUMMARY_QUANTILES,
    ).select(
        "group",
        "gene",
        "n_cells",
        col("n_positive").alias("n_expressing"),
        *SUMMARY_COLUMNS,
    )


def compute_fold_changes(averages: DataFrame) -> DataFrame:
    """Compute one-vs-rest log2 fold changes and fractions of expressing cells for each group and gene."""
    gene_window = Window.partitionBy("gene")
    n_cells = col("n_cells")
    n_others = col("n_others")
    others_mean = greatest(col("all_total") - col("total"), lit(0.0)) / n_others
    return (
        averages.withColumns(
            {
                "n_others": F.sum(n_cells).over(gene_window) - n_cells,
                "all_expressing": F.sum("n_expressing").over(gene_window),
                "all_total": F.sum("total").over(gene_window),
            }
        )
        .where(least(n_cells, n_others) >= MIN_GROUP_CELLS)
        .withColumns(
            {
                "pct_1": col("n_expressing") / n_cells,
                "pct_2": (col("all_expressing") - col("n_expressing")) / n_others,
                "avg_log2fc": log2(1 + col("mean_expr")) - log2(1 + others_mean),
            }
        )
    )


def rank_sum_test(counts: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Add a two-sided Wilcoxon ``p_val`` to ``compute_fold_changes`` rows, with tie and continuity corrections.

    Only nonzero values are ranked, once per distinct value. The implicit zeros form a single tie group
    below them, whose rank is derived from its size.
    """

    @pandas_udf("double")
    def two_sided_p_value(z: pd.Series) -> pd.Series:
        return (z / math.sqrt(2)).map(math.erfc)

    tested_genes = broadcast_if_small(comparisons.select("gene"))
    value_counts = (
        counts.join(tested_genes, "gene", "left_semi")
        .groupBy("gene", "logn", "group")
        .count()
    )
    n_compared = comparisons.agg(F.max(col("n_cells") + col("n_others"))).first()[0]
    tie_window = Window.partitionBy("gene", "bucket", "logn")
    frequency = col("count")
    n_tied = col("tied").cast("double")
    rank_sums = (
        with_running_total(
            value_counts,
            ["gene"],
            value_bucket(col("logn"), lit(n_compared)),
            ["logn"],
            "count",
        )
        .withColumns(
            {
                "smaller": F.min("before").over(tie_window),
                "tied": F.sum(frequency).over(tie_window),
            }
        )
        .groupBy("gene", "group")
        .agg(
            F.sum(frequency * (col("smaller") + (n_tied + 1) / 2)).alias(
                "stored_ranks"
            ),
            F.sum(frequency * (n_tied * n_tied - 1)).alias("ties"),
        )
        .checkpoint()
    )
    gene_ties = rank_sums.groupBy("gene").agg(F.sum("ties").alias("stored_ties"))

    n_cells = col("n_cells").cast("double")
    n_others = col("n_others")
    n_expressing = col("n_expressing")
    n = n_cells + n_others
    n_zeros = n - col("all_expressing")
    rank_sum = (
        col("stored_ranks")
        + n_expressing * n_zeros
        + (n_cells - n_expressing) * (n_zeros + 1) / 2
    )
    tie_term = col("stored_ties") + n_zeros * (n_zeros * n_zeros - 1)
    variance = n_cells * n_others / 12 * (n + 1 - tie_term / (n * (n - 1)))
    abs_deviation = greatest(F.abs(rank_sum - n_cells * (n + 1) / 2) - 0.5, lit(0.0))
    return (
        comparisons.join(rank_sums.drop("ties"), ["gene", "group"], "left")
        .join(gene_ties, "gene", "left")
        .fillna(0, ["stored_ranks", "stored_ties"])
        .withColumn(
            "p_val",
            two_sided_p_value(
                when(variance > 0, abs_deviation / sqrt(variance)).otherwise(0.0)
            ),
        )
        .withColumn(
            "p_val", when(col("p_val") < MIN_P_VALUE, 0.0).otherwise(col("p_val"))
        )
    )


def find_markers(counts: DataFrame, averages: DataFrame, n_genes: int) -> DataFrame:
    """Find each group's positive markers, with ``marker_rank`` by fold change. Only prefiltered genes are tested."""
    candidates = compute_fold_changes(averages).where(
        (greatest("pct_1", "pct_2") >= MIN_EXPRESSING_FRACTION)
        & (col("avg_log2fc") >= MIN_LOG2_FOLD_CHANGE)
    )
    fold_change_window = Window.partitionBy("group").orderBy(
        F.round("avg_log2fc", 9).desc()
    )
    return (
        rank_sum_test(counts, candidates.checkpoint())
        .where(col("p_val") < MAX_MARKER_P)
        .select(
            "group",
            "gene",
            "pct_1",
            "pct_2",
            "avg_log2fc",
            "p_val",
            least(col("p_val") * n_genes, lit(1.0)).alias("p_val_adj"),
            rank().over(fold_change_window).alias("marker_rank"),
        )
        .checkpoint()
    )


def build_marker_heatmap(
    markers: DataFrame, averages: DataFrame, top: int
) -> DataFrame:
    """Return per-group mean expression and clipped z-scores for genes among the ``top`` markers of any group."""
    top_markers = markers.where(col("marker_rank") <= top).select(
        "gene", "group", "marker_rank"
    )
    return (
        averages.join(top_markers, "gene", "left_semi")
        .join(top_markers, ["gene", "group"], "left")
        .select(
            "gene",
            "group",
            "marker_rank",
            "mean_expr",
            heat(*MARKER_ZSCORE_RANGE).alias("heat"),
        )
    )


def average_expression(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Compute each gene's mean normalized expression per cell type, including zeros."""
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet").select("gene")

    cell_groups = cells.select("cell_id", col(group_column).alias("group")).dropna()
    return compute_group_averages(
        normalize_counts(umi_counts, cell_groups, genes), cell_groups, genes
    ).select(
        col("group").alias(group_column),
        "gene",
        "n_cells",
        "n_expressing",
        "mean_expr",
        "log_mean",
    )


def panel_heatmap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group_column: str = "cell_type",
) -> DataFrame:
    """The heatmap of the list 'heatmap_panel' over cell types. Writes ``unknown_entries.csv``."""
    output_dir = resolve_output_dir(spark, output_dir, "panel_heatmap")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    curated_lists = spark.read.parquet(f"{data_dir}/curated_lists.parquet")

    panel_entries = (
        curated_lists.where(col("list_name") == "heatmap_panel")
        .groupBy(col("entry").alias("gene"))
        .agg(F.min("entry_no").alias("panel_no"))
    )
    unmatched = panel_entries.join(genes, "gene", "left_anti")
    unmatched.write.csv(
        f"{output_dir}/unknown_entries.csv",
        mode="overwrite",
        header=True,
        **CSV_NO_TRIM_OPTIONS,
    )

    panel = panel_entries.join(genes, "gene", "left_semi")
    cell_groups = cells.select("cell_id", col(group_column).alias("group")).dropna()
    return compute_group_averages(
        normalize_counts(umi_counts, cell_groups, genes, panel), cell_groups, panel
    ).select(
        col("group").alias(group_column),
        "gene",
        "panel_no",
        "log_mean",
        heat(*PANEL_ZSCORE_RANGE).alias("heat"),
    )


def gene_violin_table(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Summarize the expression distribution of each gene in the 'violin_panel' list per cell type, including zeros."""
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet").select("gene")
    curated_lists = spark.read.parquet(f"{data_dir}/curated_lists.parquet")

    panel_entries = curated_lists.where(col("list_name") == "violin_panel").select(
        col("entry").alias("gene")
    )
    panel = genes.join(panel_entries, "gene", "left_semi")
    cell_groups = cells.select("cell_id", col(group_column).alias("group")).dropna()
    counts = normalize_counts(umi_counts, cell_groups, genes, panel)
    return summarize_expression(counts, cell_groups, panel).withColumnRenamed(
        "group", group_column
    )


def approximate_expression_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each expressed gene per cell type, including zeros, within 0.5% rank error.

    A mergeable sketch summarizes the nonzero values at evenly spaced percentiles. Each requested quantile
    is offset by the number of implicit zeros and looked up in the sketch, or is 0 if it falls among the zeros.
    """
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = (
        spark.read.parquet(f"{data_dir}/cells.parquet")
        .select("cell_id", "cell_type")
        .dropna()
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    probabilities = [step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)]
    sketches = (
        normalize_counts(umi_counts, cells, genes)
        .groupBy("cell_type", "gene")
        .agg(
            count("*").alias("n_expressing"),
            percentile_approx("logn", probabilities, SKETCH_ACCURACY).alias("steps"),
        )
        .join(cells.groupBy("cell_type").agg(count("*").alias("n_cells")), "cell_type")
    )

    n_cells = col("n_cells")
    n_expressing = col("n_expressing")
    quantile_cols = []
    for percentile in (25, 50, 75, 95):
        nonzero_rank = ceil(n_cells * percentile / 100) - (n_cells - n_expressing)
        step = rint((nonzero_rank - 0.5) / n_expressing * SKETCH_STEPS).cast("int")
        quantile_cols.append(
            when(nonzero_rank > 0, get("steps", step))
            .otherwise(0.0)
            .alias(f"q{percentile}")
        )
    return sketches.select("cell_type", "gene", n_cells, n_expressing, *quantile_cols)


def group_markers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group_column: str = "cell_type",
) -> DataFrame:
    """Find each cell type's positive markers against all other annotated cells and write them to ``markers.csv``."""
    output_dir = resolve_output_dir(spark, output_dir, "group_markers")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet").select("gene")

    cell_groups = cells.select("cell_id", col(group_column).alias("group")).dropna()
    counts = (
        normalize_counts(umi_counts, cell_groups, genes).drop("cell_id").checkpoint()
    )
    markers = (
        find_markers(
            counts, compute_group_averages(counts, cell_groups, genes), genes.count()
        )
        .drop("marker_rank")
        .withColumnRenamed("group", group_column)
    )

    report = markers.orderBy(group_column, "p_val", col("avg_log2fc").desc(), "gene")
    report.write.csv(
        f"{output_dir}/markers.csv",
        mode="overwrite",
        header=True,
        **CSV_NO_TRIM_OPTIONS,
    )
    return markers


def top_marker_heatmap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group_column: str = "cell_type",
) -> DataFrame:
    """Build a heatmap of each cell type's top 10 markers and write the top 5, 10 and 20 to ``top_markers``."""
    output_dir = resolve_output_dir(spark, output_dir, "top_marker_heatmap")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet").select("gene")

    cell_groups = cells.select("cell_id", col(group_column).alias("group")).dropna()
    counts = (
        normalize_counts(umi_counts, cell_groups, genes).drop("cell_id").checkpoint()
    )
    averages = compute_group_averages(counts, cell_groups, genes).checkpoint()
    markers = find_markers(counts, averages, genes.count())

    (
        markers.withColumn("top", explode(lit(list(TOP_MARKER_COUNTS))))
        .where(col("marker_rank") <= col("top"))
        .withColumnRenamed("group", group_column)
        .write.parquet(f"{output_dir}/top_markers", mode="overwrite", partitionBy="top")
    )
    return (
        build_marker_heatmap(markers, averages, top=10)
        .drop("mean_expr")
        .withColumnRenamed("group", group_column)
    )
