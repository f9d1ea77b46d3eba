"""Cell quality control and atlas summary tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from cellweave.functions.counts import (
    IMMUNOGLOBULIN_PREFIX,
    MAX_GROUPS,
    MITOCHONDRIAL_PREFIX,
    broadcast_if_small,
    collect_bounded,
    build_count_matrix,
)
from cellweave.functions.ranks import (
    SUMMARY_QUANTILES,
    SUMMARY_COLUMNS,
    exact_quantiles,
)
from cellweave.functions.search import MAP_COLUMNS, select_mapped_cells
from cellweave.functions.storage import ensure_checkpoint_dir, resolve_output_dir

# Markers of immune, epithelial, red blood and plasma cells, none of which belong in the atlas.
CONTAMINATION_MARKERS = ("PTPRC", "EPCAM", "HBB", "HBA2", "JCHAIN", "CD79A", "CD79B")
EXCLUDED_DATASETS = ("DS05", "DS07")
METRICS = ("n_count", "n_feature", "percent_mt", "percent_ig")
VIEW_GRID_SIZE = 40


@dataclass(frozen=True)
class QualityThresholds:
    """Exclusive thresholds that filter out empty droplets, doublets, dying cells and high-immunoglobulin cells."""

    min_features: int = 200
    max_count: int = 50_000
    max_percent_mt: float = 25.0
    max_percent_ig: float = 2.0

    def passes(self) -> Column:
        """Return a predicate for rows that meet all thresholds. Empty cells have null percentages and fail."""
        within_thresholds = (
            (col("n_feature") > self.min_features)
            & (col("n_count") < self.max_count)
            & (col("percent_mt") < self.max_percent_mt)
            & (col("percent_ig") < self.max_percent_ig)
        )
        return coalesce(within_thresholds, lit(False))


def compute_quality_metrics(
    umi_counts: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Add total UMIs, detected gene count, and mitochondrial and immunoglobulin percentages to ``cells``.

    The input may have several rows per cell and gene. To count distinct genes without shuffling the full matrix,
    each row sets its gene's bit in one of the cell's 64-bit masks, and only the masks are shuffled.
    """
    gene_index = row_number().over(Window.orderBy("gene"))
    gene_bits = genes.select(
        "gene",
        floor(gene_index / 64).alias("mask_no"),
        call_function("shiftleft", lit(1).cast("long"), gene_index % 64).alias("bit"),
    )
    gene, umis = col("gene"), col("umis")
    metrics = (
        umi_counts.filter(umis > 0)
        .join(broadcast_if_small(gene_bits), "gene")
        .groupBy("cell_id", "mask_no")
        .agg(
            bit_or("bit").alias("mask"),
            F.sum(umis).alias("total"),
            F.sum(when(gene.startswith(MITOCHONDRIAL_PREFIX), umis).otherwise(0)).alias(
                "mitochondrial"
            ),
            F.sum(
                when(gene.startswith(IMMUNOGLOBULIN_PREFIX), umis).otherwise(0)
            ).alias("immunoglobulin"),
        )
        .groupBy("cell_id")
        .agg(
            F.sum("total").alias("n_count"),
            F.sum(bit_count("mask")).alias("n_feature"),
            (100.0 * F.sum("mitochondrial") / F.sum("total")).alias("percent_mt"),
            (100.0 * F.sum("immunoglobulin") / F.sum("total")).alias("percent_ig"),
        )
    )
    return cells.join(metrics, "cell_id", "left").fillna(0, ["n_count", "n_feature"])


def validate_marker_genes(genes: DataFrame, markers: Sequence[str]) -> None:
    """Raise ``ValueError`` if a marker is missing from ``genes``, as its all-zero counts would filter out nothing."""
    known = {
        row.gene
        for row in genes.filter(col("gene").isin(list(markers)))
        .select("gene")
        .collect()
    }
    missing = [marker for marker in markers if marker not in known]
    if missing:
        raise ValueError(
            f"Marker genes are not in the gene table: {', '.join(missing)}"
        )


def apply_filters(
    metrics: DataFrame,
    umi_counts: DataFrame,
    limits: QualityThresholds,
    excluded_datasets: Sequence[str],
    markers: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Filter by quality, dataset and markers in order. Return the remaining cells and per-dataset funnel counts."""
    contaminated = (
        umi_counts.filter(col("gene").isin(list(markers)) & (col("umis") > 0))
        .select("cell_id", lit(True).alias("is_contaminated"))
        .distinct()
    )
    flagged_cells = (
        metrics.join(contaminated, "cell_id", "left")
        .withColumn("after_quality", limits.passes())
        .withColumn(
            "after_datasets",
            col("after_quality") & ~col("dataset").isin(list(excluded_datasets)),
        )
        .withColumn(
            "after_markers", col("after_datasets") & col("is_contaminated").isNull()
        )
        .checkpoint()
    )
    funnel = flagged_cells.groupBy("dataset").agg(
        count("*").alias("n_cells"),
        *[
            count_if(step).alias(step)
            for step in ("after_quality", "after_datasets", "after_markers")
        ],
    )
    return flagged_cells.filter(col("after_markers")).select(*metrics.columns), funnel


def summarize_metrics(
    metrics: DataFrame,
    group_columns: Sequence[str],
    metric_columns: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute exact six-number summaries of per-cell metrics for each value of each grouping column."""
    keys = ["group_kind", "group_name", "metric"]
    values = (
        metrics.select(
            *group_columns, *[col(name).cast("double") for name in metric_columns]
        )
        .unpivot(list(group_columns), list(metric_columns), "metric", "value")
        .unpivot(["metric", "value"], list(group_columns), "group_kind", "group_name")
    )
    group_sizes = values.groupBy(*keys).agg(count("value").alias("n_cells"))
    return exact_quantiles(values, group_sizes, keys, SUMMARY_QUANTILES).select(
        *keys, "n_cells", *SUMMARY_COLUMNS
    )


def compute_composition(cells: DataFrame, source: str, group: str) -> DataFrame:
    """Compute each ``group``'s cell count and percentage per ``source`` (sample or dataset), including zeros."""
    group_counts = (
        cells.filter(col(group).isNotNull())
        .groupBy(source, group)
        .agg(count("*").alias("n_cells"))
        .checkpoint()
    )
    group_values = [
        row[0]
        for row in collect_bounded(group_counts.select(group).distinct(), MAX_GROUPS)
    ]
    return (
        group_counts.groupBy(source)
        .agg(F.sum("n_cells").alias("total"))
        .withColumn(
            group,
            explode(lit(group_values).cast(f"array<{dict(cells.dtypes)[group]}>")),
        )
        .join(group_counts, [source, group], "left")
        .fillna(0, ["n_cells"])
        .select(
            source,
            group,
            "n_cells",
            (100.0 * col("n_cells") / col("total")).alias("percentage"),
        )
    )


def build_layout_grids(
    cells: DataFrame, layouts: Mapping[str, Sequence[str]], group_columns: Sequence[str]
) -> DataFrame:
    """Bin each layout, defined by its x and y columns, into a 40 by 40 grid per value of each grouping column.

    Each bin holds the group's ``n_cells`` and mean ``pseudotime``. ``label_x`` and ``label_y`` are the median
    coordinates of the whole group, used to position its label.
    """
    coordinates = array(
        *(
            struct(lit(name), x, y).cast("struct<layout: string, x: double, y: double>")
            for name, (x, y) in layouts.items()
        )
    )
    groups = array(
        *(
            struct(
                lit(name).alias("group_kind"),
                col(name).cast("string").alias("group_name"),
            )
            for name in group_columns
        )
    )
    points = cells.select(
        inline(coordinates), groups.alias("groups"), "pseudotime"
    ).dropna(subset=["x", "y"])
    extents = points.groupBy("layout").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"high_{axis}") for axis in "xy"),
    )
    extents = broadcast(extents.checkpoint())
    group_points = (
        points.join(extents, "layout")
        .select("*", inline("groups"))
        .filter(isnotnull("group_name"))
    )

    # Compute medians on offsets from the layout's minimum coordinates, so the values are non-negative.
    group_keys = ["layout", "group_kind", "group_name"]
    offsets = {axis: col(axis) - col(f"low_{axis}") for axis in "xy"}
    values = group_points.withColumns(offsets).unpivot(
        group_keys, ["x", "y"], "axis", "value"
    )
    group_sizes = values.groupBy(*group_keys, "axis").agg(count("*").alias("n_cells"))
    label_positions = (
        exact_quantiles(values, group_sizes, [*group_keys, "axis"], {"median": 0.5})
        .groupBy(*group_keys)
        .pivot("axis", ["x", "y"])
        .max("median")
        .join(extents, "layout")
        .select(
            *group_keys,
            *((col(axis) + col(f"low_{axis}")).alias(f"label_{axis}") for axis in "xy"),
        )
    )

    def compute_bin_index(axis: str) -> Column:
        position = try_divide(
            VIEW_GRID_SIZE * offsets[axis], col(f"high_{axis}") - col(f"low_{axis}")
        )
        bin_index = least(floor(coalesce(position, lit(0.0))), lit(VIEW_GRID_SIZE - 1))
        return bin_index.cast("int").alias(f"grid_{axis}")

    return (
        group_points.groupBy(
            *group_keys, compute_bin_index("x"), compute_bin_index("y")
        )
        .agg(count("*").alias("n_cells"), avg("pseudotime").alias("mean_pseudotime"))
        .join(label_positions, group_keys)
    )


def atlas_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atlas's gene, cell and matrix entry counts, reduction dimensions and annotation cardinalities."""
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    entries_per_gene = (
        build_count_matrix(umi_counts, cells.select("cell_id"), genes)
        .groupBy("gene")
        .count()
    )
    gene_stats = genes.join(entries_per_gene, "gene", "left").agg(
        count("*").alias("genes"),
        count("count").alias("expressed_genes"),
        F.sum("count").alias("entries"),
    )
    annotations = [
        name
        for name, dtype in cells.dtypes
        if dtype == "string" and name not in ("barcode", "partition")
    ]
    reductions = [
        name
        for name, dtype in cells.dtypes
        if dtype in ("array<float>", "array<double>")
    ]
    cell_stats = cells.agg(
        count("*").alias("cells"),
        *[F.max(array_size(name)).alias(f"{name}_dimensions") for name in reductions],
        *[count_distinct(name).alias(f"distinct_{name}") for name in annotations],
    )
    return (
        gene_stats.unpivot([], None, "measure", "n")
        .union(cell_stats.unpivot([], None, "measure", "n"))
        .fillna(0)
    )


def cell_qc_metrics(
    spark: SparkSession, data_dir: str, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each cell's four quality metrics and whether it passes quality control."""
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select("cell_id")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    return compute_quality_metrics(umi_counts, cells, genes).withColumn(
        "passes", limits.passes()
    )


def qc_filter_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: QualityThresholds = QualityThresholds(),
    excluded_datasets: Sequence[str] = EXCLUDED_DATASETS,
    markers: Sequence[str] = CONTAMINATION_MARKERS,
) -> DataFrame:
    """Return cell counts per dataset after each filter, and write the filtered ``cells`` and ``counts``."""
    output_dir = resolve_output_dir(spark, output_dir, "qc_filter_funnel")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    validate_marker_genes(genes, markers)

    metrics = compute_quality_metrics(umi_counts, cells, genes)
    filtered_cells, funnel = apply_filters(
        metrics, umi_counts, limits, excluded_datasets, markers
    )
    filtered_ids = broadcast_if_small(filtered_cells.select("cell_id"))
    filtered_counts = build_count_matrix(
        umi_counts.join(filtered_ids, "cell_id", "left_semi"), filtered_ids, genes
    )

    filtered_cells.write.parquet(f"{output_dir}/cells", mode="overwrite")
    filtered_counts.write.parquet(f"{output_dir}/counts", mode="overwrite")
    return funnel


def marker_gene_counts(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = CONTAMINATION_MARKERS
) -> DataFrame:
    """Return each cell's raw counts, one column per contamination marker, with ``is_clean`` set if all are 0."""
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select("cell_id")
    validate_marker_genes(spark.read.parquet(f"{data_dir}/genes.parquet"), markers)

    gene = col("gene")
    marker_counts = (
        umi_counts.filter(gene.isin(list(markers)) & (col("umis") > 0))
        .groupBy("cell_id")
        .agg(
            array(
                *[F.sum(when(gene == marker, col("umis"))) for marker in markers]
            ).alias("found")
        )
    )
    columns = [
        coalesce(col("found")[i], lit(0)).alias(f"count_{marker.lower()}")
        for i, marker in enumerate(markers)
    ]
    return cells.join(marker_counts, "cell_id", "left").select(
        "cell_id", *columns, isnull("found").alias("is_clean")
    )


def qc_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each quality metric per dataset and per sample, for violin plots."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select(
        "cell_id", "dataset", "sample_id"
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    metrics = compute_quality_metrics(umi_counts, cells, genes).checkpoint()
    return summarize_metrics(metrics, ["dataset", "sample_id"])


def ig_percent_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 1000
) -> DataFrame:
    """Build a histogram of immunoglobulin percentages with equal-width, right-closed bins, for choosing a cutoff."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    umis = col("umis")
    ig_umis = F.sum(
        when(col("gene").startswith(IMMUNOGLOBULIN_PREFIX), umis).otherwise(0)
    )
    percentages = (
        umi_counts.filter(umis > 0)
        .join(genes, "gene", "left_semi")
        .groupBy("cell_id")
        .agg((100.0 * ig_umis / F.sum(umis)).alias("percent_ig"))
        .join(cells, "cell_id", "left_semi")
        .checkpoint()
    )
    min_percent, max_percent = percentages.agg(
        F.min("percent_ig"), F.max("percent_ig")
    ).first()
    if min_percent is None:
        return spark.createDataFrame(
            [], "bin int, bin_low double, bin_high double, n_cells long"
        )

    bin_width = (max_percent - min_percent) / n_bins
    position = F.round(try_divide(col("percent_ig") - min_percent, lit(bin_width)), 9)
    bin_counts = percentages.groupBy(
        greatest(ceil(position), lit(1)).alias("id")
    ).count()
    return (
        spark.range(1, n_bins + 1)
        .join(bin_counts, "id", "left")
        .select(
            col("id").cast("int").alias("bin"),
            (min_percent + (col("id") - 1) * bin_width).alias("bin_low"),
            (min_percent + col("id") * bin_width).alias("bin_high"),
            coalesce("count", lit(0)).alias("n_cells"),
        )
    )


def cell_type_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell types with their declared order and cell counts, flagging unused levels and unlisted types."""
    cells = spark.read.parquet(f"{data_dir}/cells.parquet")
    curated_lists = spark.read.parquet(f"{data_dir}/curated_lists.parquet")

    levels = (
        curated_lists.filter(col("list_name") == "type_levels")
        .groupBy(col("entry").alias("cell_type"))
        .agg(F.min("entry_no").alias("level_no"))
    )
    type_counts = (
        cells.filter(col("cell_type").isNotNull())
        .groupBy("cell_type")
        .agg(count("*").alias("n_cells"))
    )
    status = (
        when(isnull("level_no"), "unlisted")
        .when(isnull("n_cells"), "unused")
        .otherwise("used")
    )
    level_rank = row_number().over(Window.partitionBy("status").orderBy("level_no"))
    return (
        levels.join(type_counts, "cell_type", "full")
        .withColumn("status", status)
        .withColumn("used_no", when(col("status") == "used", level_rank))
        .fillna(0, ["n_cells"])
        .select("cell_type", "level_no", "used_no", "n_cells", "status")
    )


def dataset_composition(
    spark: SparkSession, data_dir: str, group_column: str = "cell_type"
) -> DataFrame:
    """Return the cell count and percentage of each cell type within each dataset."""
    ensure_checkpoint_dir(spark)
    return compute_composition(
        spark.read.parquet(f"{data_dir}/cells.parquet"), "dataset", group_column
    )


def map_density_grid(
    spark: SparkSession,
    data_dir: str,
    axis_limit: int = 10,
    squares_per_unit: int = 2,
    group_column: str = "cell_type",
    map_columns: Sequence[str] = MAP_COLUMNS,
) -> DataFrame:
    """Bin the 2D embedding into a per-sample grid for plotting, with each bin's cell count and most frequent group."""
    cells = select_mapped_cells(
        spark.read.parquet(f"{data_dir}/cells.parquet"), map_columns
    )

    x, y = col("map_x"), col("map_y")
    max_bin_index = lit(axis_limit * squares_per_unit - 1)
    type_counts = (
        cells.filter(
            x.between(-axis_limit, axis_limit) & y.between(-axis_limit, axis_limit)
        )
        .groupBy(
            "sample_id",
            least(floor(x * squares_per_unit), max_bin_index)
            .cast("int")
            .alias("grid_x"),
            least(floor(y * squares_per_unit), max_bin_index)
            .cast("int")
            .alias("grid_y"),
            col(group_column).alias("cell_type"),
        )
        .count()
    )
    sort_key = when(
        col("cell_type").isNotNull(),
        struct((-col("count")).alias("fewest"), "cell_type"),
    )
    return (
        type_counts.groupBy("sample_id", "grid_x", "grid_y")
        .agg(F.sum("count").alias("n_cells"), F.min(sort_key).alias("top"))
        .withColumns(
            {
                "top_type": col("top.cell_type"),
                "top_cells": coalesce(-col("top.fewest"), lit(0)),
            }
        )
        .drop("top")
    )
