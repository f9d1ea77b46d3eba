"""RNA velocity: molecule counts, steady-state ratios and embedding arrows from reads (La Manno et al., 2018)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    hypot,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from cellweave.functions.blocks import GLOBAL_SCOPE
from cellweave.functions.counts import NUM_SALTS, broadcast_if_small
from cellweave.functions.ranks import exact_quantiles
from cellweave.functions.search import select_embedded_cells, assign_locality_blocks
from cellweave.functions.storage import (
    CSV_NO_TRIM_OPTIONS,
    ensure_checkpoint_dir,
    resolve_output_dir,
    glob_paths,
)
from cellweave.operators.graphs import build_neighbor_sets

READ_SCHEMA = "sample_id string, barcode string, umi string, chrom string, strand string, read_start int, read_len int"
BIN_BASES = 16_384
BIN_KEY = ["chrom", "strand", "bin"]
# Broadcast limit for the genome index, large enough for a mammalian genome with its repeat mask.
MAX_INDEX_ROWS = 5_000_000
MOLECULE_KEY = ["sample_id", "barcode", "gene", "umi"]
MOLECULE_KINDS = ("spliced", "unspliced", "ambiguous")
STORED_SCHEMAS = {
    "counts": "barcode string, gene string, spliced long, unspliced long, ambiguous long",
    "dropped_reads": "drop_reason string, n_reads long",
}

EXTREME_QUANTILES = {"low": 0.05, "high": 0.95}
TRANSITION_KERNEL_SCALE = 10.0
MIN_VARIATION = 1e-9
ARROW_BLOCK_CELLS = 256
SKETCH_BITS = 14


def _build_genome_index(genes: DataFrame) -> DataFrame:
    """Build an index of disjoint genomic intervals with the feature ends that bound a read starting in each.

    A new interval starts at every bin boundary and at the start of every gene, exon and repeat. Its ``gene`` is
    the one with the largest end position, ``gene_end``, and ``rival_end`` is the second largest. ``exon_end`` and
    ``repeat_end`` are the largest ends of that gene's exons and repeats that start at or before the interval.
    """
    bin_start = col("bin") * BIN_BASES
    interval_start = col("first")
    bins = sequence(
        floor(col("start_pos") / BIN_BASES), floor(col("end_pos") / BIN_BASES)
    )
    binned_genes = genes.filter(col("start_pos") <= col("end_pos")).withColumn(
        "bin", explode(bins)
    )
    span_starts = array_compact(
        array(array("start_pos"), col("exons.from_pos"), col("repeats.from_pos"))
    )
    next_start = lead(interval_start).over(
        Window.partitionBy(*BIN_KEY).orderBy(interval_start)
    )
    intervals = (
        binned_genes.withColumn("first", explode(flatten(span_starts)))
        .filter(interval_start < bin_start + BIN_BASES)
        .select(*BIN_KEY, greatest(interval_start, bin_start).alias("first"))
        .distinct()
        .withColumn("last", coalesce(next_start, bin_start + BIN_BASES) - 1)
    )

    def max_span_end(spans_column: str) -> Column:
        return array_max(
            F.filter(spans_column, lambda span: span["from_pos"] <= interval_start)[
                "to_pos"
            ]
        )

    gene_end_window = Window.partitionBy(*BIN_KEY, "first").orderBy(
        col("end_pos").desc(), "gene"
    )
    return (
        intervals.join(binned_genes, BIN_KEY)
        .filter(col("start_pos") <= interval_start)
        .withColumn("place", row_number().over(gene_end_window))
        .withColumn("rival_end", lead("end_pos").over(gene_end_window))
        .filter(col("place") == 1)
        .select(
            *intervals.columns,
            "gene",
            col("end_pos").alias("gene_end"),
            "rival_end",
            max_span_end("exons").alias("exon_end"),
            max_span_end("repeats").alias("repeat_end"),
        )
    )


def assign_reads(reads: DataFrame, genes: DataFrame) -> DataFrame:
    """Annotate each read with its ``gene`` and ``is_exonic``, or with a ``drop_reason`` if it is not counted.

    A read starts in at most one index interval, so the interval join reduces to a lookup and a few comparisons.
    Reads are neither shuffled nor aggregated here, so ``reads`` can also be a streaming DataFrame.
    """
    index = broadcast_if_small(_build_genome_index(genes).checkpoint(), MAX_INDEX_ROWS)
    start = reads["read_start"]
    end = start.cast("long") + reads["read_len"] - 1
    starts_in_interval = (
        (reads["chrom"] == index["chrom"])
        & (reads["strand"] == index["strand"])
        & (floor(start / BIN_BASES) == index["bin"])
        & start.between(index["first"], index["last"])
    )
    is_incomplete = (
        concat("barcode", "umi", reads["chrom"], reads["strand"]).isNull()
        | end.isNull()
    )
    drop_reason = (
        when(is_incomplete, "incomplete")
        .when(isnull("gene") | (end > col("gene_end")), "no_gene")
        .when(end <= col("rival_end"), "several_genes")
        .when(end <= col("repeat_end"), "masked_repeat")
    )
    is_exonic = coalesce(end <= col("exon_end"), lit(False))
    return reads.join(index, starts_in_interval, "left").select(
        *MOLECULE_KEY, is_exonic.alias("is_exonic"), drop_reason.alias("drop_reason")
    )


def classify_molecules(reads: DataFrame) -> DataFrame:
    """Group assigned reads into molecules and set ``kind`` by whether all, none or some of the reads are exonic."""
    kind = (
        when(bool_and("is_exonic"), "spliced")
        .when(bool_or("is_exonic"), "ambiguous")
        .otherwise("unspliced")
    )
    return (
        reads.filter(isnull("drop_reason"))
        .groupBy(*MOLECULE_KEY)
        .agg(kind.alias("kind"))
    )


def count_molecules(molecules: DataFrame) -> DataFrame:
    """Count the molecules of each kind per sample, barcode and gene."""
    return molecules.groupBy("sample_id", "barcode", "gene").agg(
        *[count_if(col("kind") == kind).alias(kind) for kind in MOLECULE_KINDS]
    )


def fit_pooled_rates(
    layers: DataFrame, neighbors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return molecule counts summed over each cell's neighbors, and each gene's steady-state ratio ``gamma``.

    Cells in a gene's extreme quantiles are assumed to be in steady state. Gamma is the slope of a zero-intercept
    regression of their unspliced counts on their spliced counts.
    """
    spliced = col("spliced")
    unspliced = col("unspliced")
    value = col("value")
    # Many identical cells share a few neighbors, which skews the join. Salt the key and replicate those neighbors
    # to each salt that references them.
    is_copy = (col("distance") == 0) & (col("neighbor_rank") > 1)
    salted = neighbors.withColumn(
        "salt", when(is_copy, pmod(F.hash("cell_id"), lit(NUM_SALTS))).otherwise(0)
    )
    nonzero = layers.filter(spliced + unspliced > 0).withColumnRenamed(
        "cell_id", "neighbor_id"
    )
    replicated = nonzero.join(
        salted.select("neighbor_id", "salt").distinct().hint("shuffle_hash"),
        "neighbor_id",
    )
    pooled = (
        salted.join(replicated.hint("merge"), ["neighbor_id", "salt"])
        .groupBy("cell_id", "gene")
        .agg(
            F.sum(spliced).cast("double").alias("spliced"),
            F.sum(unspliced).cast("double").alias("unspliced"),
        )
        .checkpoint()
    )
    totals = pooled.withColumn("value", spliced + unspliced)
    n_cells = neighbors.filter(col("neighbor_rank") == 1).count()
    group_sizes = pooled.select("gene", lit(n_cells).alias("n_cells")).distinct()
    quantiles = exact_quantiles(totals, group_sizes, ["gene"], EXTREME_QUANTILES)

    is_extreme = (value <= F.round("low", 9)) | (value >= F.round("high", 9))
    slope = try_divide(F.sum(spliced * unspliced), F.sum(spliced * spliced))
    rates = (
        totals.join(quantiles, "gene")
        .filter(is_extreme)
        .groupBy("gene", "n_positive")
        .agg(count("*").alias("n_stored"), slope.alias("gamma"))
        .filter(isnotnull("gamma"))
        # Cells with a zero count for the gene always fall in the low quantile.
        .select(
            "gene",
            (col("n_stored") + n_cells - col("n_positive")).alias("n_extreme"),
            "gamma",
        )
    )
    return pooled, rates


def compute_velocity_arrows(
    cells: DataFrame, neighbors: DataFrame, velocities: DataFrame
) -> DataFrame:
    """Project each cell's velocity onto the embedding.

    The arrow points toward the neighbors whose expression difference correlates best with the cell's velocity.
    """

    def correlate_block(pairs: pa.Table, entries: pa.Table) -> pa.Table:
        cell_ids = np.unique(np.concatenate([pairs["cell_id"], pairs["neighbor_id"]]))
        cell_idx, neighbor_idx = (
            np.searchsorted(cell_ids, pairs[name])
            for name in ("cell_id", "neighbor_id")
        )
        spliced, velocity = np.zeros((2, len(cell_ids), max(n_genes, 1)))
        entry_idx = (
            np.searchsorted(cell_ids, entries["cell_id"]),
            entries["gene_no"].to_numpy(),
        )
        spliced[entry_idx], velocity[entry_idx] = (
            entries["spliced"],
            entries["velocity"],
        )

        correlation = np.zeros(len(pairs))
        for batch in np.array_split(np.arange(len(pairs)), len(pairs) // 512 + 1):
            vectors = np.array(
                [
                    velocity[cell_idx[batch]],
                    spliced[neighbor_idx[batch]] - spliced[cell_idx[batch]],
                ]
            )
            varies = (np.ptp(vectors, axis=2) >= MIN_VARIATION).all(axis=0)
            vectors = (vectors - vectors.mean(axis=2, keepdims=True))[:, varies]
            correlation[batch[varies]] = vectors.prod(axis=0).sum(
                axis=1
            ) / np.linalg.norm(vectors, axis=2).prod(axis=0)
        return pairs.select(["cell_id", "neighbor_id"]).append_column(
            "correlation", pa.array(correlation)
        )

    gene_index = (
        velocities.select("gene")
        .distinct()
        .withColumn("gene_no", row_number().over(Window.orderBy("gene")) - 1)
        .checkpoint()
    )
    n_genes = gene_index.count()
    # Nearby cells share most neighbors, so group them into blocks and fetch each neighbor's expression once per block.
    blocks = assign_locality_blocks(
        cells.select("scope", "cell_id", "vector"), ARROW_BLOCK_CELLS
    )
    block_pairs = neighbors.join(blocks, "cell_id").checkpoint()
    block_cells = block_pairs.select(
        col("block").alias("reader"), col("neighbor_id").alias("cell_id")
    ).distinct()
    block_entries = (
        velocities.join(broadcast_if_small(gene_index), "gene")
        .drop("gene")
        .join(block_cells, "cell_id")
    )
    correlations = (
        block_pairs.groupBy("block")
        .cogroup(block_entries.groupBy("reader"))
        .applyInArrow(
            correlate_block, "cell_id long, neighbor_id long, correlation double"
        )
        .filter(col("cell_id") != col("neighbor_id"))
    )

    cell_window = Window.partitionBy("cell_id")
    kernel = exp(TRANSITION_KERNEL_SCALE * col("correlation"))
    positions = cells.select("cell_id", "map_x", "map_y")
    dx = col("other_x") - col("map_x")
    dy = col("other_y") - col("map_y")
    weight = try_divide("preference", hypot(dx, dy))
    arrows = (
        correlations.join(
            positions.toDF("neighbor_id", "other_x", "other_y"), "neighbor_id"
        )
        .join(positions, "cell_id")
        .withColumn(
            "preference",
            kernel / F.sum(kernel).over(cell_window) - 1 / count("*").over(cell_window),
        )
        .groupBy("cell_id")
        .agg(F.sum(weight * dx).alias("arrow_x"), F.sum(weight * dy).alias("arrow_y"))
    )
    return cells.join(arrows, "cell_id", "left").fillna(0.0, ["arrow_x", "arrow_y"])


def read_exported_cells(spark: SparkSession, folder: str, annotation: str) -> DataFrame:
    """Read cells and their 2D embedding from three CSV files with headers, as exported by another tool.

    cell_ids.csv contains cell_id, sample_id and barcode; map.csv contains cell_id, map_x and map_y; clusters.csv
    contains cell_id and any annotation columns. The embedding coordinates are also used for neighbor search.
    """
    strict_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    ids = spark.read.csv(
        f"{folder}/cell_ids.csv",
        "cell_id long, sample_id string, barcode string",
        **strict_options,
    )
    positions = spark.read.csv(
        f"{folder}/map.csv",
        "cell_id long, map_x double, map_y double",
        **strict_options,
    )
    clusters = spark.read.csv(f"{folder}/clusters.csv", header=True)
    return (
        ids.join(positions.dropna(), "cell_id")
        .join(
            clusters.select(col("cell_id").cast("long"), annotation), "cell_id", "left"
        )
        .withColumns({"scope": lit(GLOBAL_SCOPE), "vector": array("map_x", "map_y")})
    )


def approximate_molecule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's barcode count, molecule count and sequencing saturation in one pass, within about 1%.

    Theta sketches keep the smallest hashes, so they are exact for small samples and independent of row order.
    """
    reads = spark.read.parquet(f"{data_dir}/aligned_reads.parquet").dropna(
        subset=["barcode", "umi", "chrom"]
    )

    def estimate_distinct(*columns: str) -> Column:
        sketch = theta_sketch_agg(xxhash64(*columns), SKETCH_BITS)
        return least(theta_sketch_estimate(sketch), count("*"))

    return (
        reads.groupBy("sample_id")
        .agg(
            count("*").alias("n_reads"),
            estimate_distinct("barcode").alias("n_barcodes"),
            estimate_distinct("barcode", "umi", "chrom").alias("n_molecules"),
        )
        .withColumn("saturation", 1 - col("n_molecules") / col("n_reads"))
    )


def read_latest_sample_rows(
    spark: SparkSession, output_dir: str, table: str
) -> DataFrame:
    """Read each sample's ``counts`` or ``dropped_reads`` from the latest completed run that included it."""
    completed_runs = [
        path.removesuffix("/_SUCCESS")
        for path in glob_paths(spark, f"{output_dir}/covered/*/_SUCCESS")
    ]
    manifest_reader = spark.read.schema("sample_id string, run int").option(
        "basePath", f"{output_dir}/covered"
    )
    latest_runs = (
        manifest_reader.parquet(*completed_runs)
        .groupBy("sample_id")
        .agg(F.max("run").alias("run"))
    )
    stored = spark.read.schema(
        f"{STORED_SCHEMAS[table]}, run int, sample_id string"
    ).parquet(f"{output_dir}/{table}")
    # An empty sample_id partition value is read back as null.
    return (
        stored.fillna("", ["sample_id"])
        .join(broadcast_if_small(latest_runs), ["sample_id", "run"])
        .drop("run")
    )


def splice_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples: Sequence[str] | None = None,
    gene_models: str | None = None,
    repeat_mask: str | None = None,
) -> DataFrame:
    """Count spliced, unspliced and ambiguous molecules per sample, barcode and gene.

    Each run writes a new version of ``counts`` and ``dropped_reads``, partitioned by sample, and finally the
    ``covered`` manifest of its samples; ``read_latest_sample_rows`` reads them back. A run on selected ``samples``
    therefore leaves the others unchanged, and a sample that no longer has any rows does not keep stale ones.
    ``gene_models`` and ``repeat_mask`` (gene, repeats) are Parquet paths that override the atlas's own.
    Returns the counts of all samples processed so far.
    """
    output_dir = resolve_output_dir(spark, output_dir, "splice_counts")
    reads = spark.read.parquet(f"{data_dir}/aligned_reads.parquet")
    genes = spark.read.parquet(gene_models or f"{data_dir}/genes.parquet")
    if samples is not None:
        reads = reads.filter(col("sample_id").isin(list(samples)))
    if repeat_mask is not None:
        genes = genes.drop("repeats").join(
            spark.read.parquet(repeat_mask).select("gene", "repeats"), "gene", "left"
        )

    assigned_reads = assign_reads(reads, genes)
    counts = count_molecules(classify_molecules(assigned_reads))
    drop_counts = (
        assigned_reads.filter(isnotnull("drop_reason"))
        .groupBy("sample_id", "drop_reason")
        .agg(count("*").alias("n_reads"))
    )

    if samples is None:
        manifest = reads.select("sample_id").distinct()
    else:
        manifest = spark.createDataFrame(
            [(sample,) for sample in samples], "sample_id string"
        )

    started_runs = [
        int(path.rpartition("=")[2])
        for path in glob_paths(spark, f"{output_dir}/counts/run=*")
    ]
    run = max(started_runs, default=0) + 1
    for name, table in (("counts", counts), ("dropped_reads", drop_counts)):
        table.hint("rebalance", "sample_id").write.parquet(
            f"{output_dir}/{name}/run={run}", partitionBy="sample_id"
        )
    manifest.write.parquet(f"{output_dir}/covered/run={run}")
    return read_latest_sample_rows(spark, output_dir, "counts")


def merge_splice_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return molecule totals for the barcodes that match embedded cells. Writes ``merged`` and ``unmatched.csv``."""
    output_dir = resolve_output_dir(spark, output_dir, "merge_splice_layers")
    reads = spark.read.parquet(f"{data_dir}/aligned_reads.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    cells = select_embedded_cells(spark.read.parquet(f"{data_dir}/cells.parquet"))

    counts = count_molecules(
        classify_molecules(assign_reads(reads, genes))
    ).checkpoint()
    cell_columns = ["cell_id", "sample_id", "cell_type", "map_x", "map_y"]
    merged = counts.join(cells, ["sample_id", "barcode"]).select(
        *cell_columns, "gene", *MOLECULE_KINDS
    )
    merged.write.parquet(f"{output_dir}/merged", mode="overwrite")
    (
        counts.join(cells, ["sample_id", "barcode"], "left_anti")
        .groupBy("sample_id")
        .agg(count_distinct("barcode").alias("n_unmatched_barcodes"))
        .write.csv(
            f"{output_dir}/unmatched.csv",
            mode="overwrite",
            header=True,
            **CSV_NO_TRIM_OPTIONS,
        )
    )

    return (
        spark.read.parquet(f"{output_dir}/merged")
        .groupBy(*cell_columns)
        .agg(
            count("*").alias("n_genes"),
            *[F.sum(kind).alias(kind) for kind in MOLECULE_KINDS],
        )
        .withColumn(
            "unspliced_share",
            col("unspliced") / sum(col(kind) for kind in MOLECULE_KINDS),
        )
    )


def velocity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gene's steady-state ratio of unspliced to spliced RNA from neighbor-pooled molecule counts."""
    ensure_checkpoint_dir(spark)
    reads = spark.read.parquet(f"{data_dir}/aligned_reads.parquet")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    cells = select_embedded_cells(spark.read.parquet(f"{data_dir}/cells.parquet"))

    counts = count_molecules(classify_molecules(assign_reads(reads, genes)))
    layers = (
        counts.join(cells, ["sample_id", "barcode"])
        .select("cell_id", "gene", *MOLECULE_KINDS)
        .checkpoint()
    )
    return fit_pooled_rates(
        layers,
        build_neighbor_sets(
            cells.join(
                layers.select("cell_id").distinct(), "cell_id", "left_semi"
            ).checkpoint()
        ),
    )[1]


def rna_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples: Sequence[str] | None = None,
    annotation: str = "cell_type",
    gene_models: str | None = None,
    repeat_mask: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Compute each sequenced cell's velocity arrow on the atlas embedding, or on the one in ``export_dir``.

    Writes ``samples`` (as ``splice_counts`` does), ``merged``, ``velocities`` per cell and gene, ``arrows``
    (the result), and ``mean_arrows.csv`` grouped by the ``annotation`` column.
    """
    output_dir = resolve_output_dir(spark, output_dir, "rna_velocity")
    if export_dir is None:
        cells = select_embedded_cells(spark.read.parquet(f"{data_dir}/cells.parquet"))
    else:
        cells = read_exported_cells(spark, export_dir, annotation)
    counts = splice_counts(
        spark, data_dir, f"{output_dir}/samples", samples, gene_models, repeat_mask
    )

    cell_columns = ["cell_id", annotation, "map_x", "map_y"]
    merged = counts.join(cells.hint("merge"), ["sample_id", "barcode"]).select(
        *cell_columns, "gene", *MOLECULE_KINDS
    )
    merged.write.parquet(f"{output_dir}/merged", mode="overwrite")
    layers = spark.read.parquet(f"{output_dir}/merged").select(
        "cell_id", "gene", *MOLECULE_KINDS
    )

    sequenced_cells = cells.join(
        layers.select("cell_id").distinct(), "cell_id", "left_semi"
    ).checkpoint()
    neighbors = build_neighbor_sets(sequenced_cells)
    pooled, rates = fit_pooled_rates(layers, neighbors)
    velocity = col("unspliced") - col("gamma") * col("spliced")
    velocities = pooled.join(rates, "gene").select(
        *pooled.columns, velocity.alias("velocity")
    )
    velocities.write.parquet(f"{output_dir}/velocities", mode="overwrite")

    arrows = compute_velocity_arrows(
        sequenced_cells, neighbors, spark.read.parquet(f"{output_dir}/velocities")
    )
    arrows.select(*cell_columns, "arrow_x", "arrow_y").write.parquet(
        f"{output_dir}/arrows", mode="overwrite"
    )
    arrows = spark.read.parquet(f"{output_dir}/arrows")
    (
        arrows.groupBy(annotation)
        .agg(
            count("*").alias("n_cells"),
            *[
                avg(name).alias(name)
                for name in ("map_x", "map_y", "arrow_x", "arrow_y")
            ],
        )
        .write.csv(
            f"{output_dir}/mean_arrows.csv",
            mode="overwrite",
            header=True,
            **CSV_NO_TRIM_OPTIONS,
        )
    )
    return arrows
