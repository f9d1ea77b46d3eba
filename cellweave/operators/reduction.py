"""Dimensionality reduction of count matrices: normalization, variable gene selection, scaling and PCA."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    inline,
    least,
    lit,
    median,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from cellweave.functions.blocks import (
    GLOBAL_SCOPE,
    block_to_dense,
    iter_rows,
    build_matrix_blocks,
    matrix_to_list_array,
    join_models_to_blocks,
)
from cellweave.functions.counts import (
    broadcast_if_small,
    build_count_matrix,
    select_feature_genes,
    compute_gene_moments,
    normalize_counts,
)
from cellweave.functions.storage import (
    CSV_NO_TRIM_OPTIONS,
    ensure_checkpoint_dir,
    resolve_output_dir,
)

N_VARIABLE_GENES = 2000
LOESS_SPAN = 0.3
MAX_SCALED_VALUE = 10.0
N_COMPONENTS = 50
# Singular values below this fraction of the largest are treated as floating-point noise.
MIN_SINGULAR_VALUE_RATIO = 1e-4
BLOCKS_PER_MERGE = 4


def _fit_quadratic_loess(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the LOESS fit at each x: a tricube-weighted quadratic on the nearest ``LOESS_SPAN`` fraction of points."""
    knots, knot_indices, frequencies = np.unique(
        x, return_inverse=True, return_counts=True
    )
    mean_y = np.bincount(knot_indices, y) / frequencies
    n_neighbors = int(np.ceil(LOESS_SPAN * len(x)))
    fitted = np.empty(len(knots))
    for i, knot in enumerate(knots):
        radius = np.partition(np.abs(x - knot), n_neighbors - 1)[n_neighbors - 1]
        neighbors = np.flatnonzero(np.abs(knots - knot) < radius)
        if len(neighbors) <= 3:
            # A quadratic interpolates up to three points exactly, so the fit equals this knot's mean.
            fitted[i] = mean_y[i]
            continue
        offset = (knots[neighbors] - knot) / radius
        sqrt_weights = np.sqrt(frequencies[neighbors] * (1 - np.abs(offset) ** 3) ** 3)
        design = np.vander(offset, 3, increasing=True) * sqrt_weights[:, None]
        fitted[i] = np.linalg.lstsq(design, mean_y[neighbors] * sqrt_weights)[0][0]
    return fitted[knot_indices]


def rank_variable_genes(counts: DataFrame, cells: DataFrame, n_genes: int) -> DataFrame:
    """Return the top ``n_genes`` genes per ``scope``, ranked by variance relative to the mean-variance trend.

    Counts have low cardinality, so one pass aggregates the matrix into a histogram per gene. The moments,
    trend and clipped variance are computed from the histograms, and only the selected genes are passed downstream.
    """

    def rank_scope_genes(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values(["gene", "umis"])
        genes = histogram.drop_duplicates("gene")[metadata_columns]
        gene_index = pd.factorize(histogram["gene"])[0]
        umis, freq = (histogram[name].to_numpy(float) for name in ("umis", "count"))
        n_cells = genes["n_cells"].iloc[0]
        nnz = np.bincount(gene_index, freq)
        total = np.bincount(gene_index, freq * umis)
        sum_sq = np.bincount(
            gene_index, freq * (umis - (total / nnz)[gene_index]) ** 2
        ) * (np.bincount(gene_index) > 1)
        mean, dof = total / n_cells, max(n_cells - 1, 1)
        variance = (sum_sq + total * total / nnz * (n_cells - nnz) / n_cells) / dof

        has_variance = (variance > 0) & (n_cells > 1)
        expected_var = np.ones(len(genes))
        expected_var[has_variance] = 10 ** _fit_quadratic_loess(
            np.log10(mean[has_variance]), np.log10(variance[has_variance])
        )
        clipped = np.minimum(
            (umis - mean[gene_index]) / np.sqrt(expected_var[gene_index]),
            np.sqrt(n_cells),
        )
        clipped_sum_sq = np.bincount(gene_index, freq * clipped * clipped)
        genes = genes.assign(
            n_expressing=nnz.astype(np.int64),
            mean=mean,
            variance=variance,
            expected_variance=expected_var,
            squares=clipped_sum_sq,
            std_variance=(clipped_sum_sq + (n_cells - nnz) * mean * mean / expected_var)
            / dof,
        )[has_variance]
        top_indices = np.argsort(
            -np.floor(genes["std_variance"].to_numpy() * 1e6 + 0.5), kind="stable"
        )[:n_genes]
        return genes.iloc[top_indices].assign(
            gene_rank=np.arange(1, len(top_indices) + 1, dtype=np.int32)
        )

    spark = counts.sparkSession
    metadata_columns = ["scope", "gene", "n_cells"]
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    scope_sizes = cells.groupBy("scope").agg(count("*").alias("n_cells")).checkpoint()
    histograms = (
        counts.groupBy("scope", "gene", "umis")
        .count()
        .repartition(n_partitions, "scope")
        .join(scope_sizes.hint("shuffle_hash"), "scope")
    )
    stats_ddl = "mean double, variance double, expected_variance double, squares double, std_variance double"
    schema = f"{histograms.select(metadata_columns).schema.toDDL()}, n_expressing long, {stats_ddl}, gene_rank int"
    return histograms.groupBy("scope").applyInPandas(rank_scope_genes, schema)


def rank_integration_genes(
    counts: DataFrame, cells: DataFrame, n_genes: int
) -> DataFrame:
    """Return the ``n_genes`` genes that are highly variable in the most scopes, breaking ties by median rank."""
    order = [col("n_samples").desc(), "median_rank", "gene"]
    return (
        rank_variable_genes(counts, cells, n_genes)
        .groupBy("gene")
        .agg(count("*").alias("n_samples"), median("gene_rank").alias("median_rank"))
        .orderBy(*order)
        .limit(n_genes)
        .select(
            "gene",
            row_number().over(Window.orderBy(*order)).alias("gene_rank"),
            "n_samples",
            "median_rank",
        )
    )


def compute_gene_scaling(blocks: DataFrame) -> DataFrame:
    """Compute per-scope arrays of non-constant gene indices (``varying``) and their ``means`` and ``deviations``.

    The statistics are cast to single precision so that summation order does not affect the components.
    Clustering and layouts would otherwise amplify the rounding differences.
    """
    scope_sizes = blocks.groupBy("scope").agg(F.sum(size("cell_id")).alias("n_cells"))
    entries = blocks.select("scope", inline(arrays_zip("gene_no", "value")))
    gene_stats = struct(
        "gene_no",
        col("mean").cast("float").alias("mean"),
        sqrt("variance").cast("float").alias("deviation"),
    )
    return (
        compute_gene_moments(entries, scope_sizes, "gene_no")
        .where(col("variance") > 0)
        .groupBy("scope", "n_cells")
        .agg(sort_array(collect_list(gene_stats)).alias("genes"))
        .select(
            "scope",
            "n_cells",
            col("genes.gene_no").alias("varying"),
            col("genes.mean").alias("means"),
            col("genes.deviation").alias("deviations"),
        )
        .checkpoint()
    )


def scaled(block, width: int, max_value: float = MAX_SCALED_VALUE) -> np.ndarray:
    """Standardize a block joined to its ``compute_gene_scaling`` row, capped at ``max_value``. Constant genes are 0."""
    means = np.zeros(width)
    inverse_deviations = np.zeros(width)
    means[block.varying] = block.means
    inverse_deviations[block.varying] = 1.0 / block.deviations.astype(float)
    return np.minimum(
        (block_to_dense(block, width) - means) * inverse_deviations, max_value
    )


def compute_gram_factor(matrix: np.ndarray) -> np.ndarray:
    """Return a factor with the same Gram matrix as ``matrix``.

    Its orthogonal rows are the right singular vectors scaled by their singular values, in descending order.
    """
    is_wide = len(matrix) <= matrix.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        matrix @ matrix.T if is_wide else matrix.T @ matrix
    )
    significant_indices = np.flatnonzero(
        eigenvalues > 1e-13 * eigenvalues.max(initial=0)
    )[::-1]
    basis = np.ascontiguousarray(eigenvectors[:, significant_indices].T)
    return (
        basis @ matrix
        if is_wide
        else basis * np.sqrt(eigenvalues[significant_indices, None])
    )


def compute_matrix_factors(
    blocks: DataFrame,
    scaling: DataFrame,
    width: int,
    max_value: float = MAX_SCALED_VALUE,
) -> DataFrame:
    """Compute a per-scope ``factor`` F of at most ``width`` rows with F'F = Z'Z, where Z is the scaled matrix.

    A factor of stacked factors is also a factor of the stacked matrices, so blocks are merged in a fixed-shape
    tree reduction. This is exact, takes one pass over the cells, and produces small factors for small samples.
    """
    spark = blocks.sparkSession

    def build_factor_row(group: pa.Table, matrices: list[np.ndarray]) -> pa.Table:
        factor = compute_gram_factor(np.vstack(matrices))
        return (
            group.select(["scope", "node", "n_cells"])
            .slice(0, 1)
            .append_column("factor", [[factor.ravel()]])
        )

    def factor_blocks(group: pa.Table) -> pa.Table:
        rows = iter_rows(group.sort_by("block").to_batches())
        return build_factor_row(
            group, [scaled(block, width, max_value) for block in rows]
        )

    def merge_factors(group: pa.Table) -> pa.Table:
        if len(group) == 1:
            return group.drop_columns("block")
        rows = iter_rows(group.sort_by("block").to_batches())
        return build_factor_row(group, [row.factor.reshape(-1, width) for row in rows])

    schema = "scope string, node long, n_cells long, factor array<double>"
    parent = floor(col("block") / BLOCKS_PER_MERGE)
    n_blocks, last_block = blocks.agg(count("*"), F.max("block")).first()
    factors = (
        join_models_to_blocks(blocks, scaling)
        .withColumn("node", parent)
        .repartition(
            max(min(n_blocks, 4 * spark.sparkContext.defaultParallelism), 1),
            "scope",
            "node",
        )
        .groupBy("scope", "node")
        .applyInArrow(factor_blocks, schema)
    )
    last_node = (last_block or 0) // BLOCKS_PER_MERGE
    while last_node:
        children = factors.withColumnRenamed("node", "block").withColumn("node", parent)
        factors = children.groupBy("scope", "node").applyInArrow(merge_factors, schema)
        last_node //= BLOCKS_PER_MERGE
    return factors


def extract_leading_components(
    factors: DataFrame, width: int, n_components: int
) -> DataFrame:
    """Extract ``sdev`` and ``loadings`` (flattened component-major) from each ``compute_matrix_factors`` row."""

    def extract_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            factor = row.factor.reshape(-1, width)
            singular_values = np.linalg.norm(factor, axis=1)
            singular_values = singular_values[
                singular_values >= MIN_SINGULAR_VALUE_RATIO * singular_values[0]
            ]
            loadings = factor[: len(singular_values)] / singular_values[:, None]
            loadings *= np.sign(
                np.take_along_axis(
                    loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
                )
            )
            sdev = singular_values / np.sqrt(row.n_cells - 1)
            yield pa.record_batch(
                {"scope": [row.scope], "sdev": [sdev], "loadings": [loadings.ravel()]}
            )

    return (
        factors.withColumn("factor", F.slice("factor", 1, n_components * width))
        .mapInArrow(
            extract_components,
            "scope string, sdev array<double>, loadings array<double>",
        )
        .checkpoint()
    )


def fit_pca(
    blocks: DataFrame,
    scaling: DataFrame,
    width: int,
    n_components: int,
    max_value: float = MAX_SCALED_VALUE,
) -> DataFrame:
    """Fit PCA on each scope's scaled matrix. See ``extract_leading_components`` for the output format."""
    return extract_leading_components(
        compute_matrix_factors(blocks, scaling, width, max_value), width, n_components
    )


def project_cells(
    blocks: DataFrame,
    models: DataFrame,
    width: int,
    max_value: float = MAX_SCALED_VALUE,
) -> DataFrame:
    """Project each cell's scaled expression onto the ``loadings`` of each model in its scope, as ``vector``.

    A model is a ``compute_gene_scaling`` row with loadings. Its ``space`` column is passed through if present.
    """
    key_columns = [name for name in ("scope", "space") if name in models.columns]

    def project_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            scores = (
                scaled(block, width, max_value) @ block.loadings.reshape(-1, width).T
            )
            columns = {
                name: pa.repeat(getattr(block, name), len(scores))
                for name in key_columns
            }
            yield pa.record_batch(
                {
                    **columns,
                    "cell_id": block.cell_id,
                    "vector": matrix_to_list_array(scores),
                }
            )

    schema = ", ".join(
        [
            *(f"{name} string" for name in key_columns),
            "cell_id long",
            "vector array<double>",
        ]
    )
    return join_models_to_blocks(blocks, models).mapInArrow(project_blocks, schema)


def build_loading_table(
    models: DataFrame, features: DataFrame, width: int
) -> DataFrame:
    """Convert a fitted model to long format: one row per non-constant gene and component, with scaling statistics."""
    loading = col("loadings")[col("place") * width + col("gene_no")]
    return (
        models.select(
            "loadings", "sdev", inline(arrays_zip("varying", "means", "deviations"))
        )
        .toDF("loadings", "sdevs", "gene_no", "mean", "deviation")
        .select("*", posexplode("sdevs").alias("place", "sdev"))
        .select(
            "gene_no",
            "mean",
            "deviation",
            (col("place") + 1).alias("component"),
            "sdev",
            loading.alias("loading"),
        )
        .join(features.select("gene", "gene_no"), "gene_no")
        .drop("gene_no")
    )


def log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse matrix normalized to 10,000 counts per cell and log-transformed."""
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select("cell_id")
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    return normalize_counts(umi_counts, cells, genes).select(
        "cell_id", "gene", "umis", "logn"
    )


def variable_genes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_genes: int = N_VARIABLE_GENES,
) -> DataFrame:
    """The genes that vary most beyond what their mean predicts. Writes them in order to ``features.csv``."""
    output_dir = resolve_output_dir(spark, output_dir, "variable_genes")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select(
        "cell_id", lit(GLOBAL_SCOPE).alias("scope")
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    counts = build_count_matrix(umi_counts, cells, genes, reused=True)
    ranked = rank_variable_genes(counts, cells, n_genes).checkpoint()

    gene_list = (
        ranked.orderBy("gene_rank").limit(n_genes).select(col("gene").alias("x"))
    )
    gene_list.write.csv(
        f"{output_dir}/features.csv",
        mode="overwrite",
        header=True,
        **CSV_NO_TRIM_OPTIONS,
    )
    return ranked.select(
        "gene",
        "gene_rank",
        col("mean").alias("mean_count"),
        col("variance").alias("count_variance"),
        "expected_variance",
        "std_variance",
    )


def integration_genes(
    spark: SparkSession, data_dir: str, n_genes: int = N_VARIABLE_GENES
) -> DataFrame:
    """Select the genes that are highly variable in the most samples, for use in sample integration."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select(
        "cell_id", col("sample_id").alias("scope")
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    return rank_integration_genes(
        build_count_matrix(umi_counts, cells, genes, reused=True), cells, n_genes
    )


def scaled_expression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize feature genes across all cells and write their means and standard deviations to ``scaling``.

    The matrix stays sparse: ``zero_scaled`` is the value of every cell that has no row for the gene.
    """
    output_dir = resolve_output_dir(spark, output_dir, "scaled_expression")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select(
        "cell_id", lit(GLOBAL_SCOPE).alias("scope")
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    features = select_feature_genes(
        spark.read.parquet(f"{data_dir}/curated_lists.parquet"), genes
    ).select("gene")

    values = (
        normalize_counts(umi_counts, cells, genes, features)
        .withColumnRenamed("logn", "value")
        .checkpoint()
    )
    moments = compute_gene_moments(
        values, cells.groupBy("scope").agg(count("*").alias("n_cells"))
    )
    scaling = features.join(moments, "gene", "left").select(
        "gene", "mean", sqrt("variance").alias("deviation")
    )
    scaling.fillna(0.0).write.parquet(f"{output_dir}/scaling", mode="overwrite")

    mean = col("mean")
    stddev = col("deviation")
    max_value = lit(MAX_SCALED_VALUE)
    return values.join(spark.read.parquet(f"{output_dir}/scaling"), "gene").select(
        "cell_id",
        "gene",
        when(stddev > 0, least((col("value") - mean) / stddev, max_value))
        .otherwise(0.0)
        .alias("scaled"),
        when(stddev > 0, -mean / stddev).otherwise(0.0).alias("zero_scaled"),
    )


def pca_cell_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Run PCA on the scaled features, write the ``loadings`` and return each cell's component scores."""
    output_dir = resolve_output_dir(spark, output_dir, "pca_cell_scores")
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select(
        "cell_id", lit(GLOBAL_SCOPE).alias("scope")
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")
    features = select_feature_genes(
        spark.read.parquet(f"{data_dir}/curated_lists.parquet"), genes
    )

    width = features.count()
    entries = normalize_counts(umi_counts, cells, genes, features).join(
        features, "gene"
    )
    blocks = build_matrix_blocks(cells, entries.withColumnRenamed("logn", "value"))
    scaling = compute_gene_scaling(blocks)
    model = scaling.join(fit_pca(blocks, scaling, width, n_components), "scope")

    build_loading_table(model, features, width).write.parquet(
        f"{output_dir}/loadings", mode="overwrite"
    )
    return (
        project_cells(blocks, model, width)
        .select("cell_id", posexplode("vector").alias("place", "score"))
        .join(
            broadcast(model.select(posexplode("sdev").alias("place", "sdev"))), "place"
        )
        .select("cell_id", (col("place") + 1).alias("component"), "score", "sdev")
    )


def pca_per_sample(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Scale the integration genes and run PCA independently per sample, processing all samples in one job."""
    ensure_checkpoint_dir(spark)
    umi_counts = spark.read.parquet(f"{data_dir}/umi_counts.parquet")
    cells = spark.read.parquet(f"{data_dir}/cells.parquet").select(
        "cell_id", col("sample_id").alias("scope")
    )
    genes = spark.read.parquet(f"{data_dir}/genes.parquet")

    counts = normalize_counts(umi_counts, cells, genes, reused=True)
    top_genes = rank_integration_genes(counts, cells, N_VARIABLE_GENES)
    features = broadcast_if_small(
        top_genes.select("gene", (col("gene_rank") - 1).alias("gene_no")).checkpoint()
    )
    width = features.count()
    blocks = build_matrix_blocks(
        cells, counts.join(features, "gene").withColumnRenamed("logn", "value")
    )
    scaling = compute_gene_scaling(blocks)
    components = fit_pca(blocks, scaling, width, n_components)

    return (
        project_cells(blocks, scaling.join(components, "scope"), width)
        .select("scope", "cell_id", posexplode("vector").alias("place", "score"))
        .join(
            components.select("scope", posexplode("sdev").alias("place", "sdev")),
            ["scope", "place"],
        )
        .select(
            "cell_id",
            (col("place") + 1).alias("component"),
            col("scope").alias("sample_id"),
            "score",
            "sdev",
        )
    )
