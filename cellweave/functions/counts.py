"""The sparse count matrix in long format, and its dimension tables.

A (cell, gene) pair without a row has a count of zero. These implicit zeros are never materialized;
statistics account for them using the number of cells.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    inline,
    isnotnull,
    lit,
    log1p,
    octet_length,
    pmod,
    row_number,
    struct,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from cellweave.functions.storage import ensure_checkpoint_dir, materialize

COUNTS_PER_CELL = 10_000.0
MITOCHONDRIAL_PREFIX = "MT-"
IMMUNOGLOBULIN_PREFIX = "IG"

# Genes and cell types are dimension tables: their size is bounded by biology, not by the number of cells sequenced.
MAX_GENES = 200_000
MAX_GROUPS = 30_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Number of salt values for a skewed join key shared by many identical cells.
NUM_SALTS = 1024
# Approximate number of entries a task buffers before packing them by cell.
RUN_ENTRIES = 2**19


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the table is within the row and byte limits; larger tables use a shuffle join.

    Spark overestimates the size of join results and underestimates well-compressed matrices, so on its own
    it shuffles or even broadcasts the matrix. Measuring the size executes the table's plan, so materialize
    expensive inputs first.
    """
    row_bytes = lit(8 * len(lookup.columns))
    for name, dtype in lookup.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += coalesce(octet_length(lookup[name].cast("string")), lit(0))
    n_rows, n_bytes = lookup.agg(count("*"), F.sum(row_bytes)).first()
    return (
        broadcast(lookup)
        if n_rows <= max_rows and (n_bytes or 0) <= MAX_BROADCAST_BYTES
        else lookup
    )


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join per-cell ``rows`` to ``lookup`` on a ``key`` that may be skewed by many identical cells.

    Rows are salted by cell id, and each lookup row is replicated only to the salts its cells use.
    """
    salted = rows.withColumn("salt", pmod(F.hash("cell_id"), lit(NUM_SALTS)))
    replicated = salted.select(key, "salt").distinct().join(lookup.hint("merge"), key)
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt")


def collect_bounded(df: DataFrame, limit: int) -> list[Row]:
    """Collect a small table to the driver, sorted. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = df.orderBy(*df.columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of ({', '.join(df.columns)}).")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so its size is known and reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(map(tuple, rows), pa.struct(arrow_schema)))
    )


def pack_entries_by_cell(entries: DataFrame) -> DataFrame:
    """Pack nearby ``entries`` with the same ``cell_id`` into one row, with an array for each remaining column.

    There is no shuffle, so a cell may span several rows. These are much cheaper to shuffle and sort than long format.
    """
    value_fields = entries.drop("cell_id").schema
    buffer_size = RUN_ENTRIES
    value_columns = value_fields.names

    def pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        (rows,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        rows = rows.take(
            np.argsort(rows["cell_id"].to_numpy(zero_copy_only=False), kind="stable")
        )
        encoded_ids = pc.run_end_encode(rows["cell_id"])
        offsets = np.append(0, encoded_ids.run_ends).astype(np.int32)
        arrays = {
            name: pa.ListArray.from_arrays(offsets, rows[name])
            for name in value_columns
        }
        return pa.record_batch({"cell_id": encoded_ids.values, **arrays})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= buffer_size:
                yield pack_batches(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield pack_batches(buffer)

    array_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in value_fields
    ]
    return entries.where(isnotnull("cell_id")).mapInArrow(
        pack_partition, StructType([entries.schema["cell_id"], *array_fields])
    )


def join_cells(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Join ``entries`` to ``cells`` on ``cell_id``, packing entries by cell if ``cells`` is too large to broadcast."""
    lookup = broadcast_if_small(cells)
    if lookup is not cells:
        return entries.join(lookup, "cell_id")
    entry_columns, cell_columns = (
        df.drop("cell_id").columns for df in (entries, cells)
    )
    joined = pack_entries_by_cell(entries).join(cells.hint("merge"), "cell_id")
    return joined.select("cell_id", inline(arrays_zip(*entry_columns)), *cell_columns)


def prefilter_by_cells(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter ``entries`` to ``cells`` only if that needs no shuffle. Use before a step that joins them anyway.

    ``build_count_matrix`` joins with one row per cell, which is much cheaper than shuffling the long format.
    """
    cell_ids = cells.select("cell_id")
    lookup = broadcast_if_small(cell_ids)
    return (
        entries if lookup is cell_ids else entries.join(lookup, "cell_id", "left_semi")
    )


def _aggregate_counts(
    umi_counts: DataFrame,
    cells: DataFrame,
    genes: DataFrame,
    reused: bool,
    total_columns: list[str],
) -> DataFrame:
    """Build the count matrix with the per-cell totals (``n_count``, ``n_feature``) listed in ``total_columns``.

    The matrix is shuffled, joined and materialized with one row per cell, and exploded to long format only on read.
    """
    sum_type = umi_counts.select(F.sum("umis")).dtypes[0][1]

    @arrow_udf(
        f"struct<gene_key: array<int>, umis: array<{sum_type}>, n_count: {sum_type}, n_feature: long>"
    )
    def sum_umis_by_gene(cell_entries: pa.Array) -> pa.Array:
        gene_key, umis = cell_entries.flatten().flatten()
        cell_index = np.repeat(
            np.arange(len(cell_entries)), cell_entries.value_lengths()
        )
        composite_key = (
            np.repeat(cell_index << 32, gene_key.value_lengths())
            | gene_key.flatten().to_numpy()
        )
        order = np.argsort(composite_key, kind="stable")
        composite_key = composite_key[order]
        starts = np.flatnonzero(np.diff(composite_key, prepend=-1))
        composite_key = composite_key[starts]
        umi_sums = np.add.reduceat(umis.flatten().to_numpy()[order], starts)
        offsets = np.searchsorted(
            composite_key, np.arange(len(cell_entries) + 1) << 32
        ).astype(np.int32)
        return pa.record_batch(
            {
                "gene_key": pa.ListArray.from_arrays(
                    offsets, composite_key.astype(np.int32)
                ),
                "umis": pa.ListArray.from_arrays(offsets, umi_sums),
                "n_count": np.add.reduceat(umi_sums, offsets[:-1]),
                "n_feature": np.diff(offsets).astype(np.int64),
            }
        ).to_struct_array()

    gene_keys = genes.select(
        "gene", dense_rank().over(Window.orderBy("gene")).alias("gene_key")
    )
    if reused:
        ensure_checkpoint_dir(genes.sparkSession)
        gene_keys = gene_keys.checkpoint()
    gene_keys = broadcast_if_small(gene_keys)
    valid_counts = (
        umi_counts.select("cell_id", "gene", "umis")
        .where(col("umis") > 0)
        .join(gene_keys, "gene")
    )
    cell_rows = (
        pack_entries_by_cell(
            valid_counts.select("cell_id", "gene_key", col("umis").cast(sum_type))
        )
        .repartition("cell_id")
        .groupBy("cell_id")
        .agg(collect_list(struct("gene_key", "umis")).alias("runs"))
        .join(cells, "cell_id")
        .withColumn("runs", sum_umis_by_gene("runs"))
    )
    cell_columns = [*cells.drop("cell_id").columns, *total_columns]
    entries = inline(
        arrays_zip(
            col("runs.gene_key").alias("gene_key"), col("runs.umis").alias("umis")
        )
    )
    return (
        (materialize(cell_rows) if reused else cell_rows)
        .withColumns({name: col("runs")[name] for name in total_columns})
        .select("cell_id", *cell_columns, entries)
        .join(gene_keys.distinct(), "gene_key")
        .select("cell_id", "gene", "umis", *cell_columns)
    )


def build_count_matrix(
    umi_counts: DataFrame, cells: DataFrame, genes: DataFrame, reused: bool = False
) -> DataFrame:
    """Return one row per listed cell and gene with ``umis`` above 0, including every column of ``cells``.

    Rows for the same cell and gene come from separate sequencing runs. They are summed first, so
    downstream no cell has more rows than there are genes. With ``reused``, the matrix is materialized
    eagerly at a few bytes per entry, much smaller than a long-format checkpoint.
    """
    return _aggregate_counts(umi_counts, cells, genes, reused, [])


def build_counts_with_totals(
    umi_counts: DataFrame, cells: DataFrame, genes: DataFrame
) -> DataFrame:
    """Return the materialized count matrix with per-cell ``n_count`` and ``n_feature``, avoiding a join by cell."""
    return _aggregate_counts(umi_counts, cells, genes, True, ["n_count", "n_feature"])


def normalize_counts(
    umi_counts: DataFrame,
    cells: DataFrame,
    genes: DataFrame,
    gene_subset: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Return the count matrix with ``n_count`` and ``logn`` = ln(1 + 10000 * umis / n_count).

    The matrix is scanned and shuffled once. ``gene_subset`` filters the rows before that shuffle; the
    totals, which always cover all of ``genes``, then require a separate scan.
    """
    if gene_subset is None:
        counts = _aggregate_counts(umi_counts, cells, genes, reused, ["n_count"])
        counts = counts.select(
            "cell_id", "gene", "umis", "n_count", *cells.drop("cell_id").columns
        )
    else:
        totals = (
            umi_counts.join(genes, "gene", "left_semi")
            .groupBy("cell_id")
            .agg(F.sum("umis").alias("n_count"))
        )
        counts = build_count_matrix(
            umi_counts, cells.join(totals, "cell_id"), gene_subset, reused
        )
    # Divide first so that equal ratios produce identical doubles, which rank tests rely on.
    return counts.withColumn(
        "logn", log1p(col("umis") / col("n_count") * COUNTS_PER_CELL)
    )


def normalize_counts_with_groups(
    counts: DataFrame, groups: DataFrame, genes: DataFrame
) -> DataFrame:
    """Attach ``group`` to the normalized counts (over all ``genes``) of the cells in ``groups``, for repeated reads.

    If ``groups`` is too large to broadcast, it is joined once with one row per cell, not per entry on every read.
    """
    lookup = broadcast_if_small(groups)
    return (
        normalize_counts(counts, groups, genes, reused=True)
        if lookup is groups
        else counts.join(lookup, "cell_id")
    )


def compute_gene_moments(
    values: DataFrame, scope_sizes: DataFrame, gene: str = "gene"
) -> DataFrame:
    """Compute the mean and sample variance of a sparse ``value`` per scope and gene, including implicit zeros.

    ``scope_sizes`` holds ``n_cells`` per ``scope``. The variance within the stored values and between them and
    the zeros are added as separate terms, which avoids cancellation and gives a constant gene exactly 0.
    """
    n_expressing = col("n_expressing")
    n_cells = col("n_cells")
    total = col("total")
    sum_squares = (
        n_expressing * col("spread")
        + total * total / n_expressing * (n_cells - n_expressing) / n_cells
    )
    return (
        values.groupBy("scope", gene)
        .agg(
            count("*").alias("n_expressing"),
            F.sum("value").cast("double").alias("total"),
            when(F.min("value") < F.max("value"), var_pop("value"))
            .otherwise(0.0)
            .alias("spread"),
        )
        .join(scope_sizes.checkpoint(), "scope")
        .select(
            "scope",
            gene,
            "n_cells",
            "n_expressing",
            (total / n_cells).alias("mean"),
            when(n_cells > 1, sum_squares / (n_cells - 1))
            .otherwise(0.0)
            .alias("variance"),
        )
    )


def select_feature_genes(curated_lists: DataFrame, genes: DataFrame) -> DataFrame:
    """Return the known genes in the 'features' list, with a zero-based ``gene_no`` index.

    Immunoglobulins are excluded because they vary with a clone's antibody rather than with cell state.
    """
    feature_genes = curated_lists.where(col("list_name") == "features").select(
        col("entry").alias("gene")
    )
    return broadcast_if_small(
        genes.join(feature_genes, "gene", "left_semi")
        .where(~col("gene").startswith(IMMUNOGLOBULIN_PREFIX))
        .select(
            "gene", (row_number().over(Window.orderBy("gene")) - 1).alias("gene_no")
        )
        .checkpoint()
    )
