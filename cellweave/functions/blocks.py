"""Cell-by-gene matrices partitioned into blocks of cells for distributed linear algebra.

Each block is one row holding about a thousand cells, with their sparse entries as arrays. A task
densifies one block at a time, so memory use is independent of the number of cells. The ``scope``
column identifies the matrix a block belongs to (a sample, dataset or experiment), which lets one
job process many matrices; a larger scope simply has more blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from cellweave.functions.counts import broadcast_if_small, pack_entries_by_cell
from cellweave.functions.storage import ensure_checkpoint_dir

BLOCK_CELLS = 1024
GLOBAL_SCOPE = "atlas"

MODEL_REPLICAS = 2048
BLOCKS_PER_TASK = 8
# Each task emits its own partial sums on every pass, so frequently read blocks are assigned to fewer tasks.
COMPACT_BLOCKS_PER_TASK = 256
PARTIAL_SUM_BYTES = 256 * 2**20


def _compress(place: np.ndarray, value: np.ndarray) -> bytes:
    """Compress sparse entries with delta encoding and zstd. Mostly sorted indices and repeated values compress well."""
    deltas = place.astype("<i4")
    deltas[1:] -= place[:-1]
    payload = deltas.view(np.uint8).reshape(-1, 4).T.tobytes() + value.tobytes()
    return len(place).to_bytes(4) + pa.compress(payload, "zstd", asbytes=True)


def _decompress(compressed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_compress`` into indices and values."""
    size = int.from_bytes(compressed[:4])
    payload = np.frombuffer(
        pa.decompress(compressed[4:], 12 * size, "zstd", asbytes=True), np.uint8
    )
    deltas = payload[: 4 * size].reshape(4, size).T.flatten().view("<i4")
    return deltas.cumsum(dtype=np.int32), payload[4 * size :].copy().view(float)


def unpack_block(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's ``row_no``, ``gene_no`` and ``value`` arrays. Compact blocks are ordered by gene."""
    if not hasattr(block, "entries"):
        return block.row_no, block.gene_no, block.value
    flat_index, value = _decompress(block.entries)
    gene_no = flat_index // len(block.cell_id)
    return flat_index - gene_no * len(block.cell_id), gene_no, value


def build_matrix_blocks(
    cells: DataFrame, entries: DataFrame, compact: bool = False
) -> DataFrame:
    """Pack the ``entries`` (cell_id, gene_no, value) of ``cells`` (scope, cell_id, ...) into checkpointed blocks.

    Every column of ``cells`` except the scope becomes an array in cell order; ``row_no``, ``gene_no`` and
    ``value`` hold the entries. Cells without entries are kept. Block assignment and order depend only on
    the cell ids, so blocks are bitwise identical across runs.

    Use ``compact`` for repeated passes over a whole matrix. Compact blocks are spread evenly over a few tasks, and
    their entries are shuffled and stored in a compressed ``entries`` column, which ``unpack_block`` decodes.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    cell_fields = [field for field in cells.schema if field.name != "scope"]
    cell_columns = [field.name for field in cell_fields]

    def pack_block(block_cells: pa.Table, block_entries: pa.Table) -> pa.Table:
        block_cells = block_cells.sort_by("cell_id")
        block_entries = block_entries.filter(
            pc.is_in(block_entries["of_cell"], block_cells["cell_id"].combine_chunks())
        )
        if compact:
            decompressed = [
                _decompress(payload) for payload in block_entries["entries"].to_pylist()
            ]
            gene_no = pa.array(
                [arrays[0] for arrays in decompressed], pa.list_(pa.int32())
            )
            value = pa.array(
                [arrays[1] for arrays in decompressed], pa.list_(pa.float64())
            )
        else:
            gene_no, value = (
                block_entries[name].combine_chunks() for name in ("gene_no", "value")
            )
        row_no = np.searchsorted(
            block_cells["cell_id"].to_numpy(), block_entries["of_cell"].to_numpy()
        )
        row_no = np.repeat(row_no, gene_no.value_lengths())
        columns, packed = {
            name: block_cells[name].combine_chunks() for name in cell_columns
        }, {}
        if compact:
            flat_index = gene_no.flatten().to_numpy() * len(block_cells) + row_no
            order = np.argsort(flat_index, kind="stable")
            packed["entries"] = pa.array(
                [_compress(flat_index[order], value.flatten().to_numpy()[order])]
            )
        else:
            order = np.argsort(
                row_no << 32 | gene_no.flatten().to_numpy(), kind="stable"
            )
            columns["row_no"] = pa.array(row_no[order], pa.int32())
            columns["gene_no"] = gene_no.flatten().take(order)
            columns["value"] = value.flatten().take(order)
        packed = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in columns.items()
        } | packed
        packed = {name: array[: len(block_cells)] for name, array in packed.items()}
        return pa.table(
            {
                "scope": block_cells["scope"][:1],
                "block": block_cells["block"][:1],
                **packed,
            }
        )

    def compress_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            compressed = pa.array(
                [_compress(row.gene_no, row.value) for row in iter_rows([batch])],
                pa.binary(),
            )
            yield pa.record_batch({"of_cell": batch["of_cell"], "entries": compressed})

    cells = cells.checkpoint()
    block_counts = broadcast_if_small(
        cells.groupBy("scope").agg(ceil(count("*") / BLOCK_CELLS).alias("n_blocks"))
    )
    assigned_cells = cells.join(block_counts, "scope").withColumn(
        "block", pmod(xxhash64("cell_id"), col("n_blocks"))
    )
    cell_id = col("cell_id").cast(cells.schema["cell_id"].dataType)
    cell_entries = pack_entries_by_cell(
        entries.select(cell_id, "gene_no", col("value").cast("double"))
    )
    cell_entries = cell_entries.withColumnRenamed("cell_id", "of_cell")
    if compact:
        cell_entries = cell_entries.mapInArrow(
            compress_entries, f"of_cell {cell_entries.dtypes[0][1]}, entries binary"
        )
    scopes = block_counts.dropna().take(2)
    if len(scopes) == 1:
        # With a single scope, the block can be computed from the cell id, which avoids a join.
        block_id = pmod(xxhash64("of_cell"), lit(scopes[0].n_blocks))
        cell_entries = cell_entries.withColumns(
            {"of_scope": lit(scopes[0].scope), "of_block": block_id}
        )
    else:
        block_lookup = assigned_cells.select("cell_id", "scope", "block").toDF(
            "of_cell", "of_scope", "of_block"
        )
        cell_entries = cell_entries.join(broadcast_if_small(block_lookup), "of_cell")
    cell_schema = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in cell_fields
    )
    entry_schema = (
        "entries binary"
        if compact
        else "row_no array<int>, gene_no array<int>, value array<double>"
    )
    group_keys = ["scope", "block"]
    if compact:
        n_blocks = block_counts.agg(F.sum("n_blocks")).first()[0] or 1
        n_cores = cells.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            n_blocks, n_cores * math.ceil(n_blocks / n_cores / COMPACT_BLOCKS_PER_TASK)
        )
        assigned_cells, cell_entries, group_keys = (
            _assign_tasks_round_robin(assigned_cells, n_tasks),
            _assign_tasks_round_robin(cell_entries, n_tasks, "of_"),
            ["task", *group_keys],
        )
    return (
        assigned_cells.groupBy(*group_keys)
        .cogroup(cell_entries.groupBy(*(f"of_{name}" for name in group_keys)))
        .applyInArrow(
            pack_block, f"scope string, block long, {cell_schema}, {entry_schema}"
        )
        .checkpoint()
    )


def _assign_tasks_round_robin(
    rows: DataFrame, n_tasks: int, prefix: str = ""
) -> DataFrame:
    """Partition each scope's blocks round-robin by a new ``task`` column. ``prefix`` applies to all three columns."""
    task = pmod(F.hash(f"{prefix}scope") + col(f"{prefix}block"), lit(n_tasks)).cast(
        "int"
    )
    return rows.withColumn(f"{prefix}task", task).repartitionById(
        n_tasks, f"{prefix}task"
    )


def build_dense_blocks(rows: DataFrame) -> DataFrame:
    """Pack ``rows`` (cell_id, values) into blocks in the global scope, without exploding to one row per value."""
    ensure_checkpoint_dir(rows.sparkSession)

    def pack_block(block_cells: pa.Table) -> pa.Table:
        block_cells = block_cells.sort_by("cell_id")
        matrix = list_array_to_matrix(block_cells["values"].combine_chunks())
        row_no, gene_no = (index.astype(np.int32) for index in np.nonzero(matrix))
        entries = {
            "row_no": [row_no],
            "gene_no": [gene_no],
            "value": [matrix[row_no, gene_no]],
        }
        ids = {
            "scope": [GLOBAL_SCOPE],
            "block": block_cells["block"][:1],
            "cell_id": [block_cells["cell_id"].to_numpy()],
        }
        return pa.table(ids | entries)

    n_blocks = max(math.ceil(rows.count() / BLOCK_CELLS), 1)
    entry_schema = "row_no array<int>, gene_no array<int>, value array<double>"
    return (
        rows.withColumn("block", pmod(xxhash64("cell_id"), lit(n_blocks)))
        .groupBy("block")
        .applyInArrow(
            pack_block, f"scope string, block long, cell_id array<long>, {entry_schema}"
        )
        .checkpoint()
    )


def get_block_partition_count(spark: SparkSession, n_blocks: int) -> int:
    """Return the partition count for small but compute-heavy blocks, which adaptive execution would coalesce.

    With few blocks, partitions outnumber blocks so that two blocks rarely hash to the same partition.
    """
    return max(
        4 * min(n_blocks, spark.sparkContext.defaultParallelism),
        n_blocks // BLOCKS_PER_TASK,
        1,
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Yield the rows of Arrow batches as named tuples, with array columns as numpy arrays."""
    for batch in batches:
        yield from batch.to_pandas().itertuples(index=False)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by the ``key`` column, yielding each value with an iterator over its batch slices."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                np.diff(batch[key].dictionary_encode().indices.to_numpy(), prepend=-1)
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return groupby(iter_slices(), lambda batch_slice: batch_slice[key][0].as_py())


def block_to_dense(block, n_genes: int) -> np.ndarray:
    """Convert a block to a dense cell-by-gene matrix."""
    matrix = np.zeros((len(block.cell_id), n_genes))
    matrix[block.row_no, block.gene_no] = block.value
    return matrix


def list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix of doubles."""
    return list_array.flatten().to_numpy().astype(float).reshape(len(list_array), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def join_models_to_blocks(blocks: DataFrame, models: DataFrame) -> DataFrame:
    """Join each block to the ``models`` rows for its scope, without shuffling a whole scope to one partition.

    The models may be too large to broadcast, and the blocks may be skewed toward one scope. The join key
    is therefore salted by block number, and each model is replicated only to the salts its scope uses.
    """
    salted = blocks.withColumn("salt", col("block") % MODEL_REPLICAS)
    replicated = (
        salted.select("scope", "salt")
        .distinct()
        .hint("shuffle_hash")
        .join(models, "scope")
    )
    return salted.join(replicated.hint("merge"), ["scope", "salt"]).drop("salt")


def sum_over_blocks(
    blocks: DataFrame, compute_terms: Callable[..., Iterable[tuple[int, np.ndarray]]]
) -> DataFrame:
    """Sum the (part, array) pairs from ``compute_terms(block)`` into rows of scope, part and flattened total.

    Each task pre-aggregates its own blocks, and the parts of a large result are reduced by different tasks. The
    reduction has two levels, so no task receives more than about 2 * sqrt(n) of the n partial sums.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        salt = math.isqrt(TaskContext.get().partitionId())

        def flush() -> Iterator[pa.RecordBatch]:
            while totals:
                (scope, part), total = totals.popitem()
                yield pa.record_batch(
                    {
                        "scope": [scope],
                        "part": [part],
                        "salt": [salt],
                        "total": [total.ravel()],
                    }
                )

        for block in iter_rows(batches):
            for part, term in compute_terms(block):
                totals[block.scope, part] = totals.get((block.scope, part), 0.0) + term
            if sum(total.nbytes for total in totals.values()) > PARTIAL_SUM_BYTES:
                yield from flush()
        yield from flush()

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(row.total for row in iter_rows(batches))
        yield pa.record_batch(
            {"scope": [key[0].as_py()], "part": [key[1].as_py()], "total": [total]}
        )

    schema = "scope string, part long, total array<double>"
    return (
        blocks.mapInArrow(
            compute_partial_sums,
            "scope string, part long, salt long, total array<double>",
        )
        .groupBy("scope", "part", "salt")
        .applyInArrow(merge_partial_sums, schema)
        .groupBy("scope", "part")
        .applyInArrow(merge_partial_sums, schema)
    )
