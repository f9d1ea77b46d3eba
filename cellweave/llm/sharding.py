"""Assign documents to shards with jump consistent hashing (Lamping and Veach, 2014), using only built-in functions.

Each key seeds a pseudorandom generator that yields the increasing sequence of shards the key jumps to as shards are
added. The key is assigned to the last one below the shard count. This needs no hash ring or lookup table, distributes
keys uniformly, and moves rows only into new shards: 1 / (n + 1) of them when growing from n to n + 1 shards.
"""

import json
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    crc32,
    left,
    lit,
    md5,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from cellweave.functions.storage import read_status, write_status

# The paper's linear congruential generator (LCG) is state * LCG_MULTIPLIER + 1, modulo 2^64.
LCG_MULTIPLIER = 2862933555777941757
LOW_32_BITS_MASK = 2**32 - 1
MAX_SHARDS = 2**31 - 1
STEPS_PER_LOOP = 4

# Slots are numbered in hash-range buckets ("stretches"), about this many per shuffle partition. Bucket offsets are
# broadcast when there are few enough of them.
STRETCHES_PER_PARTITION = 16
MAX_BROADCAST_STRETCHES = 2**19

N_SHARDS = 24
RECORD_HEADER_BYTES = 8

# DuckDB equivalent of document_shards. Omits text_crc32 because DuckDB has no CRC-32 function.
SHARD_MANIFEST_SQL = """
WITH RECURSIVE jumps(key, state, shard) AS (
    SELECT DISTINCT COALESCE(doc_id, 0) AS key, (key + (1::HUGEINT << 64)) % (1::HUGEINT << 64), 0::BIGINT
    FROM documents
    UNION ALL
    SELECT
        key,
        (state * 2862933555777941757 + 1) % (1::HUGEINT << 64) AS drawn,
        FLOOR((shard + 1) * (2 ** 31 / ((drawn >> 33) + 1)::DOUBLE))::BIGINT
    FROM jumps
    WHERE shard < 25
),
homes AS (
    SELECT key, MAX(shard) FILTER (shard < 24) AS shard, MAX(shard) FILTER (shard < 25) AS grown FROM jumps GROUP BY key
)
SELECT
    doc_id,
    STRLEN(COALESCE(text, '')) + 8 AS size,
    'key' AS law,
    shard::INT AS shard,
    ROW_NUMBER() OVER (PARTITION BY shard ORDER BY MD5(COALESCE(doc_id::TEXT, '')), size) - 1 AS slot,
    grown::INT AS grown_shard
FROM documents JOIN homes ON key = COALESCE(doc_id, 0)
"""


def _jump_step(walk: Column) -> Column:
    """Advance the jump hash state to its next shard and compute the following candidate.

    Spark raises on multiplication overflow, so the LCG state is stored as two 32-bit halves. Treating the
    multiplier's low half as negative keeps every partial product within a long.
    """
    mult_high = (LCG_MULTIPLIER >> 32) + 1
    mult_low = (LCG_MULTIPLIER & LOW_32_BITS_MASK) - 2**32
    low = walk["low"] * mult_low + 1
    high = (
        walk["high"] * mult_low + walk["low"] * mult_high + shiftright(low, 32)
    ).bitwiseAND(LOW_32_BITS_MASK)
    next_shard = ((walk["next"] + 1) * (2.0**31 / (shiftright(high, 1) + 1))).cast(
        "long"
    )
    return struct(
        walk["next"].alias("shard"),
        next_shard.alias("next"),
        high.alias("high"),
        low.bitwiseAND(LOW_32_BITS_MASK).alias("low"),
    )


def _repeat_while(
    state: Column, condition: Callable, step: Callable, max_steps: int
) -> Column:
    """Emulate a while loop of up to ``max_steps`` iterations as a column expression.

    Spark's ``aggregate`` cannot exit early, so short loops are nested and the inner ones are skipped once
    ``condition`` is false. The per-row overhead beyond the executed steps is logarithmic in ``max_steps``.
    """
    if max_steps <= 1:
        return step(state)
    inner_steps = math.ceil(max_steps / STEPS_PER_LOOP)
    return aggregate(
        lit([0] * STEPS_PER_LOOP),
        state,
        lambda acc, _: when(
            condition(acc), _repeat_while(acc, condition, step, inner_steps)
        ).otherwise(acc),
    )


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit ``key``, matching the published algorithm. Null is treated as 0."""
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be from 1 to {MAX_SHARDS}.")
    zero = lit(0).cast("long")
    key = coalesce(key.cast("long"), zero)
    initial_state = struct(
        zero.alias("shard"),
        zero.alias("next"),
        shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(LOW_32_BITS_MASK).alias("low"),
    )
    # Each jump strictly increases the shard, so n_shards bounds the number of iterations.
    return _repeat_while(
        initial_state, lambda walk: walk["next"] < n_shards, _jump_step, n_shards
    )["shard"].cast("int")


def _stable_key(docs: DataFrame, key: str) -> Column:
    """Return integral keys unchanged, so non-Spark readers can compute their shard, and hash all other types."""
    return (
        col(key)
        if isinstance(docs.schema[key].dataType, IntegralType)
        else xxhash64(key)
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard``, determined only by ``key`` and ``n_shards``, and ``slot``, a zero-based row number per shard.

    Slots are ordered by the MD5 of ``doc_id``, a deterministic permutation that preserves relative order when shards
    are appended. Each shard is split into hash-range buckets, each numbered from the cumulative count of the preceding
    ones, so neither a large shard nor a hot ``key``, such as a source or heavily duplicated text, is sorted in one task.

    All rows are kept regardless of their text. Null keys map to a single shard. Rows with the same ``doc_id``,
    including null, get consecutive slots ordered by ``tie_breakers``. Existing ``shard`` and ``slot`` columns are
    replaced and other columns pass through. Empty input gives empty output. ``docs`` is scanned twice, once for only
    its ids and keys.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = jump_hash(_stable_key(docs, key), n_shards)
    bucket_bits = (STRETCHES_PER_PARTITION * n_partitions // n_shards + 1).bit_length()
    sharded = docs.select(
        struct("*").alias("doc"),
        # Make the column non-nullable so the optimizer does not copy the loop into an inferred null filter.
        coalesce(shard, lit(0)).alias("shard"),
        md5(coalesce(col("doc_id").cast("string"), lit(""))).alias("draw"),
    )
    hash_prefix = coalesce(conv(left("draw", lit(8)), 16, 10).cast("long"), lit(0))
    sharded = sharded.withColumn("stretch", shiftright(hash_prefix, 32 - bucket_bits))

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets = (
        sharded.groupBy("shard", "stretch")
        .count()
        .withColumn("offset", running_count - col("count"))
    )
    can_broadcast = n_shards << bucket_bits <= MAX_BROADCAST_STRETCHES
    sort_cols = ["draw", *(col("doc")[name] for name in tie_breakers)]
    slot = (
        col("offset")
        + row_number().over(Window.partitionBy("shard", "stretch").orderBy(*sort_cols))
        - 1
    )
    passthrough_cols = [
        col("doc")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    with_offsets = sharded.join(
        offsets.hint("broadcast" if can_broadcast else "merge"), ["shard", "stretch"]
    )
    return with_offsets.select(*passthrough_cols, "shard", slot.alias("slot"))


def find_shard_moves(
    docs: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``, without a shuffle.

    Nulls, duplicate rows, column name conflicts and empty input are handled as in ``assign_shards``.
    """
    shard_key = _stable_key(docs, key)
    sharded = docs.withColumns(
        {
            "shard": jump_hash(shard_key, n_shards),
            "new_shard": jump_hash(shard_key, new_n_shards),
        }
    )
    return sharded.filter(col("shard") != col("new_shard"))


def _write_shard_range(docs: DataFrame, folder: str, shards: range, key: str) -> None:
    """Write a table's trailing range of ``shards``, followed by a completion marker that records their layout."""
    sharded = assign_shards(docs, shards.stop, key)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )
    schema = sharded.schema.toNullable().jsonValue()
    layout = {"key": key, "start": shards.start, "stop": shards.stop, "schema": schema}
    write_status(docs.sparkSession, folder, json.dumps(layout))


def _read_latest_layout(spark: SparkSession, folders: Sequence[str]) -> dict:
    """Return the last folder's layout after validating that all folders are complete, contiguous and share a key."""
    if isinstance(folders, str) or not folders:
        raise ValueError("Expected a list of at least one folder.")
    latest = None
    for folder in folders:
        marker = read_status(spark, folder)
        if marker is None:
            raise FileNotFoundError(f"{folder} holds no finished shards.")
        layout = json.loads(marker)
        if (layout["start"], layout["key"]) != (
            (latest["stop"], latest["key"]) if latest else (0, layout["key"])
        ):
            raise ValueError(
                f"The shards in {folder} do not continue those before them."
            )
        latest = layout
    return latest


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of ``assign_shards`` to a new ``folder`` as Parquet, partitioned by shard and sorted by slot."""
    _write_shard_range(docs, folder, range(n_shards), key)


def read_shards(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read a sharded table from its ``write_shards`` folder followed by any ``append_shards`` folders, in order.

    Each row is returned once, in the shard its key maps to at the last folder's shard count. Omit trailing folders
    to read an earlier version. A moved row leaves a gap in its old shard's slots without changing their order.
    No shuffle is needed, and filters on ``shard`` use partition pruning. An empty table keeps its schema.
    """
    layout = _read_latest_layout(spark, folders)
    schema = StructType.fromJson(layout["schema"])
    # Restore the column order: Spark puts partition columns last, unless the folder is empty.
    docs = reduce(
        DataFrame.union,
        (spark.read.schema(schema).parquet(folder).to(schema) for folder in folders),
    )
    return docs.filter(
        col("shard") == jump_hash(_stable_key(docs, layout["key"]), layout["stop"])
    )


def append_shards(
    spark: SparkSession, folders: Sequence[str], new_folder: str, n_shards: int
) -> None:
    """Expand the table in ``folders`` to ``n_shards`` by writing only the new shards to ``new_folder``.

    Only rows that move are shuffled and written, and existing files are never modified. Concurrent readers are
    therefore unaffected, and an interrupted run affects only its own folder. The new shards match those of a table
    written directly with ``n_shards``. Edge cases are handled as in ``assign_shards``.
    """
    layout = _read_latest_layout(spark, folders)
    if n_shards <= layout["stop"]:
        raise ValueError(f"The table already has {layout['stop']} shards.")
    docs = read_shards(spark, folders)
    docs_to_move = docs.filter(
        jump_hash(_stable_key(docs, layout["key"]), n_shards) >= layout["stop"]
    )
    _write_shard_range(
        docs_to_move, new_folder, range(layout["stop"], n_shards), layout["key"]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of all documents across 24 shards, including each one's shard if a 25th were added.

    A record's ``size`` is its UTF-8 byte length plus an 8-byte header. Null text is treated as empty, with checksum 0.
    """
    payload = coalesce("text", lit("")).cast("binary")
    records = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (octet_length(payload).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(payload).alias("text_crc32"),
    )
    return assign_shards(records, N_SHARDS, tie_breakers=["size", "text_crc32"]).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        jump_hash(_stable_key(records, "doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )
