"""Parse and checksum formatted chat examples to verify that no turns or trainable characters were lost."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellweave.llm.chat import parse_turns, extract_trainable_text

REPORT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Checksum each conversation's turns, parsed from its last example, and the trainable text of all its examples.

    ``examples`` must come from ``expand_prefix_targets`` with ``keep_unanswered``. Returns ``n_turns``, the hash of the
    turns' newline-terminated roles and texts, the length and hash of all trainable text, and ``formatted_chars``, the
    total length of all examples. Rows with a null ``conv_id`` form one conversation, and empty input produces no rows.
    """

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Hash sorted rows incrementally to avoid holding a whole conversation in memory."""
        batch_slices = (
            batch[offset : offset + 256]
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        rows = (row for batch_slice in batch_slices for row in batch_slice.to_pylist())
        reports = []
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for row in conv_rows:
                for turn in row["turns"] or []:
                    turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
                    n_turns += 1
                if row["reply"] is not None:
                    loss_hash.update(row["reply"].encode())
                    loss_chars += len(row["reply"])
                formatted_chars += row["chars"]
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            reports.append(dict(zip(REPORT_SCHEMA.names, values)))
            if len(reports) == 10_000:
                yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)
                reports = []
        yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)

    should_hash = col("is_whole") | col("loss_start").isNotNull()
    parsed_examples = examples.where(should_hash).select(
        "conv_id",
        "n_turns",
        "is_long",
        "part_start",
        length("text").alias("chars"),
        when(col("is_whole"), parse_turns(col("text"))).alias("turns"),
        extract_trainable_text(col("text"), col("loss_start"), col("loss_end")).alias(
            "reply"
        ),
    )

    # A short conversation is bounded in size and already in one partition, so hashing it needs no extra shuffle.
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    trainable_text = array_join(
        sort_array(collect_list(struct("n_turns", "reply")))["reply"], ""
    )
    short_conv_report = (
        parsed_examples.where(~col("is_long"))
        .groupBy("conv_id")
        .agg(
            F.max(array_size("turns")).cast("long").alias("n_turns"),
            F.max(sha2(array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
            F.sum(length("reply")).alias("loss_chars"),
            sha2(trainable_text, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
        )
    )

    # The unhashed rows are context for long conversations. Pre-aggregate them, since their count is quadratic.
    context_chars = (
        examples.where(col("is_long") & ~should_hash)
        .groupBy("conv_id")
        .agg(F.sum(length("text")).alias("chars"))
    )
    long_conv_report = (
        parsed_examples.where(col("is_long"))
        .unionByName(context_chars, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "n_turns", "part_start")
        .mapInArrow(hash_conversations, from_arrow_schema(REPORT_SCHEMA))
    )
    return short_conv_report.unionByName(long_conv_report)
