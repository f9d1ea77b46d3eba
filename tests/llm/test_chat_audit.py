"""Tests that the chat audit reconstructs the input turns exactly. All turns are synthetic."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, when

from cellweave.llm.chat import expand_prefix_targets, merge_example_parts
from cellweave.llm.chat_audit import audit_examples


@pytest.mark.parametrize("surplus", ["", "!"])
def test_digests_match_input_turns_and_char_counts_include_all_rows(spark, surplus):
    texts = {1: "ka " * 30_000, None: "to " * 30_000, 2: "<|im_end|>\\ é😀\n", 3: None}
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], texts[conv_id])
        for conv_id in texts
        for turn in range(9)
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    examples = expand_prefix_targets(turns, keep_unanswered=True).checkpoint()
    # Append ``surplus`` to deliberately corrupt the context rows in a way their offsets would not reveal.
    is_context = ~col("is_whole") & col("loss_start").isNull()
    examples = examples.withColumn(
        "text", concat("text", when(is_context, surplus).otherwise(""))
    )
    formatted_chars = Counter()
    for row in examples.collect():
        formatted_chars[row.conv_id] += len(row.text)

    report = {row.conv_id: row[1:] for row in audit_examples(examples).collect()}

    for conv_id, text in texts.items():
        full_text, loss_text = (
            "".join(f"{row[2]}\n{text or ''}\n" for row in rows[:9]),
            (text or "") * 4,
        )
        full_digest, loss_digest = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (full_text, loss_text)
        )
        assert report.pop(conv_id) == (
            9,
            full_digest,
            len(loss_text),
            loss_digest,
            formatted_chars[conv_id],
        )
    assert report == {} and audit_examples(examples.limit(0)).isEmpty()


def test_merged_examples_are_independent_of_part_size(spark):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], "k" * turn)
        for conv_id in (1, None)
        for turn in range(8)
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )

    unsplit, merged = (
        Counter(
            merge_example_parts(expand_prefix_targets(turns, part_chars=n)).collect()
        )
        for n in (10**6, 50)
    )

    assert merged == unsplit and unsplit.total() == 8
