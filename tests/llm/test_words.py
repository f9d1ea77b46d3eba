"""Tests for shared word tokenization and salted group aggregation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from cellweave.llm.hot_groups import with_group_totals
from cellweave.llm.words import (
    MAX_BATCH_BYTES,
    MAX_BATCH_TEXTS,
    split_words,
    iter_text_batches,
)
from tests.llm.texts import tokenize_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbZ09 _-\n\0éÉ字😀", max_size=60), max_size=6))
def test_tokens_match_regex_and_hash_consistently(texts):
    words = split_words([text.encode() for text in texts])

    tokens = [
        words.folded[start:end].decode() for start, end in zip(words.start, words.end)
    ]
    assert [tokens[start:end] for start, end in zip(words.first, words.first[1:])] == [
        tokenize_words(text) for text in texts
    ]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_batches_cover_each_text_once_within_size_limit():
    texts = [None, "x" * 3 * MAX_BATCH_BYTES, *[""] * 3 * MAX_BATCH_TEXTS, "é"]

    batches = list(iter_text_batches(pa.array(texts)))

    assert [text for _, batch in batches for text in batch] == [
        (text or "").encode() for text in texts
    ]
    assert all(
        row_slice.stop - row_slice.start == len(batch) <= MAX_BATCH_TEXTS
        for row_slice, batch in batches
    )
    assert list(iter_text_batches(pa.array([], pa.string()))) == []


def test_group_totals_match_window_aggregation(spark):
    df = spark.range(300).withColumn("key", greatest(col("id") % 30, lit(20)))
    window = Window.partitionBy("key")

    result_df = with_group_totals(
        df, ["key"], "id", least=(F.min, "id"), total=(F.sum, col("id") * 2)
    )

    expected_df = df.select(
        "key", "id", F.min("id").over(window), F.sum(col("id") * 2).over(window)
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())
