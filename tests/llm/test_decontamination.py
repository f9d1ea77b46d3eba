"""Tests that compare the suffix automaton with a brute-force sliding-window search."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cellweave.llm import decontamination
from tests.llm.texts import DOCUMENT_SCHEMA, generate_words, tokenize_words

ITEM_SCHEMA = "item_id long, text string"
# A small vocabulary produces many overlapping matches and many cloned states.
REPETITIVE_TEXTS = st.lists(st.sampled_from(["a", "B", "b,", "é"]), max_size=14).map(
    " ".join
)


def brute_force_hits(
    text: str | None, items: list[tuple], window_words: int
) -> tuple[set[int], list[str]]:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(window_words, len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return matched_positions, sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(REPETITIVE_TEXTS, max_size=5),
    st.lists(REPETITIVE_TEXTS, min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_automaton_scan_matches_brute_force(item_texts, texts, window_words):
    item_ids = [str(i) for i in range(len(item_texts))]
    automaton = decontamination.build_automaton(
        item_ids, [text.encode() for text in item_texts], window_words
    )

    results = decontamination._scan_texts(
        automaton, [text.encode() for text in texts], [None] * len(texts)
    )

    for text, result in zip(texts, results):
        matched_positions = {
            pos for span in result["spans"] for pos in range(span["start"], span["end"])
        }
        assert (matched_positions, result["item_ids"]) == brute_force_hits(
            text, list(zip(item_ids, item_texts)), window_words
        )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(10)
    items = [
        (item_id, " ".join(generate_words(rng, n_words)))
        for item_id, n_words in zip((2, 10, 33, 4, None), (30, 12, 10, 4, 15))
    ]
    passages = [text.split() for _, text in items]
    texts = [
        "Café: "
        + ", ".join(passages[0][5:22]).upper().replace("É", "é").replace("Ü", "ü")
        + "! "
        + "zz " * 40,
        " ".join(passages[0][:9] + ["zz"] + passages[0][9:18]),
        " ".join(passages[1] + passages[0] + passages[2]),
        "zz " * 50_000 + " ".join(passages[3] + passages[4]),
        None,
        "",
    ]
    return [*items, items[0], (5, None), (6, "?!")], [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[2]),
    ]


@pytest.mark.parametrize(
    "has_items, has_documents", [(True, True), (False, True), (True, False)]
)
def test_contamination_report_matches_brute_force(
    spark, tmp_path, planted, has_items, has_documents
):
    items = planted[0] * has_items
    rows = planted[1] * has_documents
    spark.createDataFrame(items, ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in rows:
        matched_positions, item_ids = brute_force_hits(text, items, 10)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )

    report = decontamination.contamination_report(spark, str(tmp_path)).collect()

    assert sorted(map(tuple, report), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("automaton_bytes", [10**6, 200])
def test_removes_matched_spans_and_drops_mostly_contaminated_documents(
    spark, planted, automaton_bytes
):
    items, rows = planted
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"scan": lit(1), "document": lit(2)}
    )

    cleaned = decontamination.remove_benchmark_passages(
        documents,
        spark.createDataFrame(items, ITEM_SCHEMA),
        automaton_bytes=automaton_bytes,
    )

    expected = [(0, "Café: […]! " + "zz " * 40)] * 2 + [
        rows[1],
        (3, "zz " * 50_000 + "[…]"),
        (4, None),
        (5, ""),
    ]
    assert cleaned.columns == documents.columns
    assert sorted(cleaned.collect()) == [(*row, 1, 2) for row in expected]


@pytest.mark.parametrize("filter_slots", [1, 2**10])
def test_sharded_scan_matches_unsharded_regardless_of_filter_saturation(
    spark, monkeypatch, filter_slots
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", filter_slots)
    monkeypatch.setattr(decontamination, "STRETCH_BYTES_PER_TASK", 300)
    rng = random.Random(11)

    def generate_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "b,", "é", "c", "d"], k=n_words))

    items = [
        (None, "zz"),
        (99, "?"),
        *(
            (item_id, generate_repetitive_text(rng.randint(3, 12)))
            for item_id in range(40)
        ),
    ]
    rows = [
        (-1, None),
        (-2, "zz zz"),
        *(
            (doc_id, generate_repetitive_text(rng.randint(0, 40)))
            for doc_id in range(150)
        ),
    ]
    documents = spark.createDataFrame(rows * 2, DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)

    unsharded, sharded = (
        sorted(
            decontamination.find_benchmark_passages(
                documents, benchmark, 5, automaton_bytes
            ).collect(),
            key=str,
        )
        for automaton_bytes in (10**6, 150)
    )

    assert sharded == unsharded and len(sharded) == 2 * len(rows)
    for document, scan in sharded:
        matched_positions = {pos for span in scan.spans for pos in range(*span)}
        assert (matched_positions, scan.item_ids) == brute_force_hits(
            document.text, items, 5
        )
    assert decontamination.remove_benchmark_passages(
        documents.limit(0), benchmark, automaton_bytes=150
    ).isEmpty()
