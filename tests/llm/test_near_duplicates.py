"""Test ProbMinHash and near-duplicate classes against exact probability Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from cellweave.llm import near_duplicates
from tests.llm.texts import DOCUMENT_SCHEMA, generate_words, tokenize_words


def shingle_weights(text: str | None) -> dict:
    words = tokenize_words(text)
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left: dict, right: dict) -> float:
    x, y = (
        np.array([weights.get(shingle, 0.0) for shingle in {**left, **right}])
        for weights in (left, right)
    )
    common = (x > 0) & (y > 0)
    return float(
        (1 / np.maximum(x / x[common, None], y / y[common, None]).sum(axis=1)).sum()
    )


def brute_force_classes(rows: list[tuple]) -> dict[int, int]:
    texts, classes = dict(rows), {doc_id: doc_id for doc_id, _ in rows}
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    for a, b in combinations(texts, 2):
        if classes[a] == classes[b]:
            continue
        has_overlap = not weights[a].keys().isdisjoint(weights[b])
        if (texts[a] or "") == (texts[b] or "") or (
            has_overlap and similarity(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            min_label, max_label = sorted((classes[a], classes[b]))
            classes = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in classes.items()
            }
    return classes


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(words)), n_edits),
            generate_words(rng, n_edits, "xa ye zi wo qu"),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def test_signature_collision_rate_matches_similarity():
    rng = np.random.default_rng(0)
    left, right = (
        {shingle: rng.lognormal() for shingle in shingles}
        for shingles in (range(60), range(15, 80))
    )
    rows = np.repeat([0, 1], [len(left), len(right)])
    shingles = rng.integers(2**52, size=80, dtype=np.uint64)[[*left, *right]]
    x, y = (
        np.array(list(weights.values())) / sum(weights.values())
        for weights in (left, right)
    )

    signatures = near_duplicates.probminhash(rows, shingles, np.append(x, y), 2, 20_000)

    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity(left, right), abs=0.012
    )
    assert near_duplicates.probability_jaccard(x[15:], y[:45]) == pytest.approx(
        similarity(left, right)
    )
    assert (
        near_duplicates.probminhash(rows[:60], shingles[:60], x, 1, 20_000)[0]
        == signatures[0]
    ).all()


@pytest.mark.parametrize("block_bytes", [2_500_000, 30_000])
def test_classes_match_brute_force_and_are_connected_by_valid_links(
    spark, monkeypatch, block_bytes
):
    for name, value in {
        "BLOCK_BYTES": block_bytes,
        "CROWDED_BUCKET": 6,
        "FULLEST_BUCKETS": 30,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(5)
    template, boilerplate, chain_words, boundary_words = (
        generate_words(rng, size) for size in (110, 60, 120, 14)
    )
    texts = [apply_random_edits(rng, template, rng.randint(0, 3)) for _ in range(90)]
    texts += [boilerplate + generate_words(rng, rng.randint(3, 30)) for _ in range(60)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(25)]
    texts += [
        apply_random_edits(rng, base, n_edits)
        for base in (generate_words(rng, 70) for _ in range(15))
        for n_edits in (0, 1, 2)
    ]
    texts += [boundary_words, boundary_words[:12], boundary_words[:11] + ["other"]]
    texts += [template[:9] * 9, template[:9] * 10, template[:9] * 2 + template[20:29]]
    texts = [
        *map(" ".join, texts),
        None,
        "",
        "",
        "?!",
        "...",
        "Two words",
        "two, WORDS!",
        "two words more",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    documents = spark.createDataFrame(
        [*rows, rows[0], (None, texts[0])], DOCUMENT_SCHEMA
    ).withColumn("label", lit("x"))

    result = near_duplicates.link_near_duplicates(documents)
    classes = near_duplicates.with_partners(result).collect()
    links = result.links.collect()

    expected = brute_force_classes(rows)
    assert len(classes) == len(rows)
    assert {row.doc_id: row.class_id for row in classes} == expected

    text_by_id, components, partners = (
        dict(rows),
        {doc_id: doc_id for doc_id, _ in rows},
        defaultdict(list),
    )
    for a, b, value in links:
        is_exact_duplicate = (text_by_id[a] or "") == (text_by_id[b] or "")
        assert value == pytest.approx(
            1
            if is_exact_duplicate
            else similarity(*map(shingle_weights, (text_by_id[a], text_by_id[b])))
        )
        assert a > b and 0.8 - 1e-9 <= value <= 1
        min_label, max_label = sorted((components[a], components[b]))
        components = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in components.items()
        }
        partners[a].append((b, value))
        partners[b].append((a, value))
    assert components == expected
    assert len({link[:2] for link in links}) == len(links) < 2 * len(rows)
    for row in classes:
        best_match = min(
            partners[row.doc_id],
            key=lambda link: (-link[1], link[0]),
            default=(None, None),
        )
        assert (row.partner_id, row.similarity) == best_match


def test_deduplication_keeps_one_row_per_class_and_compares_full_texts(spark):
    rng = random.Random(6)
    long_words = generate_words(rng, 200_000)
    other_words = generate_words(rng, 100_000)
    texts = [
        " ".join(words)
        for words in (
            long_words,
            apply_random_edits(rng, long_words, 500),
            long_words[:100_000] + other_words,
        )
    ]
    rows = [
        (2, texts[0]),
        (1, texts[1]),
        (3, texts[2]),
        (4, "same"),
        (4, "same"),
        (5, "same"),
        (None, "same"),
    ]
    rows += [(6, "one id"), (6, "two texts")]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).select(
        length("text").alias("class_id"), "text", "doc_id"
    )

    deduplicated = near_duplicates.drop_near_duplicates(
        documents, near_duplicates.find_near_duplicates(documents)
    )

    assert deduplicated.columns == documents.columns
    assert Counter(
        row.doc_id for row in deduplicated.drop("text").collect()
    ) == Counter([1, 3, 4, 6, None])


def test_empty_input_returns_no_classes(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert near_duplicates.near_duplicate_classes(spark, str(tmp_path)).collect() == []
