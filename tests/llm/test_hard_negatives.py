"""Test hard negative mining with the threshold algorithm against brute-force pairwise scoring."""

import math
import os

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cellweave.llm import hard_negatives

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_triplets(rows, anchor_step):
    vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id, (anchor, anchor_label) in vectors.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, (vector, label) in vectors.items()
            if anchor_id % anchor_step == 0
            and vec_id != anchor_id
            and len(vector) == len(anchor)
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if same_label
        ]
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if not same_label
        ]
        for positive_id, pos_score in positives[:5]:
            in_window = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (vec_id, score) in enumerate(in_window[:3], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, pos_score, score)
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    "spread", [0.004, 0.3, 5e5], ids=["ties", "plain", "beyond doubles"]
)
def test_triplets_match_brute_force_across_shards_blocks_and_waves(
    spark, monkeypatch, spread
):
    overrides = {
        "SHARD_VECTORS": 70,
        "BLOCK_ANCHORS": 40,
        "WAVE_GROWTH": 2,
        "LANES": 2,
        "READING_ANCHORS": 3,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, spread, (300, 4)).astype(np.float32)
    vectors[::3], vectors[10] = vectors[0], 0
    rows = [
        (i - 20, vector, int(rng.choice([0, 0, 1, 2, 3])))
        for i, vector in enumerate(vectors.tolist())
    ]
    invalid_vectors = [None, [None] * 4, [math.nan] * 4, [math.inf] * 4]
    rows += [(400 + 5 * i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        rows[0],
        rows[7],
        (None, [1.0] * 4, 0),
        (450, [1.0] * 4, None),
        (455, [1.0] * 4, 9),
    ]
    rows += [
        (500, [], 0),
        (501, [], 0),
        (502, [], 1),
        (505, [1.0], 0),
        (506, [-1.0], 0),
        (507, [-0.75], 1),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {"score": lit("x"), "shard": lit(1), "row": lit(2)}
    )

    result = hard_negatives.mine_hard_negatives(df, col("vec_id") % 5 == 0)

    expected = brute_force_triplets(rows, 5)
    assert len(expected) > 500 and (500, 501, 1, 502, 0, 0) in expected
    assert sorted(result.collect()) == expected


def test_triplets_match_brute_force_on_sample_embeddings(spark):
    df = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/embeddings.parquet")

    result = hard_negatives.mine_hard_negatives(df, col("vec_id") % 10 == 0)

    assert sorted(result.collect()) == brute_force_triplets(
        df.select("vec_id", "embedding", "label").collect(), 10
    )


def scan_window(vectors, anchor, min_score, max_score, k):
    """Return one anchor's top-k row indices within a score window, and the number of rows scored."""
    top_k = hard_negatives.WindowTopK(
        np.array([[min_score]]), np.array([[max_score]]), k
    )
    n_scored = 0
    for active_anchors, rows, scores in hard_negatives.threshold_scan(
        hard_negatives.SortedLists(vectors), anchor, top_k
    ):
        top_k.offer(active_anchors, rows, scores, np.ones(scores.shape, dtype=bool))
        n_scored += len(rows)
    return top_k.row.tolist(), n_scored


def test_threshold_scan_terminates_early():
    vectors = np.random.default_rng(0).integers(-999, 1_000, (20_000, 3))
    anchor = np.array([[7, -5, 0]])
    scores = vectors @ anchor[0]

    rows, n_scored = scan_window(vectors, anchor, 5_000, 11_000, 3)

    assert (
        rows
        == np.argsort(-np.where(scores <= 11_000, scores, 0), kind="stable")[
            :3
        ].tolist()
    )
    assert n_scored < 2_500


def test_scan_continues_while_threshold_equals_kth_score():
    assert scan_window(
        np.ones((50, 2), dtype=np.int64), np.array([[1, 1]]), 0, 9, 3
    ) == ([0, 1, 2], 50)


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    df = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 0)], VECTOR_SCHEMA)

    for vectors, is_anchor in (
        (df.limit(0), lit(True)),
        (df, lit(None).cast("boolean")),
    ):
        assert hard_negatives.mine_hard_negatives(vectors, is_anchor).collect() == []
