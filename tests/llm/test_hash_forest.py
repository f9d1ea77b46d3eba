"""Test nearest neighbor search with the hash-prefix forest against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cellweave.llm import hash_forest

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("length_spread", [0.0, 1.0])
def test_recall_across_multiple_shards_and_blocks(
    spark, monkeypatch, tmp_path, length_spread
):
    monkeypatch.setattr(hash_forest, "SHARD_VECTORS", 1_500)
    monkeypatch.setattr(hash_forest, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(3_000, 32)) * rng.lognormal(0, length_spread, (3_000, 1))
    ).astype(np.float32)
    spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    scores = vectors.astype(float) @ vectors.T
    np.fill_diagonal(scores, -np.inf)

    result = (
        hash_forest.embedding_neighbors(spark, str(tmp_path))
        .toPandas()
        .sort_values(["query_id", "rank"])
    )

    assert (
        result["query_id"].tolist() == np.repeat(np.arange(0, 3_000, 20), 20).tolist()
    )
    np.testing.assert_allclose(
        result["score"], scores[result["query_id"], result["vec_id"]], rtol=1e-12
    )
    assert (np.diff(result["score"].to_numpy().reshape(-1, 20)) <= 0).all()
    kth_scores = np.sort(scores[::20])[:, -20]
    assert (result["score"] >= np.repeat(kth_scores, 20) - 1e-9).mean() >= 0.95


def test_search_terminates_early_for_query_in_tight_cluster():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = hash_forest.HashForest(vectors, trees=32, seed=0)

    _, rows, _ = forest.search(
        vectors[:1], np.array([0]), np.array([-np.inf]), k=20, miss_rate=0.05
    )

    assert len(rows) == 20 and set(rows) < set(range(1, 40))
    assert forest.n_scored < 200


def test_index_is_reusable_and_searches_prune_most_routes(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "SHARD_VECTORS", 200)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(50, 32)), 80, axis=0) + rng.normal(
        0, 0.05, (4_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    index = hash_forest.build_index(df)
    n_scored = spark.sparkContext.accumulator(0)

    for remainder, k in enumerate((5, 20)):
        queries = df.where(col("vec_id") % 40 == remainder)
        result = hash_forest.search_index(index, queries, k, tally=n_scored).toPandas()
        kth_scores = np.sort(vectors[remainder::40] @ vectors.T)[:, -k - 1]
        assert (
            len(result) == 100 * k
            and (result["score"] >= kth_scores[result["query_id"] // 40] - 1e-9).mean()
            >= 0.95
        )

    assert n_scored.value < 0.03 * 200 * len(vectors)
    high_floor_query = spark.createDataFrame(
        [(6, 0.999, 1.0)], "route long, floor double, length double"
    )
    probed_routes = hash_forest._select_probe_routes(
        high_floor_query, index, max_flips=5, miss_rate=0.025
    ).collect()
    assert sorted(row.route for row in probed_routes) == [2, 4, 6, 7, 14, 22]


def test_search_handles_ties_invalid_vectors_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [3.0, 0.0]), *enumerate(invalid_vectors, 20)]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {"shard": lit("x"), "score": lit(9)}
    )

    result = hash_forest.search_forest(
        vectors, vectors.where(~col("vec_id").isin(4, 5, 9))
    )

    assert sorted(result.collect()) == [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 5, -1.0)]
    assert hash_forest.search_forest(vectors.limit(0), vectors).collect() == []


def test_duplicate_vectors_break_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "SHARD_VECTORS", 100)
    vectors = spark.range(300).select(
        col("id").alias("vec_id"), lit([0.1, 0.7, -0.3]).alias("embedding")
    )

    result = hash_forest.search_forest(
        vectors, vectors.where(col("vec_id") == 2), k=4
    ).orderBy("rank")

    assert [row.vec_id for row in result.collect()] == [0, 1, 3, 4]
