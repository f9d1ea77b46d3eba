"""Tests comparing hash-based neighbor search with brute-force search."""

import numpy as np
import pandas as pd
import pyarrow as pa

from cellweave.functions import hashed_search, search
from tests import brute_force as brute


def make_sparse_points(spark, matrix):
    """Convert a cells-by-genes matrix to a DataFrame of points with sparse vectors."""
    row, gene_no = np.nonzero(matrix)
    vectors = search.encode_sparse_vectors(
        np.searchsorted(row, np.arange(len(matrix) + 1)), gene_no, matrix[row, gene_no]
    )
    columns = {
        "scope": ["all"] * len(matrix),
        "cell_id": np.arange(len(matrix)),
        "vector": vectors,
    }
    return spark.createDataFrame(pa.table(columns))


def make_dense_points(spark, vectors, scope="all"):
    rows = pd.DataFrame(
        {"scope": scope, "cell_id": range(len(vectors)), "vector": vectors.tolist()}
    )
    return spark.createDataFrame(rows)


def recall(neighbors, distances, k):
    """Check neighbor counts and distances, then return the fraction no farther than the true k-th neighbor."""
    assert neighbors.groupby("cell_id")["neighbor_id"].nunique().tolist() == [k] * len(
        distances
    )
    np.testing.assert_allclose(
        neighbors["distance"],
        distances[neighbors["cell_id"], neighbors["neighbor_id"]],
        atol=1e-9,
    )
    radius = np.sort(distances + np.diag(np.full(len(distances), np.inf)), axis=1)[
        :, k - 1
    ]
    return (neighbors["distance"] <= radius[neighbors["cell_id"]] + 1e-9).mean()


def test_neighbor_refinement_reaches_90_percent_recall_with_1000_genes(
    spark, thousand_cells, monkeypatch
):
    monkeypatch.setattr(hashed_search, "BUCKET_CELLS", 64)
    monkeypatch.setattr(hashed_search, "N_TABLES", 2)
    logn = thousand_cells.logn
    expression = logn[logn.var().nlargest(1_000).index]
    distances = 1 - brute.row_correlations(expression, expression).to_numpy()
    points = make_sparse_points(spark, expression.to_numpy())
    metric = search.Metric("correlation", 1_000)

    refined = hashed_search.find_hashed_neighbors(
        points, 30, metric
    ).neighbors.toPandas()
    monkeypatch.setattr(hashed_search, "SETTLED_SHARE", 1)
    bucket_neighbors = hashed_search.find_hashed_neighbors(
        points, 30, metric
    ).neighbors.toPandas()

    assert recall(bucket_neighbors, distances, 30) < 0.7
    assert recall(refined, distances, 30) >= 0.9


def test_comparisons_scale_linearly_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(hashed_search, "BUCKET_CELLS", 100)
    vectors = np.random.default_rng(0).normal(size=(10_000, 8))

    small_result, large_result = (
        hashed_search.find_hashed_neighbors(make_dense_points(spark, vectors[:n]), 10)
        for n in (1_000, 10_000)
    )

    assert large_result.n_compared < 15 * small_result.n_compared
    actual = large_result.neighbors.where("cell_id < 200").toPandas()
    radius = np.sort(np.linalg.norm(vectors[:200, None] - vectors, axis=2), axis=1)[
        :, 10
    ]
    assert (actual["distance"] <= radius[actual["cell_id"]] + 1e-9).mean() >= 0.9


def test_knn_graph_isolates_scopes_and_handles_duplicates_and_tiny_scopes(
    spark, monkeypatch
):
    monkeypatch.setattr(hashed_search, "BUCKET_CELLS", 30)
    vectors = np.random.default_rng(1).normal(size=(304, 5))
    vectors[:300:3] = 0
    points = make_dense_points(
        spark, vectors, ["large"] * 300 + ["three"] * 3 + ["one"]
    )

    first, second = (
        hashed_search.build_knn_graph(points.repartition(n), 8, reach=0).toPandas()
        for n in (1, 5)
    )

    brute.assert_rows_equal(first, second, ["cell_id", "neighbor_rank"], 0)
    distances = np.linalg.norm(vectors[:300, None] - vectors[:300], axis=2)
    assert recall(first[first["scope"] == "large"], distances, 8) >= 0.9
    small_scope_neighbors = (
        first[first["scope"] != "large"].groupby("cell_id")["neighbor_id"].agg(set)
    )
    assert small_scope_neighbors.to_dict() == {
        cell: {300, 301, 302} - {cell} for cell in (300, 301, 302)
    }
    assert hashed_search.build_knn_graph(points.limit(0), 8, reach=0).isEmpty()


def test_graph_search_finds_nearest_targets_for_out_of_sample_queries(
    spark, monkeypatch
):
    for name, value in {"BUCKET_CELLS": 70, "N_TABLES": 2, "WALKING_CELLS": 8}.items():
        monkeypatch.setattr(hashed_search, name, value)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 2, (6, 12))[np.arange(3_300) % 6] + rng.normal(
        size=(3_300, 12)
    )
    # The queries come from a shifted batch, and a third of them are duplicates.
    vectors[:300] += 0.7
    vectors[:300:3] = vectors[0]
    points = make_dense_points(spark, vectors)
    distances = np.linalg.norm(vectors[:300, None] - vectors[300:], axis=2)
    index = hashed_search.build_neighbor_index(points.where("cell_id >= 300"))

    def measure_search_recall() -> float:
        actual = hashed_search.search_neighbor_index(
            points.where("cell_id < 300"), index, 10
        ).toPandas()
        assert actual.groupby("cell_id")["neighbor_id"].nunique().tolist() == [10] * 300
        np.testing.assert_allclose(
            actual["distance"],
            distances[actual["cell_id"], actual["neighbor_id"] - 300],
        )
        return (
            actual["distance"]
            <= np.sort(distances, axis=1)[actual["cell_id"], 9] + 1e-9
        ).mean()

    assert measure_search_recall() >= 0.97
    monkeypatch.setattr(hashed_search, "SETTLED_SHARE", 1)
    assert measure_search_recall() < 0.7


def test_graph_search_stays_in_scope_and_excludes_self_matches(spark):
    points = make_dense_points(
        spark, np.arange(6.0)[:, None], ["three"] * 4 + ["alone", "no targets"]
    )
    targets = points.where("cell_id between 1 and 4")
    find_neighbors = hashed_search.make_neighbor_search(targets, 5, reach=0)

    actual = (
        find_neighbors(points)
        .toPandas()
        .sort_values("neighbor_rank")
        .groupby("cell_id")["neighbor_id"]
        .agg(list)
    )

    assert actual.to_dict() == {0: [1, 2, 3], 1: [2, 3], 2: [1, 3], 3: [2, 1]}
    assert find_neighbors(points.limit(0)).isEmpty()
    assert hashed_search.make_neighbor_search(points.limit(0), 5, reach=0)(
        points
    ).isEmpty()
