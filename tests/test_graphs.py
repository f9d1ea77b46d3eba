"""Tests for nearest-neighbor search, graph construction and clustering."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cellweave.functions import search
from cellweave.operators import graphs
from tests import brute_force as brute
from tests.brute_force import InputTables, assert_rows_equal, read_csv_output
from tests.made_up import write_tables


@pytest.fixture
def crowded(tmp_path) -> InputTables:
    """Create three Gaussian clusters, with a third of all cells sharing an identical embedding."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 4, (3, 30))[np.arange(240) % 3] + rng.normal(size=(240, 30))
    vectors[rng.permutation(240)[:80]] = vectors[0]
    cells = [
        (
            cell,
            f"S{cell % 7}",
            "B",
            "D",
            None,
            [None, "", "T"][cell % 3],
            vector.tolist(),
        )
        for cell, vector in enumerate(vectors)
    ]
    return InputTables(write_tables(tmp_path / "crowded", cells=cells))


@pytest.mark.parametrize("kind", ["cosine", "euclidean"])
def test_search_is_exact_with_zero_vectors_near_duplicates_and_outliers(spark, kind):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            np.zeros((9, 5)),
            1000 + rng.normal(0, 1e-5, (30, 5)),
            rng.normal(size=(30, 5)),
            np.full((1, 5), -1e12),
        ]
    )
    points = pd.DataFrame(vectors, rng.permutation(len(vectors)))
    rows = [
        ("all", cell, vector)
        for cell, vector in zip(points.index.tolist(), vectors.tolist())
    ]
    cells = spark.createDataFrame(
        rows, "scope string, cell_id long, vector array<double>"
    )
    distances = (
        brute.cosine_distances(points)
        if kind == "cosine"
        else brute.distances(points, points)
    )

    actual = (
        search.find_nearest_cells(cells, cells, 4, search.Metric(kind))
        .toPandas()
        .sort_values("neighbor_rank")
    )

    expected = {
        cell: neighbors[1:]
        for cell, neighbors in brute.find_nearest_neighbors(distances, 5).items()
    }
    assert actual.groupby("cell_id")["neighbor_id"].agg(list).to_dict() == expected


def test_queries_are_not_replicated_per_candidate_region(spark, monkeypatch):
    # With points spread evenly in 30 dimensions, nearly all 30 regions are within each cell's search radius.
    monkeypatch.setattr(search, "REGION_CELLS", 20)
    monkeypatch.setattr(search, "TILE_QUERIES", 200)
    points = pd.DataFrame(np.random.default_rng(5).normal(size=(600, 30)))
    rows = [
        ("all", cell, vector) for cell, vector in enumerate(points.to_numpy().tolist())
    ]
    cells = spark.createDataFrame(
        rows, "scope string, cell_id long, vector array<double>"
    )
    query_counts = []
    original_over_tiles = search._over_tiles

    def record_query_count(queries, *args):
        query_counts.append(queries.count())
        return original_over_tiles(queries, *args)

    monkeypatch.setattr(search, "_over_tiles", record_query_count)

    actual = (
        search.find_nearest_cells(cells, cells, 5)
        .toPandas()
        .sort_values("neighbor_rank")
    )

    expected = {
        cell: neighbors[1:]
        for cell, neighbors in brute.find_nearest_neighbors(
            brute.distances(points, points), 6
        ).items()
    }
    assert actual.groupby("cell_id")["neighbor_id"].agg(list).to_dict() == expected
    assert sum(query_counts) == len(points)


def test_groups_search_candidate_regions_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(search, "REGION_CELLS", 20)
    monkeypatch.setattr(search, "MAX_CHILDREN", 4)
    monkeypatch.setattr(search, "MIN_SEARCH_REGIONS", 2)
    monkeypatch.setattr(search, "GROUP_BYTES", 50_000)
    monkeypatch.setattr(search, "SHARD_BYTES", 30_000, raising=False)
    points = pd.DataFrame(np.random.default_rng(6).normal(size=(400, 30)))
    scopes = np.repeat(["large", "small", "tiny"], [360, 37, 3])
    rows = list(zip(scopes.tolist(), range(len(points)), points.to_numpy().tolist()))
    cells = spark.createDataFrame(
        rows, "scope string, cell_id long, vector array<double>"
    )
    plans = []
    original_over_groups = search._over_groups

    def capture_plan(*args):
        result = original_over_groups(*args)
        plans.append(result._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(search, "_over_groups", capture_plan)

    actual = (
        search.find_nearest_cells(cells, cells, 5)
        .toPandas()
        .sort_values("neighbor_rank")
    )

    expected = {
        cell: neighbors[1:]
        for _, scope_points in points.groupby(scopes)
        for cell, neighbors in brute.find_nearest_neighbors(
            brute.distances(scope_points, scope_points), 6
        ).items()
    }
    assert actual.groupby("cell_id")["neighbor_id"].agg(list).to_dict() == expected
    assert plans and not any("Exchange" in plan for plan in plans)


def test_region_is_pruned_when_only_its_boundary_is_within_search_radius():
    # In one dimension, the boundary between the centers is at 5 and the second region's nearest cell is at 9.
    centers = np.array([[0.0], [10.0]])
    queries = np.full((3, 1), 4.0)
    margins = [
        (0, 0, 0.0),
        (0, 1, 6.0**2 - 4.0**2),
        (1, 0, 9.0**2 - 1.0**2),
        (1, 1, 0.0),
    ]
    clearances = pa.array(
        margins,
        pa.struct({"child": pa.int64(), "other": pa.int32(), "lead": pa.float64()}),
    )

    visit_mask = search._select_children_to_visit(
        (queries - centers.T) ** 2, centers, clearances, np.array([2, 4.9, 5]), 1.0
    )

    assert visit_mask.tolist() == [[True, False], [True, False], [True, True]]


def test_approximate_neighbors_reach_90_percent_recall(
    spark, thousand_cells, monkeypatch
):
    monkeypatch.setattr(search, "REGION_CELLS", 16)
    distances = brute.distances(thousand_cells.embedding, thousand_cells.embedding)
    radius = pd.Series(np.sort(distances, axis=1)[:, 19], distances.index)

    actual = graphs.approximate_neighbors(spark, thousand_cells.folder).toPandas()

    assert actual.groupby("cell_id")[
        "neighbor_id"
    ].nunique().to_dict() == dict.fromkeys(distances.index, 20)
    true_distances = [
        distances.at[pair] for pair in zip(actual["cell_id"], actual["neighbor_id"])
    ]
    np.testing.assert_allclose(actual["distance"], true_distances)
    non_self_neighbors = actual[actual["neighbor_rank"] > 1]
    assert (
        non_self_neighbors["distance"]
        <= non_self_neighbors["cell_id"].map(radius) + 1e-9
    ).mean() >= 0.9


def test_shared_neighbor_edges_reuse_shuffle_exchange(spark):
    # Forty cells form a ring. Each neighbor set contains the cell itself and the next two cells.
    rows = [
        (cell, (cell + offset) % 40, offset + 1)
        for cell in range(40)
        for offset in range(3)
    ]
    neighbor_sets = spark.createDataFrame(
        rows, "cell_id long, neighbor_id long, neighbor_rank int"
    )

    edges = graphs.build_shared_neighbor_edges(neighbor_sets)

    expected = [
        (*sorted((cell, (cell + offset) % 40)), 3 - offset)
        for cell in range(40)
        for offset in (1, 2)
    ]
    assert sorted(row[:3] for row in edges.collect()) == sorted(expected)
    assert "ReusedExchange" in edges._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("source", ["tables", "crowded"])
def test_shared_neighbor_graph(spark, request, source, monkeypatch):
    monkeypatch.setattr(graphs, "HOLDERS_PER_SALT", 16)
    tables = request.getfixturevalue(source)
    weights = brute.shared_neighbor_weights(tables.embedding).stack()
    expected = [
        (a, b, round(40 * weight / (1 + weight)), weight)
        for (a, b), weight in weights[weights > 0].items()
        if a < b
    ]

    assert_rows_equal(
        graphs.shared_neighbor_graph(spark, tables.folder),
        expected,
        ["cell_a", "cell_b"],
    )


@pytest.mark.parametrize("source", ["thousand_cells", "crowded"])
def test_blockwise_clustering_matches_sequential_run(
    spark, request, source, monkeypatch, tmp_path
):
    monkeypatch.setattr(graphs, "BLOCK_NODES", 64)
    tables = request.getfixturevalue(source)

    result = graphs.graph_communities(spark, tables.folder, str(tmp_path)).toPandas()

    report = read_csv_output(tmp_path / "modularity.csv").set_index("resolution")
    weights = brute.shared_neighbor_weights(tables.embedding)
    for resolution in (0.3, 1.0):
        assignments = result[result["resolution"] == resolution].set_index("cell_id")
        brute.assert_cluster_quality(
            tables.embedding, assignments["cluster_id"], resolution
        )
        assert assignments["cluster_size"].equals(
            assignments.groupby("cluster_id").transform("size")
        )
        assert report.at[resolution, "modularity"] == pytest.approx(
            brute.modularity(weights, assignments["cluster_id"], resolution)
        )


def run_community_refinement(spark, weights, initial_labels, block_ids, caplog):
    """Refine communities on the full graph and return the final labels and the modularity after each iteration."""
    edges = (
        weights.stack()
        .rename_axis(["source", "target"])
        .reset_index(name="weight")
        .query("weight > 0")
    )
    labels = pd.DataFrame(
        {
            "resolution": 1.0,
            "node": weights.index,
            "community": initial_labels,
            "block": block_ids,
        }
    )
    with caplog.at_level("INFO", graphs.log.name):
        refined = graphs.refine_communities(
            *map(spark.createDataFrame, (edges, labels)), float(edges["weight"].sum())
        )
    history = [
        record.args[1][1.0]
        for record in caplog.records
        if record.name == graphs.log.name
    ]
    return refined.toPandas().set_index("node")["community"].sort_index(), history


@pytest.mark.parametrize("n_blocks", [1, 5])
def test_modularity_increases_each_iteration_until_local_optimum(
    spark, odd, caplog, n_blocks
):
    weights = np.rint(brute.shared_neighbor_weights(odd.embedding) * 2**16)
    initial_labels = np.random.default_rng(0).integers(0, 8, len(weights))

    labels, history = run_community_refinement(
        spark, weights, initial_labels, np.arange(len(weights)) % n_blocks, caplog
    )

    assert len(history) > 1 and (np.diff(history) > 0).all()
    assert history[-1] == pytest.approx(brute.modularity(weights, labels, 1.0))
    degrees = weights.sum().to_numpy()
    membership = pd.get_dummies(labels).to_numpy()
    modularity_matrix = (
        weights.to_numpy() - np.outer(degrees, degrees) / degrees.sum()
    ) * (1 - np.eye(len(weights)))
    assert (
        (modularity_matrix @ membership).max(axis=1)
        <= (modularity_matrix @ membership)[membership] + 1
    ).all()


def test_refinement_avoids_label_oscillation_between_blocks(spark, caplog):
    # Each node is in its own block, and its best move is into its paired node's community.
    weights = pd.DataFrame(np.kron(np.eye(6), [[0, 2**16], [2**16, 0]]))

    labels, history = run_community_refinement(
        spark, weights, range(12), range(12), caplog
    )

    assert labels[::2].tolist() == labels[1::2].tolist() and labels.nunique() == 6
    assert (np.diff(history) > 0).all()


def test_graph_accepts_custom_reduction_and_dimensions(spark, tmp_path):
    embedding = pd.DataFrame(np.random.default_rng(6).normal(size=(70, 50)))
    pd.DataFrame(
        {"cell_id": embedding.index, "other": embedding.to_numpy().tolist()}
    ).to_parquet(tmp_path / "cells.parquet")

    for dimensions in (0, 7):
        weights = brute.shared_neighbor_weights(
            embedding.iloc[:, : dimensions or 50]
        ).stack()
        expected = [
            (a, b, weight) for (a, b), weight in weights[weights > 0].items() if a < b
        ]
        actual = graphs.shared_neighbor_graph(spark, str(tmp_path), "other", dimensions)
        assert_rows_equal(actual.drop("n_shared"), expected, ["cell_a", "cell_b"])


@pytest.mark.parametrize("source", ["tables", "crowded"])
def test_partition_modularity(spark, request, source):
    tables = request.getfixturevalue(source)
    weights = brute.shared_neighbor_weights(tables.embedding)
    connected_cells = tables.cells.loc[weights.index[weights.any()]]
    expected = [
        (
            group_column,
            resolution,
            connected_cells[group_column].nunique(dropna=False),
            brute.modularity(weights, tables.cells[group_column], resolution),
        )
        for group_column in ("cell_type", "dataset", "sample_id")
        for resolution in (0.3, 1.0)
    ]

    assert_rows_equal(
        graphs.partition_modularity(spark, tables.folder),
        expected,
        ["group_kind", "resolution"],
    )
