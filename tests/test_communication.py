"""Tests for ligand-receptor signaling."""

from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest

from cellweave.operators import communication
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal, read_csv_output

ROLES = ("ligands", "receptors", "agonists", "antagonists", "co_stim", "co_inhib")
LINK_KEY = ["source_type", "target_type", "interaction"]
EDGE_KEY = ["pathway", "source_type", "target_type"]


def get_signaling_expression(tables):
    signaling_genes = {
        gene
        for row in tables.rows("lr_pairs")
        for role in ROLES
        for gene in row[role] or []
    }
    return tables.logn.loc[:, tables.logn.columns.isin(signaling_genes)]


def get_usable_interactions(tables):
    known_genes, usable = set(tables.counts), []
    for row in tables.rows("lr_pairs"):
        genes_by_role = {role: set(row[role] or []) - {None} for role in ROLES}
        if all(
            genes_by_role[role] and genes_by_role[role] <= known_genes
            for role in ROLES[:2]
        ):
            usable.append(
                row
                | {
                    role: list(genes & known_genes)
                    for role, genes in genes_by_role.items()
                }
            )
    return usable


def links(log_expr, cell_types, interactions):
    scaled = log_expr.loc[cell_types.index] / log_expr.loc[cell_types.index].max(
        axis=None
    )
    type_names = sorted(cell_types.unique())
    quartiles = np.array(
        [
            np.quantile(scaled[cell_types == name], [0.25, 0.5, 0.5, 0.75], axis=0)
            for name in type_names
        ]
    )
    trimean = dict(zip(log_expr.columns, quartiles.mean(axis=1).T))
    rows = []
    for row in interactions:
        role_expr = {
            role: np.array([trimean[gene] for gene in row[role]]) for role in ROLES
        }
        ligand, receptor = (
            role_expr[role].prod(axis=0) ** (1 / len(role_expr[role]))
            for role in ROLES[:2]
        )
        receptor = (
            receptor
            * (1 + role_expr["co_stim"]).prod(axis=0)
            / (1 + role_expr["co_inhib"]).prod(axis=0)
        )
        modulation = (1 + role_expr["agonists"] / (0.5 + role_expr["agonists"])).prod(
            axis=0
        ) * (0.5 / (0.5 + role_expr["antagonists"])).prod(axis=0)
        prob = (
            np.outer(ligand, receptor)
            / (0.5 + np.outer(ligand, receptor))
            * np.outer(modulation, modulation)
        )
        rows += [
            (
                type_names[i],
                type_names[j],
                row["interaction"],
                row["pathway"],
                prob[i, j],
            )
            for i, j in np.argwhere(prob)
        ]
    return pd.DataFrame(rows, columns=[*LINK_KEY, "pathway", "prob"])


def brute_force_permutation_test(log_expr, cell_types, interactions):
    """Return links with p-values, recomputing all links under the same label permutations as the job."""
    observed = (
        links(log_expr, cell_types, interactions).set_index(LINK_KEY).assign(n_higher=0)
    )
    for sort_keys in communication._generate_permutation_keys(
        cell_types.index.to_numpy(), seed=0
    ):
        permuted = links(
            log_expr,
            pd.Series(sorted(cell_types), cell_types.index[sort_keys.argsort()]),
            interactions,
        ).set_index(LINK_KEY)
        observed["n_higher"] += permuted["prob"].reindex(observed.index) > observed[
            "prob"
        ] * (1 + 1e-12)
    return observed.assign(
        p_val=observed["n_higher"] / 100, is_significant=observed["n_higher"] < 5
    ).reset_index()


def find_overexpressed_subunits(tables, cell_types):
    overexpressed = set(
        brute.compare_groups(get_signaling_expression(tables), cell_types).query(
            "p_val < 0.05 and avg_log2fc > 0"
        )["gene"]
    )
    subunit_counts = [
        (row, *(len(overexpressed.intersection(row[role])) for role in ROLES[:2]))
        for row in get_usable_interactions(tables)
    ]
    return [
        (row, n_ligands, n_receptors)
        for row, n_ligands, n_receptors in subunit_counts
        if n_ligands and n_receptors
    ]


@pytest.fixture(scope="module")
def all_links(tables):
    return brute_force_permutation_test(
        get_signaling_expression(tables), tables.types, get_usable_interactions(tables)
    )


def iter_pathway_networks(tables, all_links):
    type_names = sorted(tables.types.unique())
    for pathway, pathway_links in all_links.groupby("pathway"):
        weights = pathway_links.pivot_table(
            "prob", "source_type", "target_type", "sum"
        ).reindex(index=type_names, columns=type_names)
        yield pathway, type_names, weights.fillna(0).to_numpy()


def test_permutations_are_uniform_and_independent():
    orders = np.vstack(
        [
            communication._generate_permutation_keys(np.arange(4), seed).argsort(axis=1)
            for seed in range(48)
        ]
    )

    frequencies = np.unique(orders, axis=0, return_counts=True)[1]

    assert len(frequencies) == 24
    assert ((frequencies - 200) ** 2 / 200).sum() < 50


def test_overexpressed_interactions(spark, tables):
    expected = [
        (row["interaction"], row["pathway"], *counts)
        for row, *counts in find_overexpressed_subunits(tables, tables.types)
    ]

    assert_rows_equal(
        communication.overexpressed_interactions(spark, tables.folder),
        expected,
        ["interaction"],
    )


def test_communication_probabilities(spark, tables, all_links):
    assert_rows_equal(
        communication.communication_probability(spark, tables.folder),
        all_links[[*LINK_KEY, "pathway", "prob"]],
        LINK_KEY,
    )


def test_pathway_networks(spark, tables, all_links):
    cell_counts = tables.types.value_counts()
    expected = [
        (
            *edge,
            cell_counts[edge[1]],
            cell_counts[edge[2]],
            len(group),
            group["prob"].sum(),
            group["prob"] @ group["is_significant"],
        )
        for edge, group in all_links.groupby(EDGE_KEY)
    ]

    assert_rows_equal(
        communication.pathway_communication(spark, tables.folder), expected, EDGE_KEY
    )


def test_communication_by_tissue(spark, tables):
    cells = tables.cells.dropna(subset=["cell_type", "tissue"])
    summaries = []
    for tissue_group, group_cells in cells.groupby(
        np.where(cells["tissue"] == "Normal", "normal", "other")
    ):
        group_links = links(
            get_signaling_expression(tables),
            group_cells["cell_type"],
            get_usable_interactions(tables),
        )
        summaries.append(
            group_links.groupby(EDGE_KEY)["prob"]
            .agg(links="size", prob="sum")
            .add_prefix(f"{tissue_group}_")
        )

    assert_rows_equal(
        communication.communication_by_tissue(spark, tables.folder),
        pd.concat(summaries, axis=1).fillna(0).reset_index(),
        EDGE_KEY,
    )


def test_interaction_contributions(spark, tables, all_links):
    expected = all_links.groupby(["interaction", "pathway"])["prob"].agg(
        n_links="size", total_prob="sum"
    )
    expected["contribution"] = expected["total_prob"] / expected.groupby("pathway")[
        "total_prob"
    ].transform("sum")
    expected["contribution_rank"] = (
        expected["contribution"]
        .round(9)
        .groupby("pathway")
        .rank("min", ascending=False)
    )

    assert_rows_equal(
        communication.interaction_contribution(spark, tables.folder),
        expected.reset_index(),
        ["interaction"],
    )


def test_centralities_match_power_iteration(spark, tables, all_links):
    def compute_eigenvector(matrix):
        matrix = matrix + matrix.max() * np.eye(len(matrix))
        for _ in range(25):
            matrix = matrix @ matrix / matrix.max() ** 2
        return matrix.sum(axis=1) / matrix.sum(axis=1).max()

    expected = []
    for pathway, type_names, w in iter_pathway_networks(tables, all_links):
        transitions = w + ~w.any(axis=1, keepdims=True)
        pagerank = compute_eigenvector(
            (
                0.85 * transitions / transitions.sum(axis=1, keepdims=True)
                + 0.15 / len(w)
            ).T
        )
        centralities = (
            w.sum(axis=1),
            w.sum(axis=0),
            pagerank / pagerank.sum(),
            compute_eigenvector(w @ w.T),
            compute_eigenvector(w.T @ w),
            compute_eigenvector(w + w.T),
        )
        expected += [(pathway, *row) for row in zip(type_names, *centralities)]

    assert_rows_equal(
        communication.pathway_centrality(spark, tables.folder),
        expected,
        ["pathway", "cell_type"],
        1e-7,
    )


def expected_mediator_rows(pathway, type_names, weights):
    """Compute betweenness by enumerating paths, max flow by enumerating cuts, and resistance by pseudo-inverse."""
    n = len(type_names)
    weights = weights * (1 - np.eye(n))
    lengths = np.divide(1, weights, out=np.full((n, n), np.inf), where=weights > 0)
    distances = np.where(np.eye(n), 0, lengths)
    for via in range(n):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])

    def find_shortest_paths(start, end):
        next_nodes = np.flatnonzero(
            np.isfinite(lengths[start])
            & np.isclose(
                lengths[start] + distances[:, end], distances[start, end], 1e-9, 0
            )
        )
        return (
            [[end]]
            if start == end
            else [
                [start, *rest]
                for node in next_nodes
                for rest in find_shortest_paths(node, end)
            ]
        )

    cuts = np.array(list(product([0.0, 1.0], repeat=n)))
    capacities = np.array(
        [
            ((cuts * node_mask) @ weights * (1 - cuts) * node_mask).sum(axis=1)
            for node_mask in 1 - np.eye(n + 1, n)
        ]
    )
    betweenness, flow_betweenness = np.zeros((2, n))
    for source, target in permutations(range(n), 2):
        if np.isfinite(distances[source, target]):
            for path in (paths := find_shortest_paths(source, target)):
                betweenness[path[1:-1]] += 1 / len(paths)
            *flows_without_node, max_flow = capacities[
                :, cuts[:, source] > cuts[:, target]
            ].min(axis=1)
            flow_betweenness += (max_flow - np.array(flows_without_node)) * ~np.isin(
                range(n), [source, target]
            )

    conductance = weights + weights.T
    laplacian_pinv = np.linalg.pinv(
        np.diag(conductance.sum(axis=1)) - conductance, 1e-12
    )
    connected = np.linalg.matrix_power(np.sign(conductance) + np.eye(n), n) > 0
    resistance = (
        (
            np.diag(laplacian_pinv)[:, None]
            + np.diag(laplacian_pinv)
            - 2 * laplacian_pinv
        )
        * connected
    ).sum(axis=1)
    information_centrality = connected.sum(axis=1) / np.where(
        conductance.any(axis=1), resistance, np.inf
    )
    return [
        (pathway, *row)
        for row in zip(
            type_names, betweenness, flow_betweenness, information_centrality
        )
    ]


def test_pathway_mediators(spark, tables, all_links):
    expected = [
        row
        for network in iter_pathway_networks(tables, all_links)
        for row in expected_mediator_rows(*network)
    ]

    assert_rows_equal(
        communication.pathway_mediators(spark, tables.folder),
        expected,
        ["pathway", "cell_type"],
    )


def test_tied_shortest_paths_share_betweenness(spark):
    edges = [
        ("a", "b", 0.1),
        ("b", "d", 0.3),
        ("a", "c", 0.3),
        ("c", "d", 0.1),
        ("a", "d", 0.075),
        ("d", "e", 1.0),
    ]
    edge_schema = "struct<source_type string, target_type string, weight double>"
    schema = f"pathway string, types array<string>, edges array<{edge_schema}>"

    result_df = communication.compute_mediator_centrality(
        spark.createDataFrame([("P", list("abcdef"), edges)], schema)
    )

    assert [row.betweenness for row in sorted(result_df.collect())] == pytest.approx(
        [0, 2 / 3, 2 / 3, 3, 0, 0]
    )


def test_communication_network_uses_listed_cell_types(spark, tables, tmp_path):
    cell_types = tables.types[tables.types.isin(tables.listed("type_levels"))]
    expected_links = brute_force_permutation_test(
        get_signaling_expression(tables),
        cell_types,
        [row for row, *_ in find_overexpressed_subunits(tables, cell_types)],
    )
    significant = expected_links[expected_links["is_significant"]]
    expected = []
    for (source, n_source), (target, n_target) in product(
        cell_types.value_counts().items(), repeat=2
    ):
        pair_links = significant[
            (significant["source_type"] == source)
            & (significant["target_type"] == target)
        ]
        expected.append(
            (
                source,
                target,
                n_source,
                n_target,
                len(pair_links),
                pair_links["prob"].sum(),
            )
        )

    assert_rows_equal(
        communication.communication_network(spark, tables.folder, str(tmp_path)),
        expected,
        LINK_KEY[:2],
    )
    assert_rows_equal(pd.read_parquet(tmp_path / "links"), expected_links, LINK_KEY)
    assert read_csv_output(tmp_path / "cell_report.csv").at[
        0, "n_without_listed_type"
    ] == len(tables.cells) - len(cell_types)
    assert set(pd.read_parquet(tmp_path / "centralities")["pathway"]) == set(
        significant["pathway"]
    )
    focus_links = significant.query("pathway == 'VEGF'")
    assert read_csv_output(tmp_path / "focus_edges.csv")[
        "weight"
    ].sum() == pytest.approx(focus_links["prob"].sum())
    assert set(read_csv_output(tmp_path / "focus_shares.csv")["interaction"]) == set(
        focus_links["interaction"]
    )
