"""Test that jobs return empty or trivial results, rather than failing, on atlases with no cells, one cell or no counts."""

import pytest

from cellweave.__main__ import JOBS
from tests import made_up


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    base_tables = made_up.generate_edge_case_tables()
    overrides = {
        "empty": dict.fromkeys(
            ["cells", "umi_counts", "aligned_reads", "sample_files"], []
        ),
        "one_cell": {"cells": base_tables["cells"][:1]},
        "no_counts": {
            "umi_counts": [(*row[:3], 0) for row in base_tables["umi_counts"][:50]]
        },
    }
    return {
        name: made_up.write_tables(
            tmp_path_factory.mktemp(name), **base_tables | overrides[name]
        )
        for name in overrides
    }


@pytest.mark.parametrize(
    "atlas, job, n_rows",
    [
        ("empty", "ig_percent_histogram", 0),
        ("empty", "ingest_sample_folders", 0),
        ("one_cell", "variable_genes", 0),
        ("one_cell", "graph_communities", 2),
        ("one_cell", "rna_velocity", 1),
        ("no_counts", "pca_cell_scores", 0),
        ("no_counts", "communication_permutation_test", 0),
        ("no_counts", "copy_number_profile", 0),
    ],
)
def test_returns_expected_row_count(spark, folders, atlas, job, n_rows):
    assert len(JOBS[job](spark, folders[atlas]).collect()) == n_rows
