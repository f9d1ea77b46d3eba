"""Tests for QC filters, variable gene selection, PCA and marker genes."""

import math

import numpy as np
import pandas as pd
import pytest

from cellweave.operators import markers, quality, reduction
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal, to_long_format, read_csv_output
from tests.made_up import write_tables


def expected_type_zscores(tables, low, high):
    log_mean = np.log1p(np.expm1(tables.logn).groupby(tables.types).mean())
    return log_mean, ((log_mean - log_mean.mean()) / log_mean.std()).clip(
        low, high
    ).fillna(0)


def expected_component_rows(scaled):
    loadings, sdev = brute.fit_dense_pca(scaled, 50)
    scores = scaled.to_numpy() @ loadings
    return [
        (cell, component + 1, row[component], sdev[component])
        for cell, row in zip(scaled.index, scores)
        for component in range(len(sdev))
    ]


@pytest.mark.parametrize("job", [quality.qc_filter_funnel, quality.marker_gene_counts])
def test_unknown_marker_raises_error(spark, odd, job):
    with pytest.raises(ValueError, match="ptprc"):
        job(spark, odd.folder, markers=["HBB", "ptprc"])


def test_qc_funnel_writes_retained_cells_and_counts(spark, tables, tmp_path):
    funnel = quality.qc_filter_funnel(spark, tables.folder, str(tmp_path)).toPandas()

    retained_ids = pd.read_parquet(tmp_path / "cells")["cell_id"]
    assert len(retained_ids) == funnel["after_markers"].sum()
    assert_rows_equal(
        pd.read_parquet(tmp_path / "counts"),
        to_long_format(umis=tables.counts.loc[retained_ids]).query("umis > 0"),
        ["cell_id", "gene"],
    )


def test_qc_thresholds_are_exclusive(spark, tmp_path):
    umis = {
        1: [76, 24, 0],
        2: [75, 25, 0],
        3: [98, 0, 2],
        4: [100, 0, 0],
        5: [199, 1, 0],
        6: [198, 1, 0],
    }
    genes = ["A", "MT-A", "IGA"]
    data_dir = write_tables(
        tmp_path,
        cells=[(cell,) for cell in umis],
        genes=[(gene,) for gene in genes],
        umi_counts=[
            (cell, "S", gene, count)
            for cell in umis
            for gene, count in zip(genes, umis[cell])
        ],
    )

    result = quality.cell_qc_metrics(
        spark, data_dir, quality.QualityThresholds(min_features=1, max_count=200)
    )

    assert {row.cell_id for row in result.collect() if row.passes} == {1, 6}


def test_variable_genes(spark, tables, tmp_path):
    limit = 2 * tables.counts.shape[1] // 3
    expected = brute.build_variable_gene_table(tables.counts, limit)

    assert_rows_equal(
        reduction.variable_genes(spark, tables.folder, str(tmp_path), limit),
        expected,
        ["gene"],
    )
    assert (
        read_csv_output(tmp_path / "features.csv")["x"].tolist()
        == expected["gene"].tolist()
    )


def test_integration_genes(spark, tables):
    limit = 2 * tables.counts.shape[1] // 3
    expected = brute.build_integration_gene_table(
        tables.counts, tables.cells["sample_id"], limit
    )

    assert_rows_equal(
        reduction.integration_genes(spark, tables.folder, limit), expected, ["gene"]
    )


def test_panel_heatmap(spark, tables, tmp_path):
    log_mean, zscores = expected_type_zscores(tables, -2.5, 2.5)
    panel = tables.listed("heatmap_panel")
    expected = (
        to_long_format(log_mean=log_mean, heat=zscores)
        .assign(panel_no=lambda df: df["gene"].map(panel))
        .dropna()
    )

    assert_rows_equal(
        markers.panel_heatmap(spark, tables.folder, str(tmp_path)),
        expected,
        ["cell_type", "gene"],
    )
    assert set(
        read_csv_output(tmp_path / "unknown_entries.csv")["gene"]
    ) == panel.keys() - set(tables.counts)


def test_group_markers(spark, tables, tmp_path):
    expected = brute.build_marker_table(tables.logn, tables.types)

    actual = markers.group_markers(spark, tables.folder, str(tmp_path)).toPandas()

    log_transform = {"p_val": lambda df: np.log(df["p_val"].clip(lower=1e-300))}
    assert_rows_equal(
        actual.assign(**log_transform),
        expected.assign(**log_transform),
        ["cell_type", "gene"],
    )
    sorted_markers = actual.sort_values(
        ["cell_type", "p_val", "avg_log2fc", "gene"],
        ascending=[True, True, False, True],
    )
    assert (
        read_csv_output(tmp_path / "markers.csv")["gene"].tolist()
        == sorted_markers["gene"].tolist()
    )


def test_top_marker_heatmap(spark, tables, tmp_path):
    marker_df = brute.build_marker_table(tables.logn, tables.types)
    marker_df["marker_rank"] = (
        marker_df["avg_log2fc"]
        .round(9)
        .groupby(marker_df["cell_type"])
        .rank("min", ascending=False)
    )
    top_markers = marker_df.query("marker_rank <= 10")[
        ["gene", "cell_type", "marker_rank"]
    ]
    expected = to_long_format(
        heat=expected_type_zscores(tables, -1.5, 1.4)[1][top_markers["gene"].unique()]
    ).merge(top_markers, "left")

    assert_rows_equal(
        markers.top_marker_heatmap(spark, tables.folder, str(tmp_path)),
        expected,
        ["gene", "cell_type"],
    )
    row_counts = (
        pd.read_parquet(tmp_path / "top_markers")["top"].value_counts().to_dict()
    )
    assert row_counts == {
        limit: (marker_df["marker_rank"] <= limit).sum() for limit in (5, 10, 20)
    }


def test_approximate_quantiles_are_within_one_percent_in_rank(spark, tables):
    result = markers.approximate_expression_quantiles(spark, tables.folder).toPandas()

    for cell_type, logn in tables.logn.groupby(tables.types):
        quantiles = result[result["cell_type"] == cell_type].set_index("gene")
        n = len(logn)
        assert (
            quantiles["n_expressing"].to_dict()
            == (logn > 0).sum()[logn.any()].to_dict()
        )
        assert (quantiles["n_cells"] == n).all()
        sorted_values = np.sort(logn[quantiles.index], axis=0)
        for percentile in (25, 50, 75, 95):
            low, high = np.clip(
                [
                    (percentile - 1) * n // 100,
                    math.ceil((percentile + 1) * n / 100) + 1,
                ],
                1,
                n,
            )
            assert (
                quantiles[f"q{percentile}"]
                .between(sorted_values[low - 1] - 1e-9, sorted_values[high - 1] + 1e-9)
                .all()
            )


def test_reports_preserve_names_that_differ_only_in_whitespace(spark, tmp_path):
    cell_types = ["Guard_cell", "Guard_cell ", " Guard_cell"]
    data_dir = write_tables(
        tmp_path,
        cells=[(cell, "S", "B", "D", None, cell_types[cell % 3]) for cell in range(30)],
        genes=[(f"G{i}",) for i in range(3)],
        umi_counts=[(cell, "S", f"G{cell % 3}", 5) for cell in range(30)],
    )

    markers.group_markers(spark, data_dir, f"{tmp_path}/out")

    assert sorted(read_csv_output(tmp_path / "out/markers.csv")["cell_type"]) == sorted(
        cell_types
    )
