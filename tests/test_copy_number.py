"""Tests for copy-number profiles."""

import numpy as np
import pandas as pd

from cellweave.operators import copy_number
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal, read_csv_output


def expected_profile_rows(tables, counts, groups, reference_groups):
    counts = counts[counts.index.isin(groups.index) & counts.any(axis=1)]
    groups, totals = groups[counts.index], counts.sum(axis=1)
    gene_order = (
        tables.frame("genes")
        .dropna(subset=["chrom", "start_pos"])
        .sort_values(["chrom", "start_pos", "gene"])
    )
    gene_order = gene_order[gene_order["gene"].map(counts.sum() / len(counts)) >= 0.1]
    is_reference = groups.isin(reference_groups)
    gene_chroms = gene_order["chrom"].to_numpy()

    def center_on_reference(expr):
        means = expr[is_reference].groupby(groups).mean()
        return expr - expr.clip(means.min(), means.max(), axis=1)

    expr = center_on_reference(
        np.log2(1 + counts[gene_order["gene"]].mul(totals.median() / totals, axis=0))
    ).clip(-3, 3)
    positions = np.arange(len(gene_order))
    weights = np.maximum(51 - np.abs(positions[:, None] - positions), 0) * (
        gene_chroms[:, None] == gene_chroms
    )
    expr = expr @ (weights / weights.sum(axis=0))
    ratio = 2 ** center_on_reference(expr.sub(expr.median(axis=1), axis=0)).to_numpy()
    baseline = ratio[is_reference].mean()
    ratio[np.abs(ratio - baseline) <= 1.5 * ratio[is_reference].std(ddof=1)] = baseline
    for chrom in set(gene_chroms):
        for cell, cell_ratios in zip(counts.index, ratio[:, gene_chroms == chrom]):
            yield cell, chrom, groups[cell], len(
                cell_ratios
            ), cell_ratios.mean(), cell_ratios.min(), cell_ratios.max()


def test_type_profiles_match_mean_of_cell_profiles(spark, tables):
    rows = expected_profile_rows(
        tables, tables.counts, tables.types, ["Guard_cell", "Wall_cell"]
    )
    cell_profiles = pd.DataFrame(
        [row[1:5] for row in rows],
        columns=["chrom", "cell_type", "n_genes", "mean_ratio"],
    )
    group_cols = ["chrom", "cell_type"]

    result_pdf = copy_number.copy_number_by_type(spark, tables.folder).toPandas()

    by_chromosome = result_pdf.groupby(group_cols)["mean_ratio"].agg(
        n_genes="size", mean_ratio="mean"
    )
    assert_rows_equal(
        by_chromosome.reset_index(),
        cell_profiles.groupby(group_cols).mean().reset_index(),
        group_cols,
    )


def test_profiles_from_delivered_files(spark, tables, odd, tmp_path):
    files = brute.get_latest_files(tables)
    expected = []
    for experiment in {
        path.split("/")[1] for path in files if path.endswith("/counts.mat")
    }:
        header, *lines = (
            line.split("\t") for line in files[f"cnv/{experiment}/counts.mat"]
        )
        matrix = {
            gene: values
            for gene, *values in lines
            if len(values) == len(header) and all(map(str.isdigit, values))
        }
        if len(matrix) == len(lines):
            counts = (
                pd.DataFrame(matrix, header).astype(int).filter(tables.counts.columns)
            )
            labels = [
                line.split("\t")
                for line in files[f"cnv/{experiment}/label.txt"]
                if line.count("\t") == 1
            ]
            groups = pd.Series(
                {name.replace("-", "."): group for name, group in reversed(labels)}
            )
            reference_groups = files[f"cnv/{experiment}/ref.txt"][0].split(",")
            expected += [
                (experiment, *row)
                for row in expected_profile_rows(
                    tables, counts, groups, reference_groups
                )
            ]

    result_df = copy_number.copy_number_from_files(spark, tables.folder, str(tmp_path))

    assert_rows_equal(result_df, expected, ["experiment", "cell_name", "chrom"])
    if tables is odd:
        problems = (
            read_csv_output(tmp_path / "problems.csv", dtype=str)
            .groupby("experiment")["problem"]
            .agg(set)
        )
        assert problems.drop("2").to_dict() == {
            "good": {
                "cell_without_label",
                "label_without_cell",
                "reference_without_cells",
            },
            "short": {"wrong_line_length"},
            "decimal": {"bad_count"},
            "twice": {"repeated_name"},
            "partial": {"missing_file"},
        }


def test_detects_simulated_gain_from_files_and_preserves_existing_labels(
    spark, tmp_path
):
    means = np.full((300, 40), 8.0)
    means[:60, 20:] *= 1.5
    matrix = (
        pd.DataFrame(np.random.default_rng(0).poisson(means))
        .add_prefix("C.")
        .add_prefix("G", axis=0)
    )
    matrix.to_csv(tmp_path / "matrix.txt", sep="\t", index_label=False)
    (tmp_path / "groups.txt").write_text(
        "".join(
            f"C-{cell}\t{'tumor' if cell >= 20 else 'normal'}\n" for cell in range(40)
        )
    )
    (tmp_path / "order.txt").write_text(
        "".join(f"G{gene}\tchr{gene // 60}\t{gene}\t{gene}\n" for gene in range(300))
    )
    existing_labels_dir = tmp_path / "out/labels.tsv/experiment=experiment"
    existing_labels_dir.mkdir(parents=True)
    (existing_labels_dir / "part-0.csv").write_text("C.0\tnormal\n")

    paths = [str(tmp_path / name) for name in ("matrix.txt", "groups.txt", "order.txt")]
    result_pdf = copy_number.copy_number_experiment(
        spark, *paths, ["normal"], f"{tmp_path}/out"
    ).toPandas()

    ratios = result_pdf.groupby(["cell_group", "chrom"])["mean_ratio"].mean()
    assert ratios["tumor", "chr0"] > 1.3
    assert ratios.drop(("tumor", "chr0")).between(0.95, 1.05).all()
    assert [file.name for file in existing_labels_dir.iterdir()] == ["part-0.csv"]
