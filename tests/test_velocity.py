"""Tests for molecule counting and RNA velocity."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from cellweave.operators import velocity
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal, read_csv_output
from tests.made_up import write_tables


@pytest.fixture(scope="module")
def pooled(spark, tables):
    """Compute reference neighbors, pooled spliced/unspliced counts and rates using dense matrices."""
    cells = tables.cells.loc[tables.embedding.index].reset_index()
    matched = velocity.splice_counts(spark, tables.folder).toPandas().merge(cells)
    layers = [
        matched.pivot(index="cell_id", columns="gene", values=layer).fillna(0)
        for layer in ("spliced", "unspliced")
    ]
    points = tables.embedding.loc[layers[0].index]
    neighbors = brute.find_nearest_neighbors(brute.distances(points, points), 20)
    spliced, unspliced = (
        pd.DataFrame({cell: layer.loc[ids].sum() for cell, ids in neighbors.items()}).T
        for layer in layers
    )
    total = spliced + unspliced
    is_extreme = (total <= total.quantile(0.05).round(9)) | (
        total >= total.quantile(0.95).round(9)
    )
    gamma = (spliced * unspliced * is_extreme).sum() / (spliced**2 * is_extreme).sum()
    return (
        neighbors,
        spliced,
        unspliced,
        pd.DataFrame({"n_extreme": is_extreme.sum(), "gamma": gamma}).dropna(),
    )


def test_dropped_reads_are_logged_and_samples_are_counted_separately(spark, tmp_path):
    def single_interval(start, end):
        return [{"from_pos": start, "to_pos": end}]

    starts = {
        "exon_edge": 16_301,
        "past_exon": 16_302,
        "masked": 16_500,
        "shared": 16_901,
        "outside": 15_999,
        None: 16_301,
    }
    input_dir = write_tables(
        tmp_path / "in",
        genes=[
            (
                "A",
                "c",
                "+",
                16_000,
                17_000,
                single_interval(16_000, 16_400),
                single_interval(16_500, 16_599),
            ),
            ("B", "c", "+", 16_900, 40_000),
        ],
        aligned_reads=[
            (sample, "BC", umi, "c", "+", start, 100)
            for sample in ("S1", "S2")
            for umi, start in starts.items()
        ],
    )
    empty_mask_dir = write_tables(tmp_path / "mask", genes=[])

    velocity.splice_counts(spark, input_dir, str(tmp_path), ["S1"])
    counts = velocity.splice_counts(
        spark,
        input_dir,
        str(tmp_path),
        ["S2"],
        repeat_mask=f"{empty_mask_dir}/genes.parquet",
    )

    assert sorted(counts.collect()) == [
        ("S1", "BC", "A", 1, 1, 0),
        ("S2", "BC", "A", 1, 2, 0),
    ]
    dropped = velocity.read_latest_sample_rows(
        spark, str(tmp_path), "dropped_reads"
    ).where(col("sample_id") == "S1")
    counts_by_reason = dict(dropped.select("drop_reason", "n_reads").collect())
    assert counts_by_reason == {
        "incomplete": 1,
        "no_gene": 1,
        "several_genes": 1,
        "masked_repeat": 1,
    }


def test_rerun_clears_stale_rows_for_samples_with_empty_results(spark, tmp_path):
    gene = ("A", "c", "+", 1, 999, None)
    reads = [(sample, "BC", "U", "c", "+", 5, 10) for sample in ("007", "")]
    input_dir = write_tables(tmp_path / "in", genes=[gene], aligned_reads=reads)
    mask_dir = write_tables(
        tmp_path / "mask", genes=[(*gene, [{"from_pos": 1, "to_pos": 999}])]
    )
    output_dir = f"{tmp_path}/out"

    assert velocity.splice_counts(spark, input_dir, output_dir).count() == 2
    assert (
        velocity.splice_counts(
            spark, input_dir, output_dir, repeat_mask=f"{mask_dir}/genes.parquet"
        ).collect()
        == []
    )
    assert velocity.splice_counts(spark, input_dir, output_dir, ["007"]).collect() == [
        ("007", "BC", "A", 0, 1, 0)
    ]
    assert velocity.read_latest_sample_rows(
        spark, output_dir, "dropped_reads"
    ).collect() == [("", "masked_repeat", 1)]


def test_read_assignment_among_heavily_overlapping_genes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(velocity, "BIN_BASES", 16)
    rng = np.random.default_rng(2)

    def make_intervals(pos):
        return [
            {"from_pos": start, "to_pos": start + rng.integers(-2, 12)}
            for start in pos + rng.integers(-5, 40, 3)
        ]

    def contains_read(intervals, start, length):
        return any(
            interval["from_pos"] <= start and start + length - 1 <= interval["to_pos"]
            for interval in intervals
        )

    genes = [
        (
            f"G{i}",
            "c",
            "+",
            start,
            start + rng.integers(-2, 45),
            make_intervals(start),
            make_intervals(start)[:1],
        )
        for i, start in enumerate(rng.integers(-30, 300, 25))
    ]
    reads = [
        ("S", "BC", f"{start}+{length}", "c", "+", start, length)
        for start in range(-40, 360)
        for length in (1, 4, 19)
    ]
    input_dir = write_tables(tmp_path, genes=genes, aligned_reads=reads)
    expected = {}
    for _, _, umi, _, _, start, length in reads:
        containing_genes = [
            gene for gene in genes if gene[3] <= start and start + length - 1 <= gene[4]
        ]
        if len(containing_genes) == 1 and not contains_read(
            containing_genes[0][6], start, length
        ):
            expected[umi] = containing_genes[0][0], contains_read(
                containing_genes[0][5], start, length
            )

    assigned = velocity.assign_reads(
        spark.read.parquet(f"{input_dir}/aligned_reads.parquet"),
        spark.read.parquet(f"{input_dir}/genes.parquet"),
    ).collect()

    assert len(assigned) == len(reads)
    assert {
        read.umi: (read.gene, read.is_exonic)
        for read in assigned
        if read.drop_reason is None
    } == expected


def test_velocity_rates(spark, tables, pooled):
    assert_rows_equal(
        velocity.velocity_rates(spark, tables.folder), pooled[3].reset_index(), ["gene"]
    )


def test_velocity_arrows(spark, tables, pooled, monkeypatch, tmp_path):
    monkeypatch.setattr(velocity, "ARROW_BLOCK_CELLS", 16)
    neighbors, spliced, unspliced, rates = pooled
    spliced = spliced[rates.index]
    coords = tables.embedding[[0, 1]]
    expected = []
    velocities = unspliced[rates.index] - rates["gamma"] * spliced
    for cell, (_, *neighbor_ids) in neighbors.items():
        weights = np.exp(
            10
            * brute.row_correlations(
                spliced.loc[neighbor_ids] - spliced.loc[cell], velocities.loc[[cell]]
            )[cell]
        )
        arrow = (
            weights / weights.sum() - 1 / len(neighbor_ids)
        ) @ brute.normalize_rows(coords.loc[neighbor_ids] - coords.loc[cell])
        expected.append(
            (cell, tables.cells.at[cell, "cell_type"], *coords.loc[cell], *arrow)
        )

    assert_rows_equal(
        velocity.rna_velocity(spark, tables.folder, str(tmp_path)),
        expected,
        ["cell_id"],
    )
    assert read_csv_output(tmp_path / "mean_arrows.csv")["n_cells"].sum() == len(
        expected
    )


def test_velocity_of_cells_exported_as_csv(spark, odd, tmp_path):
    cells = odd.cells.loc[odd.embedding.index].query("sample_id == '007'")
    cells[["sample_id", "barcode"]].to_csv(tmp_path / "cell_ids.csv")
    odd.embedding[[1, 0]].set_axis(["map_x", "map_y"], axis=1).to_csv(
        tmp_path / "map.csv"
    )
    cells[["tissue", "cell_type"]].to_csv(tmp_path / "clusters.csv")

    arrows = velocity.rna_velocity(
        spark, odd.folder, annotation="tissue", export_dir=str(tmp_path)
    ).toPandas()

    expected = [
        (cell, cells.at[cell, "tissue"], *odd.embedding.loc[cell, [1, 0]])
        for cell in arrows["cell_id"]
    ]
    assert_rows_equal(
        arrows.drop(columns=["arrow_x", "arrow_y"]), expected, ["cell_id"]
    )
    assert arrows["arrow_x"].abs().sum() > 0


def test_molecule_estimates_are_within_tolerance_and_order_independent(spark, tmp_path):
    row_id = col("id")
    reads = spark.range(300_000).select(
        when(row_id < 3, "tiny").otherwise("deep").alias("sample_id"),
        (row_id % 50_000).cast("string").alias("barcode"),
        when(row_id > 0, (row_id % 200_000).cast("string")).alias("umi"),
        lit("chr1").alias("chrom"),
    )
    results = []
    for name, input_df in (("sorted", reads), ("mixed", reads.repartition(7))):
        input_df.write.parquet(f"{tmp_path}/{name}/aligned_reads.parquet")
        results.append(
            sorted(
                velocity.approximate_molecule_counts(
                    spark, f"{tmp_path}/{name}"
                ).collect()
            )
        )

    deep_sample, tiny_sample = results[0]
    assert results[0] == results[1]
    assert tiny_sample == ("tiny", 2, 2, 2, 0.0)
    assert deep_sample[1:4] == (
        299_997,
        pytest.approx(50_000, rel=0.03),
        pytest.approx(200_000, rel=0.03),
    )
