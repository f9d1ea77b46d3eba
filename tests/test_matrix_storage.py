"""Tests that the count matrix is shuffled and stored per cell rather than per entry, using synthetic counts."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, explode, lit, pmod

from cellweave.functions import blocks, counts
from cellweave.operators import copy_number, reduction

N_CELLS, N_GENES = 200, 300


@pytest.fixture(scope="module")
def full_atlas(spark, tmp_path_factory) -> str:
    """Write an atlas in which every cell expresses every gene and return its directory."""
    data_dir = str(tmp_path_factory.mktemp("full"))
    int_id = col("id").cast("int")
    cells = spark.range(N_CELLS).select(
        col("id").alias("cell_id"),
        col("id").cast("string").alias("barcode"),
        *(lit("a").alias(name) for name in ("sample_id", "dataset", "tissue")),
        lit(copy_number.REFERENCE_GROUPS[0]).alias("cell_type"),
    )
    genes = spark.range(N_GENES).select(
        concat(lit("G"), "id").alias("gene"),
        lit("1").alias("chrom"),
        int_id.alias("start_pos"),
    )
    umis = (pmod(F.hash("cell_id", "gene"), lit(5)) + 1).alias("umis")
    umi_counts = cells.crossJoin(genes).select("cell_id", "sample_id", "gene", umis)
    for name, df in {"cells": cells, "genes": genes, "umi_counts": umi_counts}.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def measure_checkpoint_bytes_per_entry(spark, job, data_dir: str) -> float:
    """Run a job and return the checkpoint bytes it adds per matrix entry."""
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_dirs = set(checkpoint_dir.iterdir())
    job(spark, data_dir).count()
    files = [
        path
        for new_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for path in new_dir.rglob("*")
        if path.is_file()
    ]
    return sum(path.stat().st_size for path in files) / (N_CELLS * N_GENES)


def test_sums_noncontiguous_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(counts, "RUN_ENTRIES", 1)
    rows = [
        (2, "b", 1),
        (1, "b", 2**31 - 1),
        (2, "a", 4),
        (1, "b", 3),
        (1, "a", 0),
        (1, "x", 9),
        (3, "a", 1),
    ]
    null_rows = [(None, "a", 1), (1, None, 1), (1, "a", None)]
    umi_counts = spark.createDataFrame(
        rows + null_rows + [(2, "b", 5)], "cell_id long, gene string, umis int"
    )
    cells = spark.createDataFrame(
        [(1, "s"), (2, None), (4, "s")], "cell_id long, scope string"
    )

    actual = counts.build_counts_with_totals(
        umi_counts, cells, spark.createDataFrame([("a",), ("b",)], "gene string")
    )

    expected = [
        (1, "b", 2**31 + 2, "s", 2**31 + 2, 1),
        (2, "a", 4, None, 10, 2),
        (2, "b", 6, None, 10, 2),
    ]
    assert sorted(actual.collect()) == expected


def test_join_cells_without_broadcast_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(counts, "broadcast_if_small", lambda df: df)
    rows = [
        (1, "a", 0.5),
        (2, "a", None),
        (1, "b", 1.5),
        (3, "a", 2.0),
        (None, "a", 1.0),
    ]
    entries = spark.createDataFrame(
        rows, "cell_id long, gene string, value double"
    ).coalesce(1)
    cells = spark.createDataFrame([(1, 7), (2, 8), (4, 9)], "cell_id long, score int")

    assert sorted(counts.join_cells(entries, cells).collect()) == sorted(
        entries.join(cells, "cell_id").collect()
    )


def test_blocks_exclude_entries_without_matching_cell(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_CELLS", 1)
    cells = spark.range(8).select(lit("s").alias("scope"), col("id").alias("cell_id"))
    entries = spark.range(1, 99).selectExpr(
        "id AS cell_id", "0 AS gene_no", "id AS value"
    )

    matrix_blocks = blocks.build_matrix_blocks(cells, entries).collect()

    actual = [
        pair
        for block in matrix_blocks
        for pair in zip(block.cell_id, blocks.block_to_dense(block, 1).ravel())
    ]
    assert sorted(actual) == [(cell, cell) for cell in range(8)]


def test_reused_matrix_checkpoints_under_10_bytes_per_entry(spark, full_atlas):
    assert (
        measure_checkpoint_bytes_per_entry(
            spark, reduction.integration_genes, full_atlas
        )
        < 10
    )


def test_copy_number_checkpoints_under_10_bytes_per_entry(spark, full_atlas):
    assert (
        measure_checkpoint_bytes_per_entry(
            spark, copy_number.copy_number_by_type, full_atlas
        )
        < 10
    )


def test_gene_ranking_scans_matrix_once(spark, full_atlas):
    umi_counts, cells = (
        spark.read.parquet(f"{full_atlas}/{name}.parquet").withColumnRenamed(
            "sample_id", "scope"
        )
        for name in ("umi_counts", "cells")
    )

    ranked = reduction.rank_variable_genes(umi_counts, cells, 5)

    assert (
        ranked._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")
        == 1
    )
    assert sorted(row.gene_rank for row in ranked.collect()) == [1, 2, 3, 4, 5]


def test_ratio_output_is_smaller_than_default_parquet(spark, full_atlas, tmp_path):
    copy_number.copy_number_profile(spark, full_atlas, str(tmp_path))
    spark.read.parquet(f"{tmp_path}/ratios").write.parquet(f"{tmp_path}/plain")

    output_bytes, baseline_bytes = (
        sum(path.stat().st_size for path in (tmp_path / name).glob("*.parquet"))
        for name in ("ratios", "plain")
    )
    assert spark.read.parquet(f"{tmp_path}/ratios").count() == N_CELLS * N_GENES
    assert output_bytes < 0.9 * baseline_bytes


@pytest.mark.parametrize("scopes", [["a"], ["a", "b"]])
def test_compact_blocks_preserve_entries_in_under_half_the_storage(spark, scopes):
    cells = spark.range(N_CELLS).select(
        explode(lit(scopes)).alias("scope"), col("id").alias("cell_id")
    )
    # The first cell has no entries, and the last entries have no matching cell.
    entries = spark.range(2000, (N_CELLS + 5) * 2000).filter(F.hash("id") % 8 == 0)
    entries = entries.selectExpr(
        "id div 2000 AS cell_id",
        "int(id % 2000) AS gene_no",
        "1 + xxhash64(id) % 3 AS value",
    )
    blocks_by_mode = {}

    def measure_storage(compact: bool) -> float:
        def job(*_):
            return blocks_by_mode.setdefault(
                compact, blocks.build_matrix_blocks(cells, entries, compact)
            )

        return measure_checkpoint_bytes_per_entry(spark, job, "")

    def collect_entries(compact: bool) -> list[tuple]:
        rows = blocks.iter_rows(blocks_by_mode[compact].toArrow().to_batches())
        return sorted(
            (row.scope, len(row.cell_id), *entry)
            for row in rows
            for entry in zip(*blocks.unpack_block(row))
        )

    assert measure_storage(True) < measure_storage(False) / 2
    assert collect_entries(True) == collect_entries(False)


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_prefilter_by_cells_does_not_shuffle_entries(spark, monkeypatch, can_broadcast):
    if not can_broadcast:
        monkeypatch.setattr(counts, "broadcast_if_small", lambda df: df)
    umi_counts = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 2), (2, "a", 4)], "cell_id long, gene string, umis int"
    )
    cells = spark.createDataFrame([(1,), (3,)], "cell_id long")
    genes = spark.createDataFrame([("a",)], "gene string")

    entries = counts.prefilter_by_cells(umi_counts, cells)

    assert (
        "Exchange hashpartitioning"
        not in entries._jdf.queryExecution().executedPlan().toString()
    )
    assert counts.build_count_matrix(entries, cells, genes).collect() == [(1, "a", 3)]


def test_groups_too_large_to_broadcast_are_joined_to_counts_once(
    spark, full_atlas, monkeypatch
):
    table_names = ("umi_counts", "cells", "genes")
    umi_counts, cells, genes = (
        spark.read.parquet(f"{full_atlas}/{name}.parquet") for name in table_names
    )
    normalized = counts.normalize_counts(
        umi_counts, cells.select("cell_id"), genes, reused=True
    )
    groups = cells.filter("cell_id < 20").selectExpr("cell_id", "cell_id % 3 AS group")
    monkeypatch.setattr(
        counts, "broadcast_if_small", lambda df: df if df is groups else broadcast(df)
    )

    actual = counts.normalize_counts_with_groups(normalized, groups, genes)
    expected = normalized.join(groups, "cell_id")

    assert (
        "hashpartitioning(cell_id"
        not in actual._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(actual.select(expected.columns).collect()) == sorted(
        expected.collect()
    )
