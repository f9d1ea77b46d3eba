"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from cellweave.operators import quality, velocity
from cellweave.streaming import arrivals
from tests import made_up
from tests.brute_force import assert_rows_equal
from tests.test_sources import expected_latest_samples


def run_batches_with_crash(
    spark, job, table_name, last_output_name, tmp_path, monkeypatch
):
    """Stream a table as three files, crashing between the second batch's write and its commit, then restarting."""
    monkeypatch.setattr(arrivals, "BATCHES_PER_SNAPSHOT", 2)
    rows = made_up.generate_edge_case_tables()
    data_dir = made_up.write_tables(
        tmp_path / "in", cells=rows["cells"], genes=rows["genes"]
    )

    def crash_after_writing(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        original_write(writer, path, **options)
        if path.endswith(f"{last_output_name}/batch=1"):
            raise InterruptedError

    for file_no in (0, 1):
        made_up.write_rows(
            tmp_path / f"in/{table_name}.parquet/{file_no}.parquet",
            table_name,
            rows[table_name][file_no::3],
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", crash_after_writing)
        job(spark, data_dir, f"{tmp_path}/out", files_per_batch=1)
    made_up.write_rows(
        tmp_path / f"in/{table_name}.parquet/2.parquet",
        table_name,
        rows[table_name][2::3],
    )
    return job(spark, data_dir, f"{tmp_path}/out", files_per_batch=1)


def test_cell_qc_counts_each_row_exactly_once(spark, odd, tmp_path, monkeypatch):
    result = run_batches_with_crash(
        spark,
        arrivals.stream_cell_qc,
        "umi_counts",
        "cell_quality",
        tmp_path,
        monkeypatch,
    )

    assert_rows_equal(
        result,
        quality.cell_qc_metrics(spark, odd.folder).where(col("n_count") > 0).toPandas(),
        ["cell_id"],
    )


def test_molecules_are_counted_once_by_final_splice_status(
    spark, odd, tmp_path, monkeypatch
):
    result = run_batches_with_crash(
        spark,
        arrivals.stream_splice_counts,
        "aligned_reads",
        "totals",
        tmp_path,
        monkeypatch,
    )

    by_gene = (
        velocity.splice_counts(spark, odd.folder)
        .toPandas()
        .groupby(["sample_id", "gene"])
    )
    expected = (
        by_gene[list(velocity.MOLECULE_KINDS)]
        .sum()
        .assign(n_barcodes=by_gene.size())
        .reset_index()
    )
    assert_rows_equal(result, expected, ["sample_id", "gene"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/totals/batch=2"),
        expected,
        ["sample_id", "gene"],
    )


def test_arrivals_publish_latest_valid_delivery_per_sample(spark, tables):
    expected = [
        (sample, delivered_at, len(barcodes), len(counts), counts.total())
        for sample, (delivered_at, _, barcodes, counts) in expected_latest_samples(
            tables
        ).items()
    ]

    assert_rows_equal(
        arrivals.stream_sample_arrivals(spark, tables.folder), expected, ["sample_id"]
    )


def test_sample_is_published_only_while_a_delivery_is_complete_and_valid(
    spark, tmp_path
):
    old_rows, new_rows = (
        made_up.make_sample_rows("S1", day, ["X"], ["B"], [f"1 1 {day}"])
        for day in (2, 7)
    )
    other_sample_rows = made_up.make_sample_rows("S2", 2, ["X"], ["B"], ["1 1 5"])
    extra_rows = [
        (*delivery[-1][:2], 99, "1 1 1") for delivery in (new_rows, other_sample_rows)
    ]
    steps = [
        (old_rows + new_rows[:-1] + other_sample_rows[:-1], {"S1": 2}),
        (new_rows[-2:] + other_sample_rows[-1:], {"S1": 7, "S2": 5}),
        (extra_rows, {"S1": 2}),
    ]

    for file_no, (lines, expected) in enumerate(steps):
        made_up.write_rows(
            tmp_path / f"sample_files.parquet/{file_no}.parquet", "sample_files", lines
        )
        samples = arrivals.stream_sample_arrivals(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        for df in (samples, arrivals.read_published_counts(spark, f"{tmp_path}/out")):
            assert sorted(df.select("sample_id", "umis").collect()) == list(
                expected.items()
            )
