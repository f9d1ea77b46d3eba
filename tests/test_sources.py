"""Tests for sample folder ingestion, dense CSV files and atlas storage."""

import csv
import gzip
import re
from collections import Counter, defaultdict
from itertools import count

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from cellweave.functions.storage import write_status
from cellweave.sources import sample_folders, text_files
from tests import brute_force as brute
from tests.brute_force import assert_rows_equal, to_long_format
from tests.made_up import make_file_rows, make_sample_rows, write_tables

ENTRY_KEY = ["sample_id", "barcode", "gene"]


def expected_deliveries(tables):
    """Yield (key, audit, genes, barcodes, counts) for each delivery, ordered by its (sample, time) key.

    Genes and counts are empty for invalid deliveries.
    """
    files_by_delivery = defaultdict(lambda: defaultdict(list))
    for (path, delivered_at), lines in brute.get_delivered_files(tables).items():
        if match := re.fullmatch("data/([^/]+)/([^/]+)", path):
            files_by_delivery[match[1], delivered_at][match[2]] = lines

    for delivery, files in sorted(files_by_delivery.items()):
        gene_lines = files["features.tsv"] or files["genes.tsv"]
        barcodes = files["barcodes.tsv"]
        matrix = [
            line.split() for line in files["matrix.mtx"] if not line.startswith("%")
        ]
        numeric_rows = [
            list(map(int, fields))
            for fields in matrix[1:]
            if re.fullmatch("([0-9]{1,9} ){3}", " ".join(fields) + " ")
        ]
        entries = [
            (g, b, umis)
            for g, b, umis in numeric_rows
            if 1 <= g <= len(gene_lines) and 1 <= b <= len(barcodes)
        ]
        sizes = len(gene_lines), len(barcodes), len(matrix[1:])
        failures = {
            "missing_file": not (gene_lines and barcodes and matrix),
            "size_mismatch": matrix[:1] != [list(map(str, sizes))],
            "bad_line": len(entries) < sizes[2]
            or any("\t" not in line for line in gene_lines),
        }
        status = next((name for name, failed in failures.items() if failed), "ok")
        genes, counts = [], Counter()
        if status == "ok":
            symbols = [line.split("\t")[1] for line in gene_lines]
            for symbol in symbols:
                unused_names = (
                    f"{symbol}.{suffix}"
                    for suffix in count(1)
                    if f"{symbol}.{suffix}" not in symbols + genes
                )
                genes.append(next(unused_names) if symbol in genes else symbol)
            for g, b, umis in entries:
                counts[barcodes[b - 1], genes[g - 1]] += umis
        yield delivery, (*sizes, sizes[2] - len(entries), status), genes, set(
            barcodes
        ), +counts


def expected_latest_samples(tables):
    return {
        sample: (delivered_at, *content)
        for (sample, delivered_at), audit, *content in expected_deliveries(tables)
        if audit[-1] == "ok"
    }


def expected_dense_matrices(tables):
    """Yield the subset name and cells-by-genes DataFrame for each subset file."""

    def parse_count(text):
        value = (
            pd.to_numeric(text, errors="coerce") if not text.isdigit() else int(text)
        )
        return int(value) if 0 <= value <= 1e9 and value % 1 == 0 else 0

    for path, lines in brute.get_latest_files(tables).items():
        if match := re.fullmatch(
            r"filtered_counts/downsampled_atlas_(.+)_filtered_counts\.csv", path
        ):
            header, *rows = csv.reader(lines)
            rows = [row for row in rows if len(row) == len(header)]
            matrix = pd.DataFrame(
                [map(parse_count, row[1:]) for row in rows],
                [row[0] for row in rows],
                header[1:],
            )
            yield (
                match[1],
                matrix.groupby(level=0)
                .sum()
                .T.groupby(level=0)
                .sum()
                .rename_axis(index="cell_name", columns="gene"),
            )


def write_files(base_dir, rows):
    for path, _, _, text in rows:
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        with (gzip.open if path.endswith(".gz") else open)(
            base_dir / path, "at"
        ) as file:
            file.write(text + "\n")


def test_sample_folder_audit(spark, tables, tmp_path):
    expected = [
        (*delivery, *audit) for delivery, audit, *_ in expected_deliveries(tables)
    ]

    assert_rows_equal(
        sample_folders.sample_folder_audit(spark, tables.folder, str(tmp_path)),
        expected,
        ["sample_id", "delivered_at"],
    )
    bad_lines = pd.read_parquet(tmp_path / "bad_lines")
    assert bad_lines["file_path"].str.endswith("matrix.mtx").sum() == sum(
        row[5] for row in expected
    )


def test_ingest_discovers_folders_and_rerun_overwrites_only_its_samples(
    spark, tmp_path
):
    gzip_rows = [
        (f"{path}.gz", *rest)
        for path, *rest in make_sample_rows("a+b c", 1, ["X", "Y"], ["B1"], ["2 1 4"])
    ]
    write_files(
        tmp_path / "first",
        [
            *gzip_rows,
            *make_sample_rows("S2", 1, ["X"], ["B1"], ["1 1 9"]),
            *make_sample_rows("S3", 1, ["X"], ["B1"], ["1 1 1"]),
        ],
    )
    write_files(
        tmp_path / "second",
        [
            *make_sample_rows("S2", 1, ["Z"], ["B1", "B2"], ["1 2 5"]),
            *make_sample_rows("S3", 1, ["X"], ["B1"], []),
        ],
    )

    sample_folders.ingest_sample_folders(
        spark, f"{tmp_path}/first/data", f"{tmp_path}/out"
    )
    stored_counts = sample_folders.ingest_sample_folders(
        spark, f"{tmp_path}/second/data", f"{tmp_path}/out"
    )

    assert sorted(stored_counts.collect()) == [
        ("S2", "B2", "Z", 5, 5, 1),
        ("a+b c", "B1", "Y", 4, 4, 1),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("one", "two"):
        (tmp_path / f"{name}.txt").write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3001))
        )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 2048)

    lines = text_files.read_text_lines(
        small_partition_session, f"{tmp_path}/*.txt"
    ).collect()

    assert len(lines) == 6000
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_upsert_logs_changes_per_delivery(spark, tables):
    counts_by_sample, expected = defaultdict(dict), []
    for (sample, delivered_at), audit, _, _, new in expected_deliveries(tables):
        if audit[-1] == "ok":
            old, counts_by_sample[sample] = counts_by_sample[sample], new
            n_matched = len(old.keys() & new.keys())
            n_unchanged = len(old.items() & new.items())
            expected.append(
                (
                    sample,
                    delivered_at,
                    len(new) - n_matched,
                    n_matched - n_unchanged,
                    n_unchanged,
                    len(old) - n_matched,
                    new.total(),
                )
            )

    assert_rows_equal(
        sample_folders.upsert_sample_deliveries(spark, tables.folder),
        expected,
        ["sample_id", "delivered_at"],
    )


def test_upsert_recovers_from_crash_and_ignores_stale_deliveries(
    spark, tmp_path, monkeypatch
):
    initial_rows = make_sample_rows(
        "S1", 5, ["X", "Y"], ["B"], ["1 1 1", "2 1 2"]
    ) + make_sample_rows("S2", 5, ["X"], ["B"], ["1 1 7"])
    incoming_rows = make_sample_rows(
        "S1", 8, ["Y", "Z"], ["B"], ["1 1 3", "2 1 4"]
    ) + make_sample_rows("S2", 2, ["X"], ["B"], ["1 1 1"])
    store_dir = f"{tmp_path}/store"
    combined_dir = write_tables(
        tmp_path / "both", sample_files=initial_rows + incoming_rows
    )

    def read_stored_counts():
        return {
            (row.sample_id, row.gene): row.umis
            for row in sample_folders.read_current_counts(spark, store_dir).collect()
        }

    def crash_before_log_write(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        if path.endswith("change_log"):
            raise InterruptedError
        original_write(writer, path, **options)

    sample_folders.upsert_sample_deliveries(
        spark, write_tables(tmp_path / "first", sample_files=initial_rows), store_dir
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", crash_before_log_write)
        sample_folders.upsert_sample_deliveries(spark, combined_dir, store_dir)
    assert read_stored_counts() == {("S1", "X"): 1, ("S1", "Y"): 2, ("S2", "X"): 7}

    change_log = sample_folders.upsert_sample_deliveries(spark, combined_dir, store_dir)
    assert read_stored_counts() == {("S1", "Y"): 3, ("S1", "Z"): 4, ("S2", "X"): 7}
    assert [row[2:] for row in sorted(change_log.collect())] == [
        (2, 0, 0, 0, 3),
        (1, 1, 0, 1, 7),
        (1, 0, 0, 0, 7),
    ]


def test_dense_csv_to_sparse(spark, tables):
    expected = pd.concat(
        [
            to_long_format(umis=matrix).assign(subset=subset)
            for subset, matrix in expected_dense_matrices(tables)
        ]
    )

    assert_rows_equal(
        text_files.dense_csv_to_sparse(spark, tables.folder),
        expected.query("umis > 0"),
        ["subset", "cell_name", "gene"],
    )


def test_reads_dense_csv_from_disk_with_cells_in_rows(spark, tmp_path):
    write_files(
        tmp_path,
        make_file_rows(
            "downsampled_atlas_T_filtered_counts.csv", 1, [",X,Y", "c1,2,NA", "c2,1"]
        ),
    )

    counts = text_files.dense_csv_to_sparse(
        spark, str(tmp_path), f"{tmp_path}/out", genes_in_rows=False
    )

    assert counts.collect() == [("T", "c1", "X", 2)]
    reject_reasons = pd.read_parquet(tmp_path / "out/quarantine").set_index("line_no")[
        "reason"
    ]
    assert reject_reasons.to_dict() == {2: "unreadable_value", 3: "wrong_length"}


def test_exported_subsets_round_trip_sampled_counts(spark, odd, tmp_path):
    eligible = odd.cells[odd.counts.any(axis=1)].dropna(subset="cell_type")
    text_files.export_regulon_subsets(
        spark, odd.folder, str(tmp_path), subset_column="sample_id"
    )

    sampled = text_files.export_regulon_subsets(
        spark, odd.folder, str(tmp_path), cells_per_group=5
    ).toPandas()

    group_sizes = eligible.groupby(["dataset", "cell_type"]).size()
    assert (
        sampled.groupby(["subset", "cell_type"]).size().to_dict()
        == group_sizes.clip(upper=5).to_dict()
    )
    expected_cells, expected_counts = [], []
    for subset, subset_cells in eligible.loc[sorted(sampled["cell_id"])].groupby(
        "dataset"
    ):
        counts = odd.counts.loc[subset_cells.index].loc[
            :, lambda matrix: (matrix > 0).sum() >= 10
        ]
        expected_counts += [
            (subset, str(cell), gene, umis)
            for (cell, gene), umis in counts.stack().items()
            if umis
        ]
        for (cell, cell_type), position in zip(
            subset_cells["cell_type"].items(),
            subset_cells.groupby("cell_type").cumcount(),
        ):
            row = (
                subset,
                cell_type,
                position + 1,
                cell,
                group_sizes[subset, cell_type],
                counts.shape[1],
                counts.loc[cell].sum(),
            )
            expected_cells.append(row)
    assert_rows_equal(sampled, expected_cells, ["cell_id"])
    reloaded_counts = text_files.dense_csv_to_sparse(
        spark, f"{tmp_path}/filtered_counts"
    )
    assert_rows_equal(reloaded_counts, expected_counts, ["subset", "cell_name", "gene"])
