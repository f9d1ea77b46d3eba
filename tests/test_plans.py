"""Tests for end-to-end jobs, restart handling and the CLI."""

import os

import numpy as np
import pandas as pd
import pytest

from cellweave.__main__ import main
from cellweave.functions import storage
from tests.brute_force import assert_rows_equal
from tests.test_sources import expected_latest_samples


def stop(*args, **kwargs):
    raise InterruptedError


def get_delivered_counts(tables):
    """Return ingested counts indexed by sample and barcode, with NaN for genes a sample does not list."""
    rows = {
        (sample, barcode): {gene: counts[barcode, gene] for gene in genes}
        for sample, (_, genes, barcodes, counts) in expected_latest_samples(
            tables
        ).items()
        for barcode in barcodes
    }
    return pd.DataFrame(rows).T.sort_index()


def test_result_is_stale_after_input_changes(spark, tmp_path):
    nested_file = tmp_path / "input/sample/file.txt"
    nested_file.parent.mkdir(parents=True)
    nested_file.write_text("first")
    result_path = f"{tmp_path}/result"
    input_paths = [f"{tmp_path}/input"]

    assert not storage.is_up_to_date(spark, result_path, input_paths)
    storage.write_status(spark, result_path, storage.FINISHED)
    assert storage.is_up_to_date(spark, result_path, input_paths)
    assert not storage.is_up_to_date(spark, result_path, input_paths, "other settings")
    os.utime(nested_file, (0, nested_file.stat().st_mtime + 60))
    assert not storage.is_up_to_date(spark, result_path, input_paths)


def test_cli_passes_options_to_job(spark, odd, tmp_path):
    main(
        [
            "qc_filter_funnel",
            odd.folder,
            "--excluded-datasets",
            "DS01",
            "--min-features",
            "0",
            "--result",
            f"{tmp_path}/funnel",
        ]
    )

    funnel = pd.read_parquet(tmp_path / "funnel").set_index("dataset")
    assert (
        funnel.at["DS01", "after_datasets"] == 0 < funnel.at["DS05", "after_datasets"]
    )
