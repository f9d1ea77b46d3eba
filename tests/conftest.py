"""Shared fixtures: a local Spark session and the input tables for the tests."""

import os

import pytest
from pyspark.sql import SparkSession

from cellweave.functions import search
from tests import made_up
from tests.brute_force import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare on this sub-folder of TEST_DATA_DIR instead of the made-up atlas",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> InputTables:
    """Return the synthetic atlas, including its edge-case rows."""
    return InputTables(
        made_up.write_tables(
            tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
        )
    )


@pytest.fixture(scope="session")
def tables(request, odd) -> InputTables:
    """Return the input tables for comparisons that should pass on any dataset."""
    dataset_name = request.config.getoption("--tables")
    return (
        InputTables(f"{os.environ['TEST_DATA_DIR']}/{dataset_name}")
        if dataset_name
        else odd
    )


@pytest.fixture(scope="session")
def thousand_cells() -> InputTables:
    """Return an atlas large enough to measure statistical quality."""
    return InputTables(f"{os.environ['TEST_DATA_DIR']}/sf0.01")
