"""Tests comparing job results with their SQL equivalents, executed in DuckDB."""

import inspect
from pathlib import Path

import duckdb
import pytest

import cellweave
from cellweave.__main__ import JOBS
from tests.brute_force import assert_rows_equal
from tests.made_up import SCHEMAS

SQL_FILES = sorted(Path(cellweave.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_sql_equivalent(spark, tables, sql_file):
    job = JOBS[sql_file.stem]
    assert Path(inspect.getfile(job)).parent == sql_file.parent
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{tables.folder}/{table_name}.parquet'"
        )
    expected = connection.sql(sql_file.read_text(encoding="utf-8"))

    result = job(spark, tables.folder)

    assert result.columns == list(expected.columns)
    assert_rows_equal(
        result,
        expected.fetchall(),
        [name for name, dtype in result.dtypes if dtype != "double"],
    )
