"""Test helpers for running reference SQL queries and comparing results."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.made_up import COLUMNS


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in the source directory."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(source) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(sql))


def read_parquet(path: str) -> pd.DataFrame:
    """Read a Parquet file or directory without Spark, preserving the precision of IDs in columns with nulls."""
    return pq.read_table(path).to_pandas(integer_object_nulls=True)


def read_report(folder: str) -> list[list[str]]:
    """Return the rows of the single CSV file in a directory, including the header."""
    (path,) = Path(folder).glob("*.csv")
    return list(csv.reader(path.read_text().splitlines()))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_ranked(
    df: pd.DataFrame,
    group_col: str,
    item_col: str,
    score_col: str,
    descending: bool = True,
) -> None:
    """Assert that each group has consecutive ranks from 1, ordered by score, with no duplicate items."""
    df = df.sort_values([group_col, "place"])
    assert (df["place"] == df.groupby(group_col).cumcount() + 1).all()
    assert not df.duplicated([group_col, item_col]).any()
    score_diffs = df.groupby(group_col)[score_col].diff().dropna()
    assert (score_diffs <= 0).all() if descending else (score_diffs >= 0).all()
