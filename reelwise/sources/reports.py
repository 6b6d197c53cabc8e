"""Utilities for small report tables with one row per setting, split or approach."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_with_key(key: str, dfs_by_name: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``key`` column that holds each input's name."""
    tagged_dfs = [
        df.select(lit(name).alias(key), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def fill_missing_keys(
    report: DataFrame, key: str, values: Iterable, count_columns: list[str]
) -> DataFrame:
    """Return a report row for each key in ``values``. Missing keys get 0 in ``count_columns`` and null elsewhere."""
    keys = create_literal_table(
        report.sparkSession,
        [(value,) for value in values],
        StructType([report.schema[key]]),
    )
    return keys.join(report, key, "left").fillna(0, count_columns)


def write_csv(
    report: DataFrame, path: str, header: dict[str, str] | None = None
) -> None:
    """Write a report as a single CSV file in a new folder; ``header`` selects and renames columns."""
    if header:
        report = report.select(
            *[col(name).alias(alias) for name, alias in header.items()]
        )
    report.repartition(1).write.mode("errorifexists").csv(path, header=True)


def read_csv(
    spark: SparkSession, paths: list[str], schema: str | StructType
) -> DataFrame:
    """Read CSV reports into one DataFrame, validating their headers against the schema."""
    return spark.read.csv(
        paths, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
