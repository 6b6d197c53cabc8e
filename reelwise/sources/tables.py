"""Schemas and readers for input tables, each a Parquet file or folder at ``<source>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id bigint, movie_id bigint, label int, rated_at bigint"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "rating_feed": f"event_id bigint, arrived_at timestamp_ntz, {RATING_SCHEMA}",
    "score_requests": "request_id bigint, requested_at timestamp_ntz, user_id bigint, movie_id bigint",
    "user_profiles": "user_id bigint, age_band string, area_code string",
    "movies": "movie_id bigint, title string, release_year int, genres array<string>",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(source: str, name: str) -> str:
    """Return the path of a table in the source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def stream_table(
    spark: SparkSession, source: str, name: str, options: dict[str, str]
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    glob_pattern = table_path(source, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob_pattern)
    )
