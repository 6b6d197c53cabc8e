"""Shared input loading and preparation steps for jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelwise.functions import splits
from reelwise.functions.splits import SPLITS, TEST, TRAIN
from reelwise.operators import cleaning
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.partitioning import repartition_small_scan
from reelwise.sources import delimited
from reelwise.sources.folders import materialize, release, write_table
from reelwise.sources.reports import create_literal_table, write_csv
from reelwise.sources.tables import read_table

log = logging.getLogger(__name__)


def read_current(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest rating per user and movie from ``ratings``, for jobs that scan the result once."""
    return cleaning.get_latest_ratings(
        repartition_small_scan(
            read_table(spark, source, "ratings"), *RATING_KEY_COLUMNS
        )
    )


def materialize_matrix(latest_ratings: DataFrame) -> RatingMatrix:
    """Materialize the latest ratings as a utility matrix, for jobs that scan them multiple times."""
    return RatingMatrix(
        materialize(latest_ratings.select(*RATING_KEY_COLUMNS, "label"))
    )


def read_matrix(spark: SparkSession, source: str) -> RatingMatrix:
    """Build the utility matrix from the ``ratings`` table."""
    return materialize_matrix(read_current(spark, source))


def read_merged(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest rating per user and movie from the union of ``ratings`` and ``rating_feed``."""
    ratings = read_table(spark, source, "ratings")
    feed = read_table(spark, source, "rating_feed").select(*ratings.columns)
    return cleaning.get_latest_ratings(
        repartition_small_scan(ratings.unionByName(feed), *RATING_KEY_COLUMNS)
    )


def read_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read scoring requests as ``(request_id, user_id, movie_id)``, deduplicating retries."""
    return (
        read_table(spark, source, "score_requests")
        .select("request_id", *RATING_KEY_COLUMNS)
        .distinct()
    )


def split_train_test(
    matrix: RatingMatrix, split_seed: int | None = None
) -> tuple[RatingMatrix, DataFrame]:
    """Split a matrix's ratings 80/20 into train and test sets."""
    train, test = (
        matrix.ratings.where(splits.assign_train_test_split(split_seed) == name)
        for name in (TRAIN, TEST)
    )
    return RatingMatrix(train), test


def split_train_validation_test(
    matrix: RatingMatrix,
) -> tuple[RatingMatrix, DataFrame, DataFrame]:
    """Split a matrix's ratings 64/16/20 into train, validation and test sets."""
    train, validation, test = (
        matrix.ratings.where(splits.assign_rating_split() == name) for name in SPLITS
    )
    return RatingMatrix(train), validation, test


def read_parsed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read rating files and parse each line into field values and a validation status."""
    return delimited.parse_lines(
        repartition_small_scan(delimited.read_lines(spark, source))
    )


def materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines to avoid reparsing. ``raw_line`` is set to null for valid lines."""
    return materialize(
        parsed.withColumn("raw_line", when(col("status") != "ok", col("raw_line")))
    )


def ingest_rating_files(
    spark: SparkSession, source: str, folder: str, strict: bool
) -> RatingMatrix:
    """Validate rating files and return their utility matrix.

    Rejected lines are written to ``<folder>/quarantine``. With ``strict``, a file that fails the integrity
    check raises `cleaning.CorruptRatingsError` instead, before anything is written.
    """
    parsed = materialize_parsed_lines(read_parsed_lines(spark, source))
    if strict:
        cleaning.require_integrity(parsed)
    if n_rejected := write_table(
        cleaning.get_rejected_lines(parsed), f"{folder}/quarantine"
    ).count():
        log.warning("%d bad line(s) set aside in %s/quarantine", n_rejected, folder)
    matrix = materialize_matrix(
        cleaning.get_latest_ratings(
            parsed.where(col("status") == "ok").select(*delimited.typed_columns())
        )
    )
    release(parsed)
    return matrix


def report_split_sizes(
    df: DataFrame, folder: str, unit: str, split_names: Sequence[str] = SPLITS
) -> None:
    """Log how many rows each ``split`` has, and their total, and write it to ``<folder>/split_sizes``."""
    counts = dict(df.groupBy("split").count().collect())
    sizes = {name: counts.get(name, 0) for name in split_names} | {
        "total": sum(counts.values())
    }
    log.info("%s per split: %s", unit, sizes)
    write_csv(
        create_literal_table(
            df.sparkSession, sizes.items(), f"split string, n_{unit} bigint"
        ),
        f"{folder}/split_sizes",
    )
