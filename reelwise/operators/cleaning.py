"""Validate raw ratings and deduplicate them to one rating per user and movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from reelwise.functions import validity
from reelwise.functions.validity import LABELS, RATING_COLUMNS
from reelwise.sources.folders import materialize, release

RATING_KEY_COLUMNS = ["user_id", "movie_id"]


class CorruptRatingsError(ValueError):
    """Raised when the input fails the integrity check in strict mode."""


def _latest_rating_agg() -> Column:
    """Build an aggregate returning a struct of the latest ``rated_at`` and the highest ``label`` at that time.

    Taking one max per label keeps this a hash aggregation; a max over a struct would require a sort.
    """

    def latest_for_label(label: int) -> Column:
        max_rated_at = F.max(when(col("label") == label, col("rated_at")))
        return struct(max_rated_at.alias("rated_at"), lit(label).alias("label"))

    return greatest(*map(latest_for_label, LABELS)).alias("winner")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by highest label."""
    latest = (
        ratings.where(validity.is_valid())
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(_latest_rating_agg())
    )
    return latest.select(*RATING_KEY_COLUMNS, "winner.label", "winner.rated_at")


def get_latest_ratings_with_counts(ratings: DataFrame) -> DataFrame:
    """Like `get_latest_ratings`, but also count the total and distinct valid rows per user and movie."""
    versions = ratings.where(validity.is_valid()).groupBy(*RATING_COLUMNS).count()
    latest = versions.groupBy(*RATING_KEY_COLUMNS).agg(
        _latest_rating_agg(),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    return latest.select(
        *RATING_KEY_COLUMNS, "winner.label", "winner.rated_at", "n_rows", "n_versions"
    )


def dense_core(ratings: DataFrame, min_per_user: int, min_per_movie: int) -> DataFrame:
    """Return the k-core of deduplicated ratings: the largest subset where every user and movie meets its minimum.

    Dropping a user can push a movie below its minimum rating count, and vice versa, so this iterates to convergence.
    """
    core = materialize(ratings)
    while True:
        previous_count = core.count()
        intermediates = [core]
        for key, min_ratings in (
            ("user_id", min_per_user),
            ("movie_id", min_per_movie),
        ):
            intermediates.append(
                materialize(
                    core.groupBy(key)
                    .count()
                    .where(col("count") >= min_ratings)
                    .select(key)
                )
            )
            core = core.join(intermediates[-1], key, "left_semi")
        core = materialize(core.select(*ratings.columns))
        release(*intermediates)
        if core.count() == previous_count:
            return core


def get_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that `get_latest_ratings` drops as invalid, with the reason in ``fault``."""
    return ratings.withColumn("fault", validity.fault()).where(col("fault").isNotNull())


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are neither valid nor blank, in their raw form."""
    return parsed.where(~col("status").isin("ok", "blank")).drop(*RATING_COLUMNS)


def summarize_integrity(ratings: DataFrame) -> DataFrame:
    """Return one row with the violation count for each integrity rule and an overall ``passed`` flag."""
    rules = {
        "n_rows": lit(True),
        "n_null": validity.has_null(),
        "n_bad_label": validity.bad_label(),
        "n_bad_time": validity.bad_time(),
        "n_corrupt": validity.is_corrupt(),
        "n_bad_id": validity.bad_id(),
    }
    has_key = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return (
        ratings.groupBy(*RATING_KEY_COLUMNS)
        .agg(*[count_if(condition).alias(name) for name, condition in rules.items()])
        .withColumn("n_surplus", when(has_key, col("n_rows") - 1))
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in [*rules, "n_surplus"]
            ]
        )
        .withColumn("passed", col("n_corrupt") == 0)
    )


def summarize_file_integrity(parsed: DataFrame) -> DataFrame:
    """Return one row per source file with the violation count for each rule and an ``accepted`` flag."""
    non_blank = col("status") != "blank"
    well_formed = ~validity.has_null()
    return (
        parsed.groupBy("file_name")
        .agg(
            count_if(non_blank).alias("n_lines"),
            count_if(non_blank & ~well_formed).alias("n_malformed"),
            count_if(well_formed & validity.bad_label()).alias("n_bad_label"),
            count_if(well_formed & validity.bad_time()).alias("n_bad_time"),
            count_if(well_formed & validity.bad_id()).alias("n_bad_id"),
        )
        .withColumn(
            "accepted", col("n_malformed") + col("n_bad_label") + col("n_bad_time") == 0
        )
    )


def require_integrity(parsed: DataFrame) -> None:
    """Raise `CorruptRatingsError` if any source file fails the integrity check."""
    n_rejected, example_file = (
        summarize_file_integrity(parsed)
        .where(~col("accepted"))
        .agg(count("*"), F.min("file_name"))
        .first()
    )
    if n_rejected:
        raise CorruptRatingsError(
            f"{n_rejected} rating file(s) failed the integrity check, such as {example_file}"
        )
