"""The user-by-movie utility matrix of labels, with 0 for unrated entries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from reelwise.limits import Limits
from reelwise.sources.folders import materialize

# Number of users per block of a movie vector.
VECTOR_BLOCK = 65_536


class RatingMatrix:
    """The utility matrix in long format, with lazily computed statistics.

    ``ratings`` holds at most one row per user and movie, with an integer label from 0 to 5. It is
    scanned several times, so it should be a materialised table or a filter of one.
    """

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        self.ratings = ratings.select("user_id", "movie_id", "label")

    @property
    def movies(self) -> DataFrame:
        """Aggregates for each rated movie: ``(movie_id, n_ratings, label_sum, squared_norm)``."""
        return self.ratings.groupBy("movie_id").agg(
            count("*").alias("n_ratings"),
            F.sum("label").alias("label_sum"),
            F.sum(col("label") * col("label")).alias("squared_norm"),
        )

    @property
    def users(self) -> DataFrame:
        """Aggregates for each user with a rating: ``(user_id, n_ratings, label_sum)``."""
        return self.ratings.groupBy("user_id").agg(
            count("*").alias("n_ratings"), F.sum("label").alias("label_sum")
        )

    @cached_property
    def _totals(self) -> Row:
        sums = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_ratings", "label_sum", "squared_norm")
        ]
        return self.movies.agg(count("*").alias("n_movies"), *sums).first()

    @cached_property
    def _user_totals(self) -> Row:
        return self.users.agg(
            count("*").alias("n_users"), F.sum(F.pow("n_ratings", 2)).alias("n_pairs")
        ).first()

    @property
    def n_users(self) -> int:
        """Number of users with at least one rating."""
        return self._user_totals.n_users

    @property
    def n_history_pairs(self) -> int:
        """Number of ordered pairs of ratings by the same user; an upper bound on the co-rated movie pairs."""
        return int(self._user_totals.n_pairs or 0)

    @cached_property
    def oversized_users(self) -> DataFrame:
        """``(user_id, n_ratings)`` for users whose rating count exceeds ``Limits.ratings_per_user``."""
        limit = Limits.of(self.spark).ratings_per_user
        return materialize(
            self.users.where(col("n_ratings") > limit).select("user_id", "n_ratings")
        )

    @cached_property
    def n_oversized_users(self) -> int:
        """Number of `oversized_users`. Skips the count if there are too few movies for anyone to exceed the limit."""
        return (
            self.oversized_users.count()
            if self.n_movies > Limits.of(self.spark).ratings_per_user
            else 0
        )

    @property
    def n_movies(self) -> int:
        """Number of movies with at least one rating."""
        return self._totals.n_movies

    @property
    def n_ratings(self) -> int:
        """Number of ratings, including those with label 0."""
        return self._totals.n_ratings

    @property
    def squared_norm(self) -> int:
        """Sum of all squared labels."""
        return self._totals.squared_norm

    @property
    def mean_label(self) -> float | None:
        """Mean label over the observed ratings, or None for an empty matrix."""
        return self._totals.label_sum / self.n_ratings if self.n_ratings else None


def _build_sparse_vectors(
    ratings: DataFrame, group_keys: list[Column | str], along: str
) -> DataFrame:
    entry = struct(
        (col(along) - 1).alias("index"), col("label").cast("double").alias("label")
    )
    dimension = ratings.agg(F.max(along)).first()[0]
    return (
        ratings.groupBy(*group_keys)
        .agg(
            lit(dimension).cast("bigint").alias("dimension"),
            sort_array(collect_list(entry)).alias("entries"),
        )
        .withColumns({"indices": col("entries.index"), "labels": col("entries.label")})
        .drop("entries")
    )


def by_user(ratings: DataFrame) -> DataFrame:
    """Build one sparse vector per user, indexed by ``movie_id - 1``, with at most one entry per movie."""
    return _build_sparse_vectors(ratings, ["user_id"], along="movie_id")


def by_movie(ratings: DataFrame, block_size: int = VECTOR_BLOCK) -> DataFrame:
    """Build one sparse vector per movie, indexed by ``user_id - 1`` and split into blocks of users.

    To limit skew, a movie rated by every user is spread over as many rows and tasks as it has blocks.
    """
    block = expr(f"(user_id - 1) div {int(block_size)}").alias("block")
    return _build_sparse_vectors(ratings, ["movie_id", block], along="user_id")


def collect_user_histories(ratings: DataFrame, prefix: str) -> DataFrame:
    """Collect each user's ratings into aligned ``<prefix>_movies`` and ``<prefix>_labels``, sorted by movie id."""
    entries = sort_array(collect_list(struct("movie_id", "label"))).alias("entries")
    return (
        ratings.groupBy("user_id")
        .agg(entries)
        .selectExpr(
            "user_id",
            f"entries.movie_id AS {prefix}_movies",
            f"entries.label AS {prefix}_labels",
        )
    )
