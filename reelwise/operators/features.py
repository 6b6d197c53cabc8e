"""Regression features for a rating, built from the same user's labels on related movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, size, when

from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import ProximityMetric, MovieSpace, pearson_metric
from reelwise.operators.neighbours import find_nearest_rated_movies
from reelwise.operators.partitioning import join_lookup
from reelwise.sources.reports import fill_missing_keys

# Default number of neighbours for each feature set.
CORRELATED_NEIGHBOURS = 150
NEAREST_NEIGHBOURS = 2

TOO_FEW_MOVIES, UNDEFINED_CORRELATION, KEPT = OUTCOMES = (
    "too_few_movies",
    "undefined_correlation",
    "kept",
)


def _filter_active_users(
    targets: DataFrame, matrix: RatingMatrix, min_ratings: int
) -> DataFrame:
    active_users = matrix.users.where(col("n_ratings") >= min_ratings).select("user_id")
    return join_lookup(targets, active_users, "user_id", "left_semi")


def _example_columns() -> list[Column | str]:
    return ["user_id", "movie_id", col("label").cast("double")]


def _features_column() -> Column:
    return col("labels").cast("array<double>").alias("features")


def build_correlation_features(
    matrix: RatingMatrix, targets: DataFrame, k: int = CORRELATED_NEIGHBOURS
) -> DataFrame:
    """Build features for each target from the user's labels on the ``k`` most correlated other movies.

    Targets with fewer than ``k`` defined correlations are skipped; `count_correlation_outcomes` reports why.
    """
    targets = _filter_active_users(targets, matrix, k)
    neighbours = find_nearest_rated_movies(
        MovieSpace.of(matrix), targets, pearson_metric(matrix.n_users), k, ["labels"]
    )
    return neighbours.where(size("labels") == k).select(
        *_example_columns(), _features_column()
    )


def build_distance_features(
    space: MovieSpace, metric: ProximityMetric, k: int = NEAREST_NEIGHBOURS
) -> DataFrame:
    """Build features for each rating from the user's labels on up to ``k`` nearest other movies.

    Users with only one rating are skipped.
    """
    targets = _filter_active_users(space.matrix.ratings, space.matrix, 2)
    neighbours = find_nearest_rated_movies(
        space, targets, metric, k, ["neighbour_ids", "labels", "scores"]
    )
    squared_distances = col("scores").cast("array<bigint>").alias("squared_distances")
    return neighbours.select(
        *_example_columns(), "neighbour_ids", _features_column(), squared_distances
    )


def count_correlation_outcomes(
    matrix: RatingMatrix, k: int = CORRELATED_NEIGHBOURS
) -> DataFrame:
    """Count ratings, users and movies by their `build_correlation_features` ``outcome``: kept, or the skip reason.

    A correlation is undefined exactly when either movie has zero variance across all users, so
    counting each user's non-constant movies is enough and avoids any pairwise computation.
    """
    label_sum, squared_norm = (
        col(name).cast("decimal(18,0)") for name in ("label_sum", "squared_norm")
    )
    constant_movies = matrix.movies.where(
        squared_norm * matrix.n_users == label_sum * label_sum
    )
    ratings = join_lookup(
        matrix.ratings,
        constant_movies.select("movie_id", lit(True).alias("constant")),
        "movie_id",
        "left",
    )
    has_variance = col("constant").isNull()
    user_counts = ratings.groupBy("user_id").agg(
        count("*").alias("n_rated"), count_if(has_variance).alias("n_varying")
    )
    outcome = (
        when(col("n_rated").isNull(), TOO_FEW_MOVIES)
        .when(has_variance & (col("n_varying") > k), KEPT)
        .otherwise(UNDEFINED_CORRELATION)
    )
    active_users = user_counts.where(col("n_rated") > k)
    counts = (
        join_lookup(ratings, active_users, "user_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
        )
    )
    return fill_missing_keys(
        counts, "outcome", OUTCOMES, ["n_ratings", "n_users", "n_movies"]
    )
