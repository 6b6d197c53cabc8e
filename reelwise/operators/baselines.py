"""Baseline predictors that any recommender should beat."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_vectors import movie_vectors
from reelwise.operators.partitioning import join_lookup
from reelwise.operators.shard import UpdateRule, GroupedRatings
from reelwise.operators.user_shards import UserShards
from reelwise.sources.folders import materialize

MEAN_PREDICTORS = ("global_mean", "movie_mean", "user_mean", "user_mean_floor")

# Running totals are computed in two stages: within spans of this many periods, then across spans.
_PERIODS_PER_SPAN = 1 << 20


def predict_with_means(train: RatingMatrix, test: DataFrame) -> DataFrame:
    """Return one row per test rating and ``predictor``; ``fallback`` flags rows that defaulted to the global mean.

    Returns no rows if the training set is empty.
    """
    global_mean = lit(train.mean_label).cast("double")
    mean = col("label_sum") / col("n_ratings")
    joined = join_lookup(
        test,
        train.movies.select("movie_id", mean.alias("movie_mean")),
        "movie_id",
        "left",
    )
    joined = join_lookup(
        joined,
        train.users.select("user_id", mean.alias("user_mean")),
        "user_id",
        "left",
    )
    means = (
        global_mean,
        col("movie_mean"),
        col("user_mean"),
        floor("user_mean").cast("double"),
    )
    predictions = [
        struct(
            lit(name).alias("predictor"),
            coalesce(value, global_mean).alias("prediction"),
            value.isNull().alias("fallback"),
        )
        for name, value in zip(MEAN_PREDICTORS, means, strict=True)
    ]
    return joined.where(global_mean.isNotNull()).select(
        *test.columns, inline(array(*predictions))
    )


@dataclass(frozen=True)
class _DampedMean(UpdateRule):
    """Bias update: the mean residual after removing the global mean and the other side's biases, shrunk towards 0."""

    mean: float
    damping: float
    width = 1
    sum_width = 2

    def sums(self, ratings: GroupedRatings, fixed_vectors: np.ndarray) -> np.ndarray:
        residual_sums = -self.mean * ratings.sizes
        for group_ids, biases, labels in ratings.gather(fixed_vectors):
            residual_sums[group_ids] += (labels - biases[..., 0]).sum(axis=1)
        return np.column_stack([residual_sums, ratings.sizes])

    def solve(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, :1] / (sums[:, 1:] + self.damping)


def predict_with_biases(
    train: RatingMatrix, test: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Add a ``prediction`` equal to the training mean plus a movie bias and a user bias.

    Each iteration sets every movie's bias to the sum of its residuals divided by (rating count +
    ``damping``), then does the same for every user. Unknown ids have a bias of 0.
    """
    if num_iterations < 1 or damping < 0:
        raise ValueError(
            "offsets need at least one sweep and a damping that is not negative"
        )
    mean = train.mean_label
    if mean is None:
        return test.withColumn("prediction", lit(None).cast("double"))

    # User biases start at 0, so the initial movie biases come directly from the per-movie sums.
    initial_bias = (col("label_sum") - mean * col("n_ratings")) / (
        col("n_ratings") + damping
    )
    biases = movie_vectors(
        train.movies.select("movie_id", array(initial_bias)),
        train.n_movies,
        width=1,
        max_width=1,
    )
    rule = _DampedMean(mean, damping)
    with UserShards(train) as shards:
        for _ in range(num_iterations - 1):
            biases = shards.step(biases, [rule]).settled(biases)
        users = shards.user_vectors(biases, rule).select(
            "user_id", col("vector")[0].alias("user_offset")
        )
    movies = biases.table(train.spark).select(
        col("id").alias("movie_id"), col("vector")[0].alias("movie_offset")
    )
    joined = test.join(users, "user_id", "left")
    joined = join_lookup(joined, movies, "movie_id", "left").fillna(
        0.0, ["user_offset", "movie_offset"]
    )
    return joined.select(
        *test.columns,
        (mean + col("user_offset") + col("movie_offset")).alias("prediction"),
    )


def _with_past_mean(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate labels by key and ``period``: count, sum, sum of squares and the ``past_mean`` of earlier periods."""
    label = col("label")
    period_stats = ratings.groupBy(*keys, "period").agg(
        count("*").alias("n"),
        F.sum(label).alias("total"),
        F.sum(label * label).alias("squares"),
    )
    period_stats = period_stats.withColumn(
        "span", expr(f"period div {_PERIODS_PER_SPAN}")
    )

    def sum_preceding(name: str, partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(name).over(window), lit(0))

    spans = period_stats.groupBy(*keys, "span").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    prior_span_totals = [
        sum_preceding(name, keys, "span").alias(f"carried_{name}")
        for name in ("n", "total")
    ]
    spans = spans.select(*keys, "span", *prior_span_totals)
    past_n, past_total = (
        col(f"carried_{name}") + sum_preceding(name, [*keys, "span"], "period")
        for name in ("n", "total")
    )
    past_mean = try_divide(past_total, past_n).alias("past_mean")
    return period_stats.join(spans, [*keys, "span"]).select(
        "period", "n", "total", "squares", past_mean
    )


def backtest(ratings: DataFrame, period_seconds: int) -> DataFrame:
    """Evaluate the user-mean and movie-mean baselines on each period after the first, using all earlier periods.

    Ratings are pre-aggregated by id and period, and errors are computed from those sums, so window
    functions never run over individual ratings.
    """
    ratings = ratings.withColumn("period", expr(f"rated_at div {int(period_seconds)}"))
    periods = _with_past_mean(ratings, []).select(
        "period", col("past_mean").alias("overall_mean")
    )
    periods = materialize(periods.where(col("overall_mean").isNotNull()))

    def compute_errors(entity: str) -> DataFrame:
        prediction = coalesce("past_mean", "overall_mean")
        period_mean = col("total") / col("n")
        squared_errors = (
            col("squares")
            - period_mean * col("total")
            + col("n") * F.pow(period_mean - prediction, 2)
        )
        return (
            _with_past_mean(ratings, [f"{entity}_id"])
            .join(periods, "period")
            .groupBy("period")
            .agg(
                F.sum("n").alias("n_scored"),
                F.sum(when(col("past_mean").isNull(), col("n")).otherwise(0)).alias(
                    f"n_cold_{entity}"
                ),
                sqrt(F.sum(squared_errors) / F.sum("n")).alias(f"{entity}_rmse"),
            )
        )

    errors = compute_errors("user").join(
        compute_errors("movie").drop("n_scored"), "period"
    )
    return errors.select(
        "period", "n_scored", "n_cold_user", "n_cold_movie", "user_rmse", "movie_rmse"
    )
