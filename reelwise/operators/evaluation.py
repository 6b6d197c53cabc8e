"""Recommender evaluation: RMSE confidence intervals, paired comparisons and ranking metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    percentile,
    sqrt,
    struct,
    try_divide,
)

from reelwise.functions import arrays, metrics
from reelwise.functions.randomness import hash_bucket
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.partitioning import apply_to_groups
from reelwise.sources.folders import materialize

# Fixed so that the samples do not depend on the cluster size.
_BOOTSTRAP_GROUPS = 32


def bootstrap_rmse(
    predictions: DataFrame, confidence: float, n_resamples: int, seed: int
) -> DataFrame:
    """Return one row with the RMSE and its percentile confidence interval from a user-level bootstrap.

    Users with the same error profile (count and sum of squared errors) are interchangeable, so a
    resample only needs a user count per profile. The counts come from an exact two-stage multinomial
    draw: first across a few groups of profiles, then within each group in parallel.
    """
    squared_error_sum = F.sum(metrics.squared_error()).cast("double")
    user_errors = predictions.groupBy("user_id").agg(
        F.count("*").alias("n"), squared_error_sum.alias("error")
    )
    profiles = user_errors.groupBy("n", "error").agg(F.count("*").alias("n_users"))
    profiles = materialize(
        profiles.withColumn("group", hash_bucket(_BOOTSTRAP_GROUPS, "n", "error"))
    )
    group_sizes = dict(sorted(profiles.groupBy("group").sum("n_users").collect()))
    n_users = sum(group_sizes.values())

    def resample(group: int, kinds: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_weights = np.array(list(group_sizes.values())) / n_users
        sample_sizes = np.random.default_rng(abs(seed)).multinomial(
            n_users, group_weights, n_resamples
        )[:, list(group_sizes).index(group)]
        kinds = kinds.sort_by([("n", "ascending"), ("error", "ascending")])
        values = np.column_stack([kinds["n"].to_numpy(), kinds["error"].to_numpy()])
        rng = np.random.default_rng([abs(seed), group + 1])
        weights = kinds["n_users"].to_numpy() / group_sizes[group]
        totals = np.array(
            [rng.multinomial(count, weights) @ values for count in sample_sizes]
        )
        yield arrays.to_record_batch(
            resample=np.arange(n_resamples), n=totals[:, 0], error=totals[:, 1]
        )

    tail = (1 - confidence) / 2
    interval = (
        apply_to_groups(
            resample,
            "resample bigint, n double, error double",
            _BOOTSTRAP_GROUPS,
            kinds=profiles,
        )
        .groupBy("resample")
        .agg(sqrt(F.sum("error") / F.sum("n")).alias("rmse"))
        .agg(
            percentile("rmse", tail).alias("rmse_low"),
            percentile("rmse", 1 - tail).alias("rmse_high"),
        )
        .first()
    )
    n_scored = F.sum(col("n") * col("n_users"))
    return profiles.agg(
        lit(n_users).cast("bigint").alias("n_users"),
        coalesce(n_scored, lit(0)).alias("n_scored"),
        sqrt(F.sum(col("error") * col("n_users")) / n_scored).alias("rmse"),
        *[
            lit(bound).cast("double").alias(name)
            for name, bound in interval.asDict().items()
        ],
    )


def compute_paired_mse_differences(
    predictions: DataFrame, prediction_columns: Sequence[str]
) -> DataFrame:
    """Compute the MSE difference on the same rows for each pair of prediction columns.

    Standard errors are clustered by user: users, not ratings, are the independent samples.
    """

    def build_contrast(a: str, b: str) -> Column:
        return struct(
            lit(a).alias("approach_a"),
            lit(b).alias("approach_b"),
            (col(a) - col(b)).alias("d"),
        )

    user_errors = predictions.groupBy("user_id").agg(
        F.count("*").alias("n"),
        *[
            F.sum(metrics.squared_error(name)).alias(name)
            for name in prediction_columns
        ],
    )
    n = col("n").cast("double")
    d = col("d")
    n_users = F.count("*")
    mse_diff = F.sum(d) / F.sum(n)
    residual_sum_squares = greatest(
        F.sum(d * d) - 2 * mse_diff * F.sum(d * n) + mse_diff**2 * F.sum(n * n),
        lit(0.0),
    )
    return (
        user_errors.select(
            "n",
            inline(
                array(
                    *[
                        build_contrast(a, b)
                        for a, b in combinations(prediction_columns, 2)
                    ]
                )
            ),
        )
        .groupBy("approach_a", "approach_b")
        .agg(
            n_users.alias("n_users"),
            count_if(metrics.round_score(d) < 0).alias("n_users_better_with_a"),
            count_if(metrics.round_score(d) > 0).alias("n_users_better_with_b"),
            mse_diff.alias("mse_difference"),
            (
                sqrt(try_divide(residual_sum_squares * n_users, n_users - 1)) / F.sum(n)
            ).alias("standard_error"),
        )
    )


def compute_catalog_coverage(
    recommendations: DataFrame, matrix: RatingMatrix
) -> DataFrame:
    """Return one row with the catalogue coverage, diversity and mean popularity of the recommendations."""
    movie_counts = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("n"), count_if(col("place") == 1).alias("n_first")
    )
    n = col("n").cast("double")
    return movie_counts.join(matrix.movies, "movie_id").agg(
        coalesce(F.sum("n_first"), lit(0)).alias("n_users"),
        F.count("*").alias("n_movies"),
        try_divide(F.count("*"), lit(matrix.n_movies)).alias("coverage"),
        (F.sum(n) * exp(-F.sum(n * log(n)) / F.sum(n))).alias("effective_movies"),
        (F.sum(n * col("n_ratings")) / F.sum(n)).alias("mean_popularity"),
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant_items: DataFrame, n: int
) -> DataFrame:
    """Return one row with precision, recall and hit rate at ``n``, averaged over the users in ``relevant_items``."""
    join_keys = ["user_id", "movie_id"]
    joined = relevant_items.select(*join_keys).join(
        recommendations.select(*join_keys, "place"), join_keys, "left"
    )
    user_hits = joined.groupBy("user_id").agg(
        F.count("*").alias("n_liked"), F.count("place").alias("hits")
    )
    return user_hits.agg(
        F.count("*").alias("n_users"),
        avg(col("hits") / n).alias(f"precision_at_{n}"),
        avg(col("hits") / col("n_liked")).alias(f"recall_at_{n}"),
        avg((col("hits") > 0).cast("double")).alias("hit_rate"),
    )
