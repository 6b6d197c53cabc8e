"""Baseline models and comparisons of the recommenders on the same ratings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from reelwise.functions import metrics, splits
from reelwise.functions.splits import TEST, VALIDATION
from reelwise.operators import (
    als,
    baselines,
    evaluation,
    matching,
    neighbours,
    regression,
    similarity,
    svd,
)
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import MovieSpace, euclidean_metric
from reelwise.operators.partitioning import join_lookup, run_concurrently
from reelwise.operators.similarity import DISTANCE_THRESHOLD
from reelwise.plans import inputs
from reelwise.sources.folders import materialize, resolve_new_output
from reelwise.sources.reports import (
    create_literal_table,
    union_with_key,
    fill_missing_keys,
    write_csv,
)

APPROACHES = ("vote", "svd", "als")
SECONDS_PER_DAY = 86_400


def baseline_rmse(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate simple mean predictors on the test set, as a baseline for the recommenders."""
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    error_metrics = (
        baselines.predict_with_means(train, test)
        .groupBy("predictor")
        .agg(
            count("*").alias("n_scored"),
            count_if("fallback").alias("n_fallback"),
            metrics.rmse().alias("rmse"),
            avg(F.abs(col("label") - col("prediction"))).alias("mae"),
        )
    )
    return fill_missing_keys(
        error_metrics,
        "predictor",
        baselines.MEAN_PREDICTORS,
        ["n_scored", "n_fallback"],
    )


def bias_baseline(
    spark: SparkSession, source: str, *, sweeps: int = 10, damping: float = 5.0
) -> DataFrame:
    """Predict test ratings from learned user and movie biases, a stronger baseline than simple means."""
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    return baselines.predict_with_biases(train, test, sweeps, damping)


def rolling_backtest(
    spark: SparkSession, source: str, *, period_days: int = 90
) -> DataFrame:
    """Backtest mean predictors on each period, using only ratings from earlier periods.

    Users and movies with no earlier ratings fall back to the global mean of all earlier periods.
    """
    return baselines.backtest(
        materialize(inputs.read_current(spark, source)), period_days * SECONDS_PER_DAY
    )


def _predict_all_approaches(train: RatingMatrix, holdout: DataFrame) -> DataFrame:
    """Return holdout ratings whose user and movie are in ``train``, with one prediction column per approach."""
    vote_predictions = neighbours.votes(
        MovieSpace.of(train), holdout, euclidean_metric(), [DISTANCE_THRESHOLD]
    )
    predictions, svd_model, als_model = run_concurrently(
        train.spark,
        lambda: materialize(
            vote_predictions.select(
                *RATING_KEY_COLUMNS,
                "label",
                col("prediction").cast("double").alias("vote"),
            )
        ),
        lambda: svd.fit(train),
        lambda: als.fit(train, als.DEFAULT_SETTINGS),
    )
    predictions = svd_model.reconstruct(train.ratings, predictions).withColumnRenamed(
        "prediction", "svd"
    )
    return als_model.predict(predictions).withColumnRenamed("prediction", "als")


def _rmse_aggregates() -> list[Column]:
    return [
        count("*").alias("n_scored"),
        *[metrics.rmse(name).alias(f"{name}_rmse") for name in APPROACHES],
    ]


def same_holdout_comparison(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare the three approaches on identical training and test ratings.

    Each uses its default settings. The single-row RMSE report is also written as CSV.
    """
    output_dir = resolve_new_output(spark, output, "same_holdout_comparison")
    error_metrics = _predict_all_approaches(
        *inputs.split_train_test(inputs.read_matrix(spark, source))
    ).agg(*_rmse_aggregates())
    report = create_literal_table(spark, error_metrics.collect(), error_metrics.schema)
    write_csv(report, output_dir)
    return report


def paired_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Test for significant differences between approaches using paired per-user errors on the same ratings.

    A negative ``mse_difference`` favours ``approach_a``. A difference within ``2 * standard_error``
    of 0 may be due to chance.
    """
    predictions = _predict_all_approaches(
        *inputs.split_train_test(inputs.read_matrix(spark, source))
    )
    return evaluation.compute_paired_mse_differences(predictions, APPROACHES)


def error_by_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Report each approach's RMSE by movie popularity.

    Movies are grouped by training rating count into power-of-two buckets with lower bound ``ratings_from``.
    """
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    popularity_buckets = train.movies.select(
        "movie_id", metrics.floor_power_of_two("n_ratings").alias("ratings_from")
    )
    return (
        join_lookup(
            _predict_all_approaches(train, test), popularity_buckets, "movie_id"
        )
        .groupBy("ratings_from")
        .agg(*_rmse_aggregates())
    )


def blend_recommenders(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear blend of the three approaches on the validation set and compare it with each on the test set.

    ``weight`` is the approach's coefficient in the blend, or the intercept for the ``blend`` row.
    """
    train, validation, test = inputs.split_train_validation_test(
        inputs.read_matrix(spark, source)
    )
    predictions = _predict_all_approaches(train, validation.unionByName(test))
    examples = predictions.withColumns(
        {"split": splits.assign_rating_split(), "features": array(*APPROACHES)}
    )
    moments = regression.compute_moments_by_split(examples)
    blend = moments[VALIDATION].fit() if VALIDATION in moments else None

    holdout_moments = [moments.get(VALIDATION), moments.get(TEST)]
    counts = [
        split_moments.count if split_moments else 0 for split_moments in holdout_moments
    ]
    models = [
        *(
            regression.LinearModel(0.0, one_hot_weights)
            for one_hot_weights in np.eye(len(APPROACHES))
        ),
        blend,
    ]
    weights = (
        [*blend.weights.tolist(), blend.intercept] if blend else [None] * len(models)
    )
    rows = [
        (
            name,
            *counts,
            weight,
            *[
                split_moments.rmse(model) if split_moments and model else None
                for split_moments in holdout_moments
            ],
        )
        for name, model, weight in zip(
            (*APPROACHES, "blend"), models, weights, strict=True
        )
    ]
    rmse_schema = "validation_rmse double, test_rmse double"
    return create_literal_table(
        spark,
        rows,
        f"predictor string, n_validation bigint, n_test bigint, weight double, {rmse_schema}",
    )


def ranking_quality(
    spark: SparkSession,
    source: str,
    *,
    n: int = 10,
    liked_from: int = 4,
    rank: int = svd.DEFAULT_RANK,
) -> DataFrame:
    """Compute top-``n`` ranking metrics for SVD and a popularity baseline.

    Test ratings of at least ``liked_from`` are relevant. Only users with both a training rating and a
    relevant test rating are evaluated.
    """
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    relevant_ratings = materialize(
        test.where(col("label") >= liked_from).join(train.users, "user_id", "left_semi")
    )
    user_history = materialize(
        train.ratings.join(
            relevant_ratings.select("user_id").distinct(), "user_id", "left_semi"
        )
    )
    model = svd.fit(train, rank)
    svd_user_factors = materialize(model.project(user_history))

    def evaluate_ranking(
        user_factors: DataFrame, movie_factors: DataFrame
    ) -> DataFrame:
        return evaluation.compute_ranking_metrics(
            matching.recommend_movies(user_factors, movie_factors, user_history, n),
            relevant_ratings,
            n,
        )

    # Express popularity as a rank-1 model in which every user's factor is 1.
    popularity_factors = materialize(
        train.movies.withColumn("factors", array(col("n_ratings").cast("double")))
    )
    popularity_metrics = evaluate_ranking(
        svd_user_factors.withColumn("factors", array(lit(1.0))), popularity_factors
    )
    return union_with_key(
        "method",
        {
            "popular": popularity_metrics,
            "svd": evaluate_ranking(svd_user_factors, model.movies),
        },
    )


def recommendation_coverage(
    spark: SparkSession, source: str, *, n: int = 10, n_neighbours: int = 20
) -> DataFrame:
    """Measure the catalogue coverage and diversity of each recommender's top-``n`` lists.

    ``coverage`` is the fraction of rated movies recommended to at least one user. ``effective_movies`` is
    the number of movies that would give the same diversity if recommended equally often.
    ``mean_popularity`` is the mean rating count of a recommended movie.
    """
    matrix = inputs.read_matrix(spark, source)
    svd_model, als_model = run_concurrently(
        spark, lambda: svd.fit(matrix), lambda: als.fit(matrix, als.DEFAULT_SETTINGS)
    )
    svd_user_factors = materialize(svd_model.project(matrix.ratings))
    recommendations = {
        "neighbours": neighbours.recommend(
            matrix, similarity.find_most_correlated(matrix, n_neighbours), n
        ),
        "svd": matching.recommend_movies(
            svd_user_factors, svd_model.movies, matrix.ratings, n
        ),
        "als": matching.recommend_movies(
            als_model.users, als_model.movies, matrix.ratings, n
        ),
    }
    return union_with_key(
        "method",
        {
            method: evaluation.compute_catalog_coverage(df, matrix)
            for method, df in recommendations.items()
        },
    )
