"""Neighbour-based feature sets and the regression model trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions import splits
from reelwise.functions.splits import TRAIN
from reelwise.operators import features, regression
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.features import CORRELATED_NEIGHBOURS, NEAREST_NEIGHBOURS
from reelwise.operators.movie_space import MovieSpace, euclidean_metric
from reelwise.plans import inputs
from reelwise.sources.folders import resolve_new_output, write_table
from reelwise.sources.reports import create_literal_table


def euclid_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_neighbours: int = NEAREST_NEIGHBOURS,
) -> DataFrame:
    """Build features for each rating from the user's labels on the nearest other movies they rated.

    Uses exact Euclidean search, as a baseline for the LSH feature set. The result is written as Parquet.
    """
    output_dir = resolve_new_output(spark, output, "euclid_features")
    space = MovieSpace.of(inputs.read_matrix(spark, source))
    return write_table(
        features.build_distance_features(space, euclidean_metric(), n_neighbours),
        output_dir,
    )


def feature_skip_reasons(
    spark: SparkSession, source: str, *, n_neighbours: int = CORRELATED_NEIGHBOURS
) -> DataFrame:
    """Count the ratings included in the correlation feature set, and the skipped ratings by reason."""
    return features.count_correlation_outcomes(
        inputs.read_matrix(spark, source), n_neighbours
    )


def holdout_pearson_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_neighbours: int = CORRELATED_NEIGHBOURS,
) -> DataFrame:
    """Build the correlation feature set from training ratings only, to prevent test label leakage.

    Features are computed for both training and test ratings and written as Parquet, partitioned by split.
    """
    output_dir = resolve_new_output(spark, output, "holdout_pearson_features")
    matrix = inputs.read_matrix(spark, source)
    train, _ = inputs.split_train_test(matrix)
    examples = features.build_correlation_features(train, matrix.ratings, n_neighbours)
    examples = examples.select(
        *RATING_KEY_COLUMNS,
        splits.assign_train_test_split().alias("split"),
        "label",
        "features",
    )
    return write_table(examples, output_dir, partition_by="split")


def feature_regression(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_neighbours: int = CORRELATED_NEIGHBOURS,
) -> DataFrame:
    """Fit a least-squares regression on the correlation features and evaluate it on each split.

    ``baseline_rmse`` is the RMSE of predicting the mean training label. The intercept and weights are
    written to ``model``. If there are no training examples, no model is written and the result is empty.
    """
    output_dir = resolve_new_output(spark, output, "feature_regression")
    matrix = inputs.read_matrix(spark, source)
    examples = features.build_correlation_features(matrix, matrix.ratings, n_neighbours)
    moments = regression.compute_moments_by_split(
        examples.withColumn("split", splits.assign_rating_split())
    )
    rows = []
    if TRAIN in moments:
        model = moments[TRAIN].fit()
        baseline = moments[TRAIN].mean_model()
        coefficients = [(model.intercept, model.weights.tolist())]
        write_table(
            create_literal_table(
                spark, coefficients, "intercept double, weights array<double>"
            ),
            f"{output_dir}/model",
        )
        rows = [
            (
                split,
                split_moments.count,
                split_moments.rmse(model),
                split_moments.rmse(baseline),
            )
            for split, split_moments in moments.items()
        ]
    return create_literal_table(
        spark,
        rows,
        "split string, n_examples bigint, rmse double, baseline_rmse double",
    )
