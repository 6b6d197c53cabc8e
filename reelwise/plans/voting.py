"""Neighbourhood-based recommendation jobs and their error analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, sqrt, when

from reelwise.functions import metrics
from reelwise.functions.randomness import DEFAULT_SEED
from reelwise.operators import evaluation, neighbours, similarity
from reelwise.operators.features import CORRELATED_NEIGHBOURS
from reelwise.operators.genres import explode_genres
from reelwise.operators.hashing import BUCKET_LENGTH, N_HASH_TABLES, MovieHasher
from reelwise.operators.movie_space import MovieSpace, euclidean_metric
from reelwise.operators.similarity import DISTANCE_THRESHOLD
from reelwise.plans import inputs
from reelwise.sources import reports
from reelwise.sources.folders import resolve_new_output, write_table
from reelwise.sources.tables import read_table

# Inclusive lower bounds of the rating history length buckets.
HISTORY_CLASSES = (1, 5, 20, 150)


def _with_squared_error(votes: DataFrame) -> DataFrame:
    return votes.drop("dist_thr", "mean").withColumn(
        "squared_error", metrics.squared_error()
    )


def vote_predictions(
    spark: SparkSession, source: str, *, threshold: int = DISTANCE_THRESHOLD
) -> DataFrame:
    """Predict test ratings by exact neighbour voting and compute their squared errors.

    The prediction is the floored mean of the user's training labels for movies closer than ``threshold``,
    falling back to all their training labels if none qualify. Users without training ratings are excluded.
    """
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    return _with_squared_error(
        neighbours.votes(MovieSpace.of(train), test, euclidean_metric(), [threshold])
    )


def lsh_vote_predictions(
    spark: SparkSession,
    source: str,
    *,
    threshold: int = DISTANCE_THRESHOLD,
    bucket_length: float = BUCKET_LENGTH,
    n_tables: int = N_HASH_TABLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict test ratings by approximate (LSH) neighbour voting and compute their squared errors.

    Returns the same rows and schema as `vote_predictions`, but a neighbour must also share a hash bucket
    with the target movie. Join the two results to see which predictions LSH changes.
    """
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    hasher = MovieHasher.fit(train, bucket_length, n_tables, seed)
    return _with_squared_error(
        neighbours.votes(hasher.space(train), test, hasher.distance, [threshold])
    )


def vote_threshold_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    thresholds: tuple[int, ...] = (20, 35, 70, 140, 280),
) -> DataFrame:
    """Tune the distance threshold on the validation set, reporting RMSE for floored and unrounded predictions.

    All thresholds are scored in one pass. Each gets a CSV report in ``dist_thr_<threshold>``, and the
    result combines those reports. Ties for the lowest RMSE go to the larger threshold.
    """
    folder, thresholds = resolve_new_output(
        spark, output, "vote_threshold_sweep"
    ), sorted(set(thresholds))
    train, validation, _ = inputs.split_train_validation_test(
        inputs.read_matrix(spark, source)
    )
    summary = (
        neighbours.votes(
            MovieSpace.of(train), validation, euclidean_metric(), thresholds
        )
        .groupBy("dist_thr")
        .agg(
            *neighbours.vote_summary_aggregates(),
            metrics.rmse("mean").alias("unrounded_rmse"),
        )
    )
    rows = sorted(
        reports.fill_missing_keys(
            summary, "dist_thr", thresholds, ["n_scored", "n_voted"]
        ).collect()
    )
    paths = [f"{folder}/dist_thr_{threshold}" for threshold in thresholds]
    for row, path in zip(rows, paths, strict=True):
        reports.write_csv(
            reports.create_literal_table(spark, [row], summary.schema), path
        )
    best_threshold = metrics.select_best_candidate(
        {row.dist_thr: row.rmse for row in rows}
    )
    return reports.read_csv(spark, paths, summary.schema).withColumn(
        "is_best", col("dist_thr") == best_threshold
    )


def vote_error_by_genre(
    spark: SparkSession, source: str, *, threshold: int = DISTANCE_THRESHOLD
) -> DataFrame:
    """Report neighbour voting error by genre. A rating counts towards each of its movie's genres."""
    scored = explode_genres(
        vote_predictions(spark, source, threshold=threshold),
        read_table(spark, source, "movies"),
    )
    return scored.groupBy("genre").agg(*neighbours.vote_summary_aggregates())


def vote_error_by_audience(
    spark: SparkSession, source: str, *, threshold: int = DISTANCE_THRESHOLD
) -> DataFrame:
    """Report neighbour voting error by user age band and rating history length."""
    age_band = when(col("age_band") != "", col("age_band")).otherwise("unknown")
    history_bucket = greatest(
        *[when(col("n_history") >= start, start) for start in HISTORY_CLASSES]
    )
    return (
        vote_predictions(spark, source, threshold=threshold)
        .groupBy("user_id")
        .agg(
            F.max("n_history").alias("n_history"),
            count("*").alias("n"),
            F.sum("squared_error").alias("error"),
        )
        .join(read_table(spark, source, "user_profiles"), "user_id", "left")
        .groupBy(age_band.alias("age_band"), history_bucket.alias("history_from"))
        .agg(
            count("*").alias("n_users"),
            F.sum("n").alias("n_scored"),
            sqrt(F.sum("error") / F.sum("n")).alias("rmse"),
        )
    )


def rmse_confidence_interval(
    spark: SparkSession,
    source: str,
    *,
    threshold: int = DISTANCE_THRESHOLD,
    confidence: float = 0.95,
    n_resamples: int = 4000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the voting RMSE, to distinguish real differences from noise.

    Resampling is done at the user level, since one user's errors are not independent.
    """
    predictions = vote_predictions(spark, source, threshold=threshold)
    return evaluation.bootstrap_rmse(predictions, confidence, n_resamples, seed)


def pearson_knn_predictions(
    spark: SparkSession, source: str, *, n_neighbours: int = CORRELATED_NEIGHBOURS
) -> DataFrame:
    """Predict test ratings from the user's labels on the most correlated movies, weighted by correlation."""
    train, test = inputs.split_train_test(inputs.read_matrix(spark, source))
    return neighbours.predict_weighted_ratings(train, test, n_neighbours)


def neighbour_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = 10,
    n_neighbours: int = 20,
) -> DataFrame:
    """Recommend the top ``n`` unseen movies for each user from the neighbours of the movies they rated.

    Each rating contributes ``label * correlation`` to the scores of its movie's ``n_neighbours`` most
    correlated movies. The recommendations are written as a Parquet table.
    """
    folder = resolve_new_output(spark, output, "neighbour_recommendations")
    matrix = inputs.read_matrix(spark, source)
    top_neighbours = similarity.find_most_correlated(matrix, n_neighbours)
    return write_table(neighbours.recommend(matrix, top_neighbours, n), folder)
