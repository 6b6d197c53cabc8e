"""SVD recommender jobs: matrix factorisation, evaluation and serving."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, transform

from reelwise.functions import metrics, splits
from reelwise.functions.splits import TEST, TRAIN
from reelwise.operators import matching, svd
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.svd import DEFAULT_RANK
from reelwise.plans import inputs
from reelwise.sources.folders import materialize, resolve_new_output, write_table
from reelwise.sources.models import load_svd, save_svd
from reelwise.sources.reports import create_literal_table

# Minimum norm of a movie embedding; below this, cosine similarity is not meaningful.
SHORTEST_PROFILE = 1e-6


def _denoise_factors(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "factors", transform("factors", lambda x: metrics.zero_if_negligible(x))
    )


def svd_spectrum(spark: SparkSession, source: str, *, rank: int = 20) -> DataFrame:
    """Report the leading singular values of the utility matrix and their cumulative energy ratio."""
    matrix = inputs.read_matrix(spark, source)
    singular_values = svd.fit(matrix, rank).singular_values
    energy_ratios = (
        min(1.0, total / matrix.squared_norm)
        for total in accumulate(value**2 for value in singular_values)
    )
    rows = zip(
        range(1, len(singular_values) + 1), singular_values, energy_ratios, strict=True
    )
    return create_literal_table(
        spark, rows, "component int, singular_value double, energy double"
    )


def svd_movie_factors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Factorise the utility matrix, save the model, and return the movie factors from the reloaded model."""
    folder = resolve_new_output(spark, output, "svd_movie_factors")
    save_svd(svd.fit(inputs.read_matrix(spark, source), rank), folder)
    return _denoise_factors(load_svd(spark, folder).movies)


def svd_user_factors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
    model: str | None = None,
) -> DataFrame:
    """Project all users, including new users from the feed, into a saved model's latent factor space.

    ``model`` is the path to a model saved by `svd_movie_factors`. If omitted, one is fitted on the
    ``ratings`` table only. The result is written to ``user_factors``.
    """
    folder = resolve_new_output(spark, output, "svd_user_factors")
    if not model:
        model = f"{folder}/model"
        svd_movie_factors(spark, source, model, rank=rank)
    user_factors = load_svd(spark, model).project(inputs.read_merged(spark, source))
    return write_table(_denoise_factors(user_factors), f"{folder}/user_factors")


def svd_leave_one_out_errors(
    spark: SparkSession, source: str, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Fit a model on the training users and compute leave-one-out errors for the test users' nonzero ratings."""
    ratings = inputs.read_matrix(spark, source).ratings
    model = svd.fit(RatingMatrix(ratings.where(splits.by_user() == TRAIN)), rank)
    predictions = model.leave_one_out(ratings.where(splits.by_user() == TEST), [rank])
    return predictions.drop("rank").withColumn(
        "squared_error", metrics.zero_if_negligible(metrics.squared_error())
    )


def svd_score_requests(
    spark: SparkSession,
    source: str,
    *,
    rank: int = DEFAULT_RANK,
    model: str | None = None,
) -> DataFrame:
    """Score requests using the low-rank reconstruction, flagging unknown users and movies.

    ``model`` is the path to a model saved by `svd_movie_factors` or the tuning job. If omitted, one is fitted.
    """
    matrix = inputs.read_matrix(spark, source)
    requests = inputs.read_requests(spark, source)
    svd_model = load_svd(spark, model) if model else svd.fit(matrix, rank)
    request_user_ratings = matrix.ratings.join(
        requests.select("user_id").distinct(), "user_id", "left_semi"
    )
    scores = matching.score_requests(
        requests,
        materialize(svd_model.project(request_user_ratings)),
        svd_model.movies,
        svd_model.rank,
    )
    return scores.select(
        "request_id", "status", metrics.zero_if_negligible(col("score")).alias("score")
    )


def svd_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = 10,
    rank: int = DEFAULT_RANK,
    model: str | None = None,
) -> DataFrame:
    """Write each user's top ``n`` unrated movies to a table, scored by the low-rank reconstruction.

    ``model`` is the path to a model saved by `svd_movie_factors` or the tuning job. If omitted, one is fitted.
    """
    folder = resolve_new_output(spark, output, "svd_recommendations")
    matrix = inputs.read_matrix(spark, source)
    svd_model = load_svd(spark, model) if model else svd.fit(matrix, rank)
    user_factors = materialize(svd_model.project(matrix.ratings))
    return write_table(
        matching.recommend_movies(user_factors, svd_model.movies, matrix.ratings, n),
        folder,
    )


def recommendation_reasons(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = 10,
    n_reasons: int = 3,
    rank: int = DEFAULT_RANK,
    model: str | None = None,
) -> DataFrame:
    """Explain each `svd_recommendations` result with the user's ratings that contribute most to its score.

    A score is the sum of the contributions of all the user's ratings. The top ``n_reasons`` contributions are
    written to a table, even if they are not positive. See `svd_recommendations` for ``model``.
    """
    folder = resolve_new_output(spark, output, "recommendation_reasons")
    matrix = inputs.read_matrix(spark, source)
    svd_model = load_svd(spark, model) if model else svd.fit(matrix, rank)
    recommendations = matching.recommend_movies(
        materialize(svd_model.project(matrix.ratings)),
        svd_model.movies,
        matrix.ratings,
        n,
    )
    return write_table(
        svd_model.reasons(matrix.ratings, recommendations, n_reasons), folder
    )


def svd_similar_movies(
    spark: SparkSession, source: str, *, n: int = 10, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Find each movie's ``n`` most similar movies by cosine similarity of factors scaled by singular values."""
    model = svd.fit(inputs.read_matrix(spark, source), rank)
    scaled_factors = array(
        *[col("factors")[i] * value for i, value in enumerate(model.singular_values)]
    )
    embeddings = model.movies.select(
        "movie_id", scaled_factors.cast("array<double>").alias("factors")
    )
    return matching.find_similar_movies(embeddings, model.rank, n, SHORTEST_PROFILE)
