"""Tests comparing the ALS recommender with a dense reference solver and with MLlib."""

from __future__ import annotations

from datetime import timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from reelwise.operators import als
from reelwise.operators.als import AlsSettings
from reelwise.operators.user_shards import UserShards
from reelwise.plans import als_models, inputs
from reelwise.sources.models import AlsStore
from tests import made_up
from tests.brute_force import (
    Dense,
    Factors,
    assert_top_n,
    current,
    factor_matrix,
    solve_ridge_rows,
    rmse,
    get_latest_ratings,
)
from tests.support import assert_ranked, read_parquet

SHORT_FIT = AlsSettings(num_iterations=2, regularization=0.1, rank=4)


@cache
def converged(source: str, of: str = "ratings", below_bucket: int = 10_000) -> Factors:
    return Dense(current(source, of).query(f"bucket < {below_bucket}")).als()


def fit_dense_reference(spark, matrix: Dense, settings: AlsSettings) -> Factors:
    """Run the dense reference solver with the same initial movie factors as the library."""
    movies = spark.createDataFrame(
        [(int(movie),) for movie in matrix.movies], "movie_id bigint"
    )
    initial_factors = movies.withColumn(
        "factors", als.init_movie_factors(settings.rank)
    ).toPandas()
    initial_factors = factor_matrix(initial_factors, "movie_id", matrix.movies)
    return matrix.als(
        settings.regularization, settings.rank, settings.num_iterations, initial_factors
    )


MANY_SHARDS = {"ratings_per_shard": 40, "ratings_per_user": 1000, "fan_in": 8}
PARTITIONING_CONFIGS = {
    "small": None,
    "combined": MANY_SHARDS | {"broadcast_bytes": 100_000},
    "partly-combined": MANY_SHARDS | {"broadcast_bytes": 12_000},
    "split-users": {"broadcast_bytes": 10**6},
    "joined": {"ratings_per_user": 1000},
    "joined-split-users": {},
}
BROADCAST_CONFIGS = {
    "small": None,
    "in-groups": {"broadcast_bytes": 16_000},
    "joined": {},
    "joined-lanes": {"ratings_per_shard": 10**6},
}


@pytest.mark.parametrize(
    "limits", PARTITIONING_CONFIGS.values(), ids=list(PARTITIONING_CONFIGS)
)
def test_fit_matches_dense_solver_regardless_of_partitioning(
    spark, odd, tighten, limits
):
    if limits is not None:
        tighten(tile_cells=2000, **limits)
    matrix = Dense(current(odd))
    actual = Factors.of(matrix, als.fit(inputs.read_matrix(spark, odd), SHORT_FIT))
    expected = fit_dense_reference(spark, matrix, SHORT_FIT)
    np.testing.assert_allclose(actual.movies, expected.movies, atol=1e-9)
    np.testing.assert_allclose(actual.users, expected.users, atol=1e-9)


def test_fit_recovers_from_shard_cache_eviction(spark, odd, monkeypatch):
    original_step = UserShards.step

    def step_and_clear_cache(*args):
        vectors = original_step(*args)
        spark.catalog.clearCache()
        return vectors

    monkeypatch.setattr(UserShards, "step", step_and_clear_cache)
    matrix = Dense(current(odd))
    actual = Factors.of(matrix, als.fit(inputs.read_matrix(spark, odd), SHORT_FIT))
    np.testing.assert_allclose(
        actual.users, fit_dense_reference(spark, matrix, SHORT_FIT).users, atol=1e-9
    )


class TestStoredModel:
    @pytest.fixture(scope="class", params=["sample", "odd"])
    @staticmethod
    def fitted(request, spark, tmp_path_factory):
        """Fit a model and return the input directory, model directory, stored factors and job result."""
        source = request.getfixturevalue(request.param)
        model_dir = str(tmp_path_factory.mktemp("als") / "model")
        result = als_models.als_factors(spark, source, model_dir).toPandas()
        return (
            source,
            model_dir,
            Factors.of(Dense(current(source)), AlsStore(spark, model_dir).load()),
            result,
        )

    def test_stored_factors_have_converged_and_match_job_result(self, fitted):
        source, _, stored, result = fitted
        assert stored.objective() == pytest.approx(
            converged(source).objective(), rel=0.001
        )
        for side, axis, factors in (
            ("user", 1, stored.users),
            ("movie", 0, stored.movies),
        ):
            rows = result[result.side == side].sort_values("id")
            assert (
                rows.n_ratings.tolist() == stored.matrix.rated.sum(axis=axis).tolist()
            )
            np.testing.assert_array_equal(np.stack(rows.factors), factors)

    def test_predictions_agree_with_mllib(self, spark, fitted):
        source, _, stored, _ = fitted
        ratings = current(source)
        users, movies = stored.matrix.cells(ratings)
        indexed_ratings = spark.createDataFrame(
            ratings.assign(user=users, item=movies, ours=stored.predict(ratings))
        )
        estimator = ALS(
            rank=10,
            maxIter=15,
            regParam=0.8,
            ratingCol="label",
            seed=1,
            numUserBlocks=1,
            numItemBlocks=1,
        )
        predictions = (
            estimator.fit(indexed_ratings).transform(indexed_ratings).toPandas()
        )
        assert np.mean(np.abs(predictions.ours - predictions.prediction) < 0.05) > 0.97

    def test_requests_are_scored_or_flagged_as_cold_start(self, spark, fitted):
        source, model_dir, stored, _ = fitted
        responses = als_models.als_score_requests(
            spark, source, model=model_dir
        ).toArrow()
        assert responses["prediction"].null_count == sum(
            status != "scored" for status in responses["status"].to_pylist()
        )
        responses = responses.to_pandas(integer_object_nulls=True)
        assert sorted(responses.request_id) == sorted(
            set(read_parquet(f"{source}/score_requests.parquet").request_id)
        )
        users, movies = stored.matrix.cells(responses)
        assert (
            responses.status
            == np.select([users < 0, movies < 0], ["cold_user", "cold_movie"], "scored")
        ).all()
        scored = responses[responses.status == "scored"]
        np.testing.assert_allclose(
            scored.prediction, stored.predict(scored), atol=1e-12
        )

    def test_recommendations_are_top_scoring_unrated_movies(self, spark, fitted):
        source, model_dir, stored, _ = fitted
        recs = als_models.als_recommendations(spark, source, model=model_dir).toPandas()
        assert_ranked(recs, "user_id", "movie_id", "score")
        scores = stored.users @ stored.movies.T
        assert_top_n(
            scores, stored.matrix.rated, stored.matrix.cells(recs), recs.score, 10, 1e-8
        )

    def test_audiences_are_top_scoring_users_who_have_not_rated_the_movie(
        self, spark, fitted
    ):
        source, model_dir, stored, _ = fitted
        audiences = als_models.als_movie_audiences(
            spark, source, model=model_dir
        ).toPandas()
        assert_ranked(audiences, "movie_id", "user_id", "score")
        scores = stored.movies @ stored.users.T
        assert_top_n(
            scores,
            stored.matrix.rated.T,
            stored.matrix.cells(audiences)[::-1],
            audiences.score,
            100,
            1e-8,
        )


def test_holdout_predictions_match_converged_reference(spark, source):
    reference = converged(source, below_bucket=8000)
    predictions = als_models.als_test_predictions(spark, source).toPandas()
    warm = reference.matrix.warm(current(source).query("bucket >= 8000"))
    assert (
        len(predictions)
        == len(warm)
        == len(predictions.merge(warm, on=["user_id", "movie_id", "label"]))
    )
    assert (
        np.mean(np.abs(predictions.prediction - reference.predict(predictions)) < 0.05)
        >= 0.95
    )
    np.testing.assert_allclose(
        predictions.squared_error, (predictions.label - predictions.prediction) ** 2
    )


def test_objective_decreases_monotonically(spark, sample):
    reference = converged(sample, below_bucket=8000)
    history = (
        als_models.als_convergence(spark, sample).toPandas().sort_values("iteration")
    )
    assert history.iteration.tolist() == list(range(1, 21))
    assert set(history.n_train) == {reference.matrix.rated.sum()}
    assert set(history.n_test) == {
        len(reference.matrix.warm(current(sample).query("bucket >= 8000")))
    }
    assert (history.objective.diff().dropna() <= 1e-12).all()
    assert (history.objective >= history.train_rmse**2).all()
    assert history.objective.iloc[-1] == pytest.approx(reference.objective(), rel=0.001)


def test_regularization_search_stores_the_best_model(spark, sample, output):
    ratings = current(sample)
    train = ratings.query("bucket < 6400")
    validation = Dense(train).warm(ratings.query("6400 <= bucket < 8000"))
    report = (
        als_models.als_regularization_search(spark, sample, output)
        .toPandas()
        .sort_values("regularization")
    )
    assert report.regularization.tolist() == [0.05, 0.1, 0.2, 0.4, 0.8]
    assert report.train_rmse.is_monotonic_increasing
    assert set(report.n_validation) == {len(validation)}
    np.testing.assert_allclose(
        report.baseline_rmse, rmse(validation.label - train.label.mean())
    )
    (best,) = report[report.is_best].itertuples()
    assert best.validation_rmse == report.validation_rmse.min()
    stored = Factors.of(Dense(train), AlsStore(spark, output).load())
    assert stored.rmse(validation) == pytest.approx(best.validation_rmse)


def test_best_regularization_outperforms_mean_baseline_given_enough_ratings(
    spark, sample
):
    report = als_models.als_regularization_search(
        spark, str(Path(sample).with_name("sf0.01"))
    )
    best = report.where("is_best").first()
    assert (
        best.n_validation >= 2000 and best.validation_rmse <= 0.95 * best.baseline_rmse
    )


@pytest.mark.parametrize("winner", ["candidate", "incumbent"])
def test_candidate_is_promoted_only_if_post_cutoff_rmse_improves(
    spark, odd, output, winner
):
    # Regularization this heavy makes a model predict nearly 0 everywhere.
    underfit = AlsSettings(1, 50.0, 2)
    good = AlsSettings(2, 0.3, 2)
    incumbent_settings, candidate_settings = (
        (underfit, good) if winner == "candidate" else (good, underfit)
    )
    als_models.als_factors(spark, odd, f"{output}/model", settings=incumbent_settings)
    cutoff = made_up.FEED_START + timedelta(hours=20)
    rows = als_models.model_promotion_job(
        spark, odd, output, cutoff=str(cutoff), settings=candidate_settings
    ).collect()

    stored, feed = (
        read_parquet(f"{odd}/{name}.parquet") for name in ("ratings", "rating_feed")
    )
    train_matrices = [
        Dense(get_latest_ratings(df))
        for df in (stored, pd.concat([stored, feed[feed.arrived_at < cutoff]]))
    ]
    post_cutoff = get_latest_ratings(feed[feed.arrived_at >= cutoff])
    users, movies = train_matrices[1].cells(post_cutoff)
    holdout = post_cutoff[
        (users < 0) | (movies < 0) | ~train_matrices[1].rated[users, movies]
    ]
    store = AlsStore(spark, f"{output}/model")
    common_holdout = train_matrices[0].warm(holdout)
    for version, (row, matrix) in enumerate(
        zip(sorted(rows, reverse=True), train_matrices, strict=True)
    ):
        assert row[1:5] == (
            matrix.rated.sum(),
            len(holdout),
            len(matrix.warm(holdout)),
            len(common_holdout),
        )
        assert row.rmse == pytest.approx(
            Factors.of(matrix, store.load(version)).rmse(common_holdout)
        )
        assert row.is_serving == (row.model == winner)
    assert store.load().settings == good


def test_failure_before_promotion_leaves_incumbent_serving(
    spark, odd, output, monkeypatch
):
    def fail(*_):
        raise ConnectionError("the cluster went away")

    monkeypatch.setattr(als_models, "write_csv", fail)
    with pytest.raises(ConnectionError):
        als_models.model_promotion_job(
            spark, odd, output, settings=AlsSettings(1, 0.5, 2)
        )
    store = AlsStore(spark, f"{output}/model")
    assert (store.next_version(), store.serving_version()) == (2, 0)


def test_new_user_fold_in_is_idempotent(spark, source, output):
    for _ in range(2):
        new_users = als_models.als_fold_in_users(
            spark, source, output, settings=SHORT_FIT
        ).toPandas()
    existing = Dense(current(source))
    store = AlsStore(spark, output)
    merged = current(source, "merged")
    eligible = Dense(
        merged[
            ~merged.user_id.isin(existing.users) & merged.movie_id.isin(existing.movies)
        ]
    )
    movies = factor_matrix(store.load(0).movies.toPandas(), "movie_id", eligible.movies)
    expected = solve_ridge_rows(
        eligible.labels, eligible.rated, movies, SHORT_FIT.regularization
    )
    squared_errors = (eligible.labels - expected @ movies.T) ** 2

    new_users = new_users.sort_values("user_id")
    assert new_users.n_used.tolist() == eligible.rated.sum(axis=1).tolist()
    np.testing.assert_allclose(np.stack(new_users.factors), expected, atol=1e-9)
    np.testing.assert_allclose(
        new_users.fit_rmse,
        np.sqrt(squared_errors.mean(axis=1, where=eligible.rated)),
        atol=1e-9,
    )
    assert sorted(store.load().users.toPandas().user_id) == sorted(
        [*existing.users, *eligible.users]
    )
    np.testing.assert_array_equal(
        factor_matrix(store.load().movies.toPandas(), "movie_id", eligible.movies),
        movies,
    )


def test_warm_start_retraining_matches_fresh_fit_and_keeps_previous_version(
    spark, odd, output
):
    reference = converged(odd, "merged")
    store = AlsStore(spark, output)
    report = als_models.als_warm_retrain(spark, odd, output).collect()
    assert [row.method for row in report] == ["warm", "fresh"]
    for row in report:
        assert (row.n_ratings, row.n_users, row.n_movies) == (
            reference.matrix.rated.sum(),
            *reference.matrix.rated.shape,
        )
        assert row.objective == pytest.approx(reference.objective(), rel=0.001)
    assert store.load(0).users.count() == current(odd).user_id.nunique()
    assert Factors.of(reference.matrix, store.load(1)).objective() == pytest.approx(
        report[0].objective
    )


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(regularization=0)
