"""Tests for the SVD recommender against a dense reference decomposition."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelwise.plans import svd_models
from reelwise.sources.models import load_svd
from tests import made_up
from tests.brute_force import Dense, assert_top_n, current, factor_matrix, user_bucket
from tests.support import assert_ranked, read_parquet


def test_spectrum_matches_dense_svd(spark, source):
    matrix = Dense(current(source))
    singular_values, _ = matrix.svd(20)
    spectrum = (
        svd_models.svd_spectrum(spark, source).toPandas().sort_values("component")
    )
    assert spectrum.component.tolist() == list(range(1, 21))
    np.testing.assert_allclose(spectrum.singular_value, singular_values, rtol=1e-10)
    np.testing.assert_allclose(
        spectrum.energy,
        np.cumsum(singular_values**2) / (matrix.labels**2).sum(),
        rtol=1e-10,
    )


class TestStoredModel:
    @pytest.fixture(scope="class", params=["sample", "odd"])
    @staticmethod
    def fitted(request, spark, tmp_path_factory):
        """Fit and save an SVD model, then return the input directory, model directory and movie factors."""
        source = request.getfixturevalue(request.param)
        model_dir = str(tmp_path_factory.mktemp("svd") / "model")
        return (
            source,
            model_dir,
            svd_models.svd_movie_factors(spark, source, model_dir).toPandas(),
        )

    def test_movie_factors_match_sign_normalized_singular_vectors(self, spark, fitted):
        source, model_dir, factors = fitted
        matrix = Dense(current(source))
        singular_values, basis = matrix.svd(10)
        assert len(factors) == len(matrix.movies)
        actual = factor_matrix(factors, "movie_id", matrix.movies)
        np.testing.assert_allclose(actual, basis, atol=1e-8)
        assert not actual[~matrix.labels.any(axis=0)].any()
        np.testing.assert_allclose(
            load_svd(spark, model_dir).singular_values, singular_values, rtol=1e-10
        )

    def test_projects_existing_and_new_users(self, spark, fitted, output):
        source, model_dir, _ = fitted
        old = Dense(current(source))
        merged = Dense(current(source, "merged"))
        is_known = merged.movies.isin(old.movies)
        users = (
            svd_models.svd_user_factors(spark, source, output, model=model_dir)
            .toPandas()
            .sort_values("user_id")
        )
        assert users.user_id.tolist() == merged.users.tolist()
        assert users.n_used.tolist() == merged.rated[:, is_known].sum(axis=1).tolist()
        np.testing.assert_allclose(
            np.stack(users.factors),
            merged.labels[:, is_known] @ old.svd(10)[1],
            atol=1e-7,
        )

    def test_reasons_are_top_contributing_ratings(self, spark, fitted):
        source, model_dir, _ = fitted
        matrix = Dense(current(source))
        basis = matrix.svd(10)[1]
        reasons = svd_models.recommendation_reasons(
            spark, source, model=model_dir
        ).toPandas()
        reasons = reasons.sort_values(["user_id", "place", "reason_place"])
        recs = reasons[reasons.reason_place == 1]
        rec_idx = (reasons.reason_place == 1).cumsum().to_numpy() - 1
        user_idx, movie_idx = matrix.cells(recs)
        assert_top_n(
            matrix.reconstruction(10),
            matrix.rated,
            (user_idx, movie_idx),
            recs.score,
            10,
            1e-7,
        )
        cells = rec_idx, matrix.movies.get_indexer(reasons.reason_movie_id)
        contributions = matrix.labels[user_idx] * (basis[movie_idx] @ basis.T)
        assert_top_n(
            contributions, ~matrix.rated[user_idx], cells, reasons.contribution, 3, 1e-7
        )
        assert reasons.reason_label.tolist() == matrix.labels[user_idx][cells].tolist()
        assert (reasons.groupby(rec_idx).contribution.diff().dropna() <= 1e-9).all()

    def test_requests_are_scored_or_flagged_as_cold_start(self, spark, fitted):
        source, model_dir, _ = fitted
        matrix = Dense(current(source))
        requests = read_parquet(f"{source}/score_requests.parquet").drop_duplicates(
            "request_id"
        )
        results = svd_models.svd_score_requests(
            spark, source, model=model_dir
        ).toPandas()
        assert len(results) == len(requests)
        results = results.merge(requests, on="request_id")
        user_idx, movie_idx = matrix.cells(results)
        assert (
            results.status
            == np.select(
                [user_idx < 0, movie_idx < 0], ["cold_user", "cold_movie"], "scored"
            )
        ).all()
        expected = np.where(
            results.status == "scored",
            matrix.reconstruction(10)[user_idx, movie_idx],
            np.nan,
        )
        np.testing.assert_allclose(results.score, expected, atol=1e-7)

    def test_recommends_top_scoring_unrated_movies(self, spark, fitted):
        source, model_dir, _ = fitted
        matrix = Dense(current(source))
        recs = svd_models.svd_recommendations(spark, source, model=model_dir).toPandas()
        assert_ranked(recs, "user_id", "movie_id", "score")
        assert_top_n(
            matrix.reconstruction(10),
            matrix.rated,
            matrix.cells(recs),
            recs.score,
            10,
            1e-7,
        )


def test_leave_one_out_equals_zeroing_each_rating(spark, source):
    ratings = current(source)
    train = Dense(ratings[user_bucket(ratings) < 6400])
    expected = train.leave_one_out(
        ratings[user_bucket(ratings) >= 8000], train.svd(10)[1]
    )
    errors = svd_models.svd_leave_one_out_errors(spark, source).toPandas()
    joined = errors.merge(
        expected, on=["user_id", "movie_id", "label"], suffixes=("", "_expected")
    )
    assert len(joined) == len(errors) == len(expected)
    np.testing.assert_allclose(joined.prediction, joined.prediction_expected, atol=1e-7)
    np.testing.assert_allclose(
        joined.squared_error, (joined.label - joined.prediction) ** 2, atol=1e-9
    )


def test_similar_movies_have_highest_cosine_similarity(spark, source):
    matrix = Dense(current(source))
    singular_values, basis = matrix.svd(10)
    norms = np.linalg.norm(basis * singular_values, axis=1)
    is_nonzero = norms >= 1e-6
    movies = matrix.movies[is_nonzero]
    unit_vectors = (basis * singular_values)[is_nonzero] / norms[is_nonzero, None]
    neighbours = svd_models.svd_similar_movies(spark, source).toPandas()
    assert (
        neighbours.movie_id.isin(movies).all()
        and neighbours.neighbour_id.isin(movies).all()
    )
    cells = movies.get_indexer(neighbours.movie_id), movies.get_indexer(
        neighbours.neighbour_id
    )
    assert_ranked(neighbours, "movie_id", "neighbour_id", "cosine")
    assert_top_n(
        unit_vectors @ unit_vectors.T,
        np.eye(len(movies), dtype=bool),
        cells,
        neighbours.cosine,
        10,
        1e-7,
    )


def test_low_rank_matrix_yields_fewer_singular_vectors(spark, tmp_path):
    rows = [
        (user, movie, 1 + user % 2, 0)
        for user in range(1, 61)
        for movie in range(1 + user % 2, 81, 2)
    ]
    factors = svd_models.svd_movie_factors(
        spark, made_up.write_tables(tmp_path, ratings=rows)
    ).toPandas()
    matrix = Dense(
        pd.DataFrame(rows, columns=["user_id", "movie_id", "label", "rated_at"])
    )
    np.testing.assert_allclose(
        factor_matrix(factors, "movie_id", matrix.movies), matrix.svd(2)[1], atol=1e-9
    )


def test_finds_all_repeated_singular_values(spark, tmp_path):
    source = made_up.write_tables(
        tmp_path, ratings=[(n, n, 5 if n <= 15 else 2, 0) for n in range(1, 101)]
    )
    singular_values = [
        row.singular_value for row in svd_models.svd_spectrum(spark, source).collect()
    ]
    np.testing.assert_allclose(singular_values, [5] * 15 + [2] * 5)


def test_all_zero_labels_yield_no_singular_vectors(spark, tmp_path):
    source = made_up.write_tables(tmp_path, ratings=[(1, 1, 0, 0), (2, 2, 0, 0)])
    assert svd_models.svd_spectrum(spark, source).isEmpty()
    assert sorted(svd_models.svd_user_factors(spark, source).collect()) == [
        (1, 1, []),
        (2, 1, []),
    ]
    assert sorted(svd_models.svd_recommendations(spark, source).collect()) == [
        (1, 1, 2, 0.0),
        (2, 1, 1, 0.0),
    ]


def test_factors_match_when_catalogue_is_too_large_to_broadcast(
    spark, tmp_path, tighten
):
    tighten(ratings_per_shard=200, ratings_per_user=20, tile_cells=300)
    source = made_up.write_tables(
        tmp_path, ratings=[row for row in made_up.make_valid_ratings() if row[1] <= 30]
    )
    matrix = Dense(current(source))
    factors = svd_models.svd_movie_factors(spark, source, rank=3).toPandas()
    np.testing.assert_allclose(
        factor_matrix(factors, "movie_id", matrix.movies), matrix.svd(3)[1], atol=1e-8
    )
