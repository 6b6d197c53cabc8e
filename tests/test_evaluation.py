"""Check model comparisons, blending, confidence intervals and regression against dense reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from reelwise.operators import als, evaluation
from reelwise.plans import comparison, feature_sets, inputs, voting
from reelwise.plans.inputs_sql import LATEST, correlation_features_cte, movie_pairs_cte
from reelwise.plans.voting_sql import NEIGHBOUR_RECOMMENDATIONS, VOTE_PREDICTIONS
from tests.brute_force import Dense, Factors, current, rmse
from tests.support import read_parquet, read_report, run_sql


def fit_reference_predictors(train: Dense):
    is_neighbour = train.squared_distances() < 70**2
    reconstruction = train.reconstruction(10)
    factors = train.als()
    return lambda pairs: [
        train.votes(pairs, is_neighbour)[0],
        reconstruction[train.cells(pairs)],
        factors.predict(pairs),
    ]


def test_same_holdout_comparison(spark, sample, output):
    train = Dense(current(sample).query("bucket < 8000"))
    test = train.warm(current(sample).query("bucket >= 8000"))
    vote_rmse, svd_rmse, als_rmse = (
        rmse(test.label - prediction)
        for prediction in fit_reference_predictors(train)(test)
    )
    row = comparison.same_holdout_comparison(spark, sample, output).first()
    assert row[:3] == pytest.approx((len(test), vote_rmse, svd_rmse), rel=1e-8)
    assert row.als_rmse == pytest.approx(als_rmse, rel=0.02)
    assert read_report(output)[0] == ["n_scored", "vote_rmse", "svd_rmse", "als_rmse"]


def test_blend_is_the_least_squares_fit_on_validation(spark, odd):
    ratings = current(odd)
    train = Dense(ratings.query("bucket < 6400"))
    validation, test = (
        train.warm(ratings.query(predicate))
        for predicate in ("6400 <= bucket < 8000", "bucket >= 8000")
    )
    predict = fit_reference_predictors(train)
    x_validation, x_test = (
        np.column_stack([*predict(subset), np.ones(len(subset))])
        for subset in (validation, test)
    )
    weights = np.linalg.lstsq(x_validation, validation.label, rcond=None)[0]

    report = comparison.blend_recommenders(spark, odd).toPandas()
    assert report.predictor.tolist() == ["vote", "svd", "als", "blend"]
    assert (set(report.n_validation), set(report.n_test)) == (
        {len(validation)},
        {len(test)},
    )
    np.testing.assert_allclose(report.weight, weights, atol=0.05)
    expected = [
        rmse(test.label - prediction)
        for prediction in (*x_test.T[:3], x_test @ weights)
    ]
    np.testing.assert_allclose(report.test_rmse, expected, rtol=0.02)
    assert report.validation_rmse.iloc[-1] <= min(
        *report.validation_rmse, validation.label.std(ddof=0)
    )


def test_paired_comparison(spark, odd):
    train = Dense(current(odd).query("bucket < 8000"))
    test = train.warm(current(odd).query("bucket >= 8000"))
    predictions = dict(
        zip(comparison.APPROACHES, fit_reference_predictors(train)(test), strict=True)
    )
    report = comparison.paired_comparison(spark, odd).collect()
    assert {row[:2] for row in report} == {
        ("vote", "svd"),
        ("vote", "als"),
        ("svd", "als"),
    }
    for method_a, method_b, *metrics in report:
        differences = (test.label - predictions[method_a]) ** 2 - (
            test.label - predictions[method_b]
        ) ** 2
        by_user = differences.groupby(test.user_id).sum()
        centred = (differences - differences.mean()).groupby(test.user_id).sum()
        standard_error = np.sqrt(
            (centred**2).sum() * len(by_user) / (len(by_user) - 1)
        ) / len(test)
        expected = [
            len(by_user),
            (by_user < 0).sum(),
            (by_user > 0).sum(),
            differences.mean(),
            standard_error,
        ]
        assert metrics == pytest.approx(
            expected, rel=0.05 if method_b == "als" else 1e-8
        )


def test_error_by_popularity(spark, odd):
    train = Dense(current(odd).query("bucket < 8000"))
    test = train.warm(current(odd).query("bucket >= 8000"))
    popularity_bins = 2 ** np.floor(
        np.log2(train.rated.sum(axis=0)[train.cells(test)[1]])
    )
    predict = fit_reference_predictors(train)
    report = comparison.error_by_popularity(spark, odd).collect()
    assert {row.ratings_from for row in report} == set(popularity_bins)
    for ratings_from, n_scored, *errors in report:
        subset = test[popularity_bins == ratings_from]
        assert n_scored == len(subset)
        assert errors == pytest.approx(
            [rmse(subset.label - prediction) for prediction in predict(subset)],
            rel=0.02,
        )


def test_coverage_metrics_match_recommendations(spark, odd):
    report = {
        row.method: row
        for row in comparison.recommendation_coverage(spark, odd).collect()
    }
    recs = run_sql(NEIGHBOUR_RECOMMENDATIONS, odd).to_pandas()
    popularity = current(odd).movie_id.value_counts()
    shares = recs.movie_id.value_counts(normalize=True)
    diversity = np.exp(-(shares * np.log(shares)).sum())
    coverage = len(shares) / len(popularity)
    expected = (
        recs.user_id.nunique(),
        len(shares),
        coverage,
        diversity,
        recs.movie_id.map(popularity).mean(),
    )
    assert report["neighbours"][1:] == pytest.approx(expected)
    matrix = Dense(current(odd))
    factors = Factors.of(
        matrix, als.fit(inputs.read_matrix(spark, odd), als.DEFAULT_SETTINGS)
    )
    for method, scores in (
        ("svd", matrix.reconstruction(10)),
        ("als", factors.users @ factors.movies.T),
    ):
        top_indices = np.argsort(
            np.where(matrix.rated, np.inf, -scores.round(9)), axis=1, kind="stable"
        )[:, :10].ravel()
        shares = np.unique(top_indices, return_counts=True)[1] / len(top_indices)
        diversity = np.exp(-shares @ np.log(shares))
        coverage = len(shares) / len(popularity)
        expected = (
            len(matrix.users),
            len(shares),
            coverage,
            diversity,
            matrix.rated.sum(axis=0)[top_indices].mean(),
        )
        assert report[method][1:] == pytest.approx(expected)


def test_ranking_quality(spark, source):
    train = Dense(current(source).query("bucket < 8000"))
    relevant = current(source).query("bucket >= 8000 and label >= 4")
    relevant = (
        relevant[relevant.user_id.isin(train.users)]
        .groupby("user_id")
        .movie_id.agg(set)
    )
    scores = {
        "popular": np.broadcast_to(train.rated.sum(axis=0), train.rated.shape),
        "svd": train.reconstruction(10),
    }
    report = comparison.ranking_quality(spark, source).collect()
    assert {row.method for row in report} == set(scores)
    for method, *metrics in report:
        sort_keys = np.where(train.rated, np.inf, -scores[method].round(9))[
            train.users.get_indexer(relevant.index)
        ]
        recs = train.movies.to_numpy()[
            np.argsort(sort_keys, axis=1, kind="stable")[:, :10]
        ]
        hits = np.array(
            [
                len(relevant_ids & set(rec_ids))
                for relevant_ids, rec_ids in zip(relevant, recs, strict=True)
            ]
        )
        expected = [
            len(relevant),
            hits.mean() / 10,
            np.mean(hits / relevant.map(len)),
            np.mean(hits > 0),
        ]
        assert metrics == pytest.approx(expected)


def test_confidence_interval_matches_reference_bootstrap(spark, source):
    user_errors = (
        run_sql(VOTE_PREDICTIONS, source)
        .to_pandas()
        .groupby("user_id")
        .squared_error.agg(["size", "sum"])
    )
    counts, sums = user_errors.to_numpy().T
    resamples = np.random.default_rng(0).integers(
        len(user_errors), size=(10_000, len(user_errors))
    )
    low, high = np.percentile(
        np.sqrt(sums[resamples].sum(axis=1) / counts[resamples].sum(axis=1)),
        [2.5, 97.5],
    )
    row = voting.rmse_confidence_interval(spark, source).first()
    assert row[:3] == pytest.approx(
        (len(user_errors), counts.sum(), np.sqrt(sums.sum() / counts.sum()))
    )
    assert row[3:] == pytest.approx((low, high), abs=0.1 * (high - low))


def test_bootstrap_bounds_for_two_users_equal_per_user_rmse(spark):
    predictions = spark.createDataFrame(
        [(1, 5, 4), (1, 3, 4), (2, 1, 4)], "user_id bigint, label int, prediction int"
    )
    assert evaluation.bootstrap_rmse(predictions, 0.95, 500, seed=1).first()[3:] == (
        1.0,
        3.0,
    )


def test_feature_regression_is_ordinary_least_squares(spark, source, output):
    query = f"WITH {LATEST}, {movie_pairs_cte('latest')}, {correlation_features_cte('latest', 'latest')} FROM examples"
    examples = run_sql(query, source).to_pandas()
    features = np.stack(examples.features)
    labels = examples.label.to_numpy()
    split = np.select(
        [examples.bucket < 6400, examples.bucket < 8000],
        ["train", "validation"],
        "test",
    )
    x_mean = features[split == "train"].mean(axis=0)
    y_mean = labels[split == "train"].mean()
    weights = np.linalg.lstsq(
        features[split == "train"] - x_mean,
        labels[split == "train"] - y_mean,
        rcond=1e-10,
    )[0]
    residuals = labels - y_mean - (features - x_mean) @ weights

    report = feature_sets.feature_regression(spark, source, output).collect()
    assert {row.split for row in report} == set(split)
    for split_name, *metrics in report:
        mask = split == split_name
        assert metrics == pytest.approx(
            [mask.sum(), rmse(residuals[mask]), rmse(labels[mask] - y_mean)]
        )
    (model,) = read_parquet(f"{output}/model").itertuples()
    np.testing.assert_allclose(
        [model.intercept, *model.weights],
        [y_mean - x_mean @ weights, *weights],
        atol=1e-8,
    )
