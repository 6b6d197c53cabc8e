"""Check exact (non-approximate) jobs against pandas and NumPy results computed without the library's SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import Dense, current, rmse
from tests.support import read_parquet

SIDES = ("user", "movie")


def split(source: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    return current(source).query("bucket < 8000"), current(source).query(
        "bucket >= 8000"
    )


def top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` highest non-NaN scores, breaking ties by lowest index."""
    return np.argsort(-scores.round(9), kind="stable")[
        : min(n, np.count_nonzero(~np.isnan(scores)))
    ]


def votes(
    train: pd.DataFrame, targets: pd.DataFrame, threshold: int = 70
) -> pd.DataFrame:
    matrix, rows = Dense(train), []
    is_neighbour = matrix.squared_distances() < threshold**2
    targets = targets[targets.user_id.isin(train.user_id)]
    for user, movie in zip(*matrix.cells(targets), strict=True):
        voters = matrix.rated[user] & is_neighbour[movie] & (movie >= 0)
        mean = matrix.labels[
            user, voters if voters.any() else matrix.rated[user]
        ].mean()
        rows.append((voters.any(), mean, matrix.rated[user].sum()))
    predictions = targets.reset_index(drop=True).join(
        pd.DataFrame(rows, columns=["voted", "unrounded", "n_history"])
    )
    return predictions.assign(error=predictions.label - np.floor(predictions.unrounded))


def unknown_ids(source):
    ratings = read_parquet(f"{source}/ratings.parquet")
    for side, table in zip(SIDES, ("user_profiles", "movies"), strict=True):
        known_ids = set(read_parquet(f"{source}/{table}.parquet")[f"{side}_id"])
        for entity_id, n_rows in ratings[f"{side}_id"].value_counts().items():
            if entity_id not in known_ids:
                yield side, entity_id, n_rows, not 1 <= entity_id <= max(known_ids)


def utility_matrix_profile(source):
    ratings = current(source)
    shape = ratings.user_id.nunique(), ratings.movie_id.nunique()
    max_ids = ratings.user_id.max(), ratings.movie_id.max()
    yield len(ratings), (ratings.label == 0).sum(), *shape, *max_ids, len(
        ratings
    ) / np.prod(shape), ratings.label.mean()


def activity_histogram(source):
    for side in SIDES:
        rating_counts = current(source)[f"{side}_id"].value_counts()
        for bin_start, counts in rating_counts.groupby(
            2 ** np.log2(rating_counts).astype(int)
        ):
            yield side, bin_start, len(counts), counts.sum(), counts.max(), (
                counts * (counts - 1)
            ).sum()


def movie_rating_stats(source):
    titles = read_parquet(f"{source}/movies.parquet").set_index("movie_id").title
    ratings = current(source)
    for movie in {*titles.index, *ratings.movie_id}:
        labels = ratings.label[ratings.movie_id == movie].to_numpy()
        counts = np.bincount(labels, minlength=6).tolist()
        mean = labels.mean() if len(labels) else None
        yield movie, titles.dropna().get(movie), len(
            labels
        ), counts, mean, np.linalg.norm(labels)


def user_vectors(source):
    for user, group in current(source).groupby("user_id"):
        yield user, current(source).movie_id.max(), (
            group.movie_id - 1
        ).tolist(), group.label.tolist()


def movie_vectors(source):
    ratings = current(source)
    for (movie, block), group in ratings.groupby(
        ["movie_id", (ratings.user_id - 1) // 65536]
    ):
        yield movie, block, ratings.user_id.max(), (
            group.user_id - 1
        ).tolist(), group.label.tolist()


def sparse_matrix_export(source):
    matrix = Dense(current(source))
    for side, ids, axes in (
        ("user", matrix.users, (0, 1)),
        ("movie", matrix.movies, (1, 0)),
    ):
        labels = matrix.labels.transpose(axes)
        rated = matrix.rated.transpose(axes)
        for i, entity_id in enumerate(ids):
            yield side, entity_id, i, rated.shape[1], np.flatnonzero(
                rated[i]
            ).tolist(), labels[i, rated[i]].tolist()


def split_by_recency(source):
    for user, group in (
        current(source).sort_values(["rated_at", "movie_id"]).groupby("user_id")
    ):
        split_names = (
            ["train"] * (len(group) - 2) + ["validation", "test"]
            if len(group) > 2
            else ["train"] * len(group)
        )
        yield from zip(
            [user] * len(group), group.movie_id, group.label, split_names, strict=True
        )


def kfold_sizes(source):
    train, _ = split(source)
    for fold in range(10):
        held_out = train[train.bucket % 10 == fold]
        matrix = Dense(train[train.bucket % 10 != fold])
        yield fold, len(held_out), matrix.rated.sum(), len(matrix.users), len(
            matrix.movies
        ), len(matrix.warm(held_out))


def cold_start_report(source):
    train, test = split(source)
    category_codes = 2 * test.user_id.isin(train.user_id) + test.movie_id.isin(
        train.movie_id
    )
    for code, category in enumerate(["cold_both", "cold_user", "cold_movie", "warm"]):
        subset = test[category_codes == code]
        mean = subset.label.mean() if len(subset) else None
        yield category, len(
            subset
        ), subset.user_id.nunique(), subset.movie_id.nunique(), mean, len(subset) / len(
            test
        )


def holdout_histories(source):
    train, test = split(source)
    for user in set(train.user_id) & set(test.user_id):
        histories = train[train.user_id == user], test[test.user_id == user]
        yield user, *(
            history[column].tolist()
            for history in histories
            for column in ("movie_id", "label")
        )


def nearest_movies(source):
    matrix = Dense(current(source))
    distances = np.where(np.eye(len(matrix.movies)), np.nan, matrix.squared_distances())
    for movie, row in zip(matrix.movies, distances, strict=True):
        yield from (
            (movie, rank, matrix.movies[i], row[i])
            for rank, i in enumerate(top_n_indices(-row, 10), 1)
        )


def top_correlated_movies(source):
    matrix = Dense(current(source))
    for movie, correlations in zip(matrix.movies, matrix.correlations(), strict=True):
        top_indices = top_n_indices(
            np.where(correlations > 1e-12, correlations, np.nan), 20
        )
        yield from (
            (movie, rank, matrix.movies[i], correlations[i])
            for rank, i in enumerate(top_indices, 1)
        )


def neighbour_recommendations(source):
    matrix = Dense(current(source))
    weights = np.zeros((len(matrix.movies), len(matrix.movies)))
    for movie, _, neighbour, correlation in top_correlated_movies(source):
        weights[matrix.movies.get_loc(movie), matrix.movies.get_loc(neighbour)] = (
            correlation
        )
    for user, rated, scores in zip(
        matrix.users, matrix.rated, matrix.labels @ weights, strict=True
    ):
        top_indices = top_n_indices(np.where(~rated & (scores > 0), scores, np.nan), 10)
        yield from (
            (user, rank, matrix.movies[i], scores[i])
            for rank, i in enumerate(top_indices, 1)
        )


def vote_threshold_sweep(source):
    train, validation = map(
        current(source).query, ("bucket < 6400", "6400 <= bucket < 8000")
    )
    results = {
        threshold: votes(train, validation, threshold)
        for threshold in (280, 140, 70, 35, 20)
    }
    best_threshold = min(results, key=lambda threshold: rmse(results[threshold].error))
    for threshold, df in results.items():
        yield threshold, len(df), df.voted.sum(), rmse(df.error), rmse(
            df.label - df.unrounded
        ), threshold == best_threshold


def vote_error_by_genre(source):
    raw_genres = (
        read_parquet(f"{source}/movies.parquet").set_index("movie_id").genres.dropna()
    )
    genres = {
        movie: {name.strip(" ").lower() for name in names if name} - {""}
        for movie, names in raw_genres.items()
    }
    predictions = votes(*split(source))
    predictions["genre"] = [
        list(genres.get(movie) or ["(none)"]) for movie in predictions.movie_id
    ]
    for genre, group in predictions.explode("genre").groupby("genre"):
        yield genre, len(group), group.voted.sum(), rmse(group.error)


def vote_error_by_audience(source):
    age_bands = (
        read_parquet(f"{source}/user_profiles.parquet")
        .set_index("user_id")
        .age_band.dropna()
    )
    predictions = votes(*split(source))
    predictions["band"] = [
        age_bands.get(user) or "unknown" for user in predictions.user_id
    ]
    predictions["history"] = [
        max(start for start in (1, 5, 20, 150) if start <= n)
        for n in predictions.n_history
    ]
    for key, group in predictions.groupby(["band", "history"]):
        yield *key, group.user_id.nunique(), len(group), rmse(group.error)


def correlated_history(train: pd.DataFrame, targets: pd.DataFrame):
    """Yield ``(target, labels, correlations)`` for each target whose user is in the training set.

    ``labels`` holds the user's ratings, and ``correlations`` each rated movie's correlation with the target movie.
    """
    matrix = Dense(train)
    targets = targets[targets.user_id.isin(train.user_id)]
    correlations = matrix.correlations()
    for target, user, movie in zip(
        targets.itertuples(), *matrix.cells(targets), strict=True
    ):
        yield target, matrix.labels[user], np.where(
            matrix.rated[user] & (movie >= 0), correlations[movie], np.nan
        )


def pearson_knn_predictions(source):
    train, test = split(source)
    user_means = train.groupby("user_id").label.mean()
    for target, labels, weights in correlated_history(train, test):
        top_indices = top_n_indices(np.where(weights > 1e-12, weights, np.nan), 150)
        prediction = (
            np.average(labels[top_indices], weights=weights[top_indices])
            if len(top_indices)
            else user_means[target.user_id]
        )
        yield target.user_id, target.movie_id, target.label, len(
            top_indices
        ), prediction


def holdout_pearson_features(source):
    for target, labels, correlations in correlated_history(
        split(source)[0], current(source)
    ):
        if len(top_indices := top_n_indices(correlations, 150)) == 150:
            split_name = "train" if target.bucket < 8000 else "test"
            yield target.user_id, target.movie_id, split_name, target.label, labels[
                top_indices
            ].tolist()


def baseline_rmse(source):
    train, test = split(source)
    by_user, by_movie = (
        test[f"{side}_id"].map(train.groupby(f"{side}_id").label.mean())
        for side in SIDES
    )
    global_mean = pd.Series(train.label.mean(), test.index)
    baselines = {
        "global_mean": global_mean,
        "movie_mean": by_movie,
        "user_mean": by_user,
        "user_mean_floor": by_user // 1,
    }
    for name, predictions in baselines.items():
        errors = test.label - predictions.fillna(global_mean)
        yield name, len(test), predictions.isna().sum(), rmse(
            errors
        ), errors.abs().mean()


def bias_baseline(source):
    train, test = split(source)
    matrix, mean = Dense(train), train.label.mean()
    user_bias = np.zeros(len(matrix.users))
    for _ in range(10):
        movie_bias = (matrix.rated * (matrix.labels - mean - user_bias[:, None])).sum(
            0
        ) / (matrix.rated.sum(0) + 5)
        user_bias = (matrix.rated * (matrix.labels - mean - movie_bias)).sum(1) / (
            matrix.rated.sum(1) + 5
        )
    users, movies = matrix.cells(test)
    predictions = (
        mean + np.append(user_bias, 0)[users] + np.append(movie_bias, 0)[movies]
    )
    yield from zip(test.user_id, test.movie_id, test.label, predictions, strict=True)


def rolling_backtest(source):
    ratings = current(source).assign(period=current(source).rated_at // 7_776_000)
    for period, test in list(ratings.groupby("period"))[1:]:
        train = ratings[ratings.period < period]
        means = [
            test[f"{side}_id"].map(train.groupby(f"{side}_id").label.mean())
            for side in SIDES
        ]
        errors = [rmse(test.label - mean.fillna(train.label.mean())) for mean in means]
        yield period, len(test), *(mean.isna().sum() for mean in means), *errors


EXPECTED = {
    function.__name__: function
    for function in (
        *(unknown_ids, utility_matrix_profile, activity_histogram, movie_rating_stats),
        *(user_vectors, movie_vectors, sparse_matrix_export),
        *(split_by_recency, kfold_sizes, cold_start_report, holdout_histories),
        *(nearest_movies, top_correlated_movies, neighbour_recommendations),
        *(vote_threshold_sweep, vote_error_by_genre, vote_error_by_audience),
        *(
            pearson_knn_predictions,
            holdout_pearson_features,
            baseline_rmse,
            bias_baseline,
            rolling_backtest,
        ),
    )
}


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_the_expected_values(request, job_result, name, folder):
    expected = sorted(EXPECTED[name](request.getfixturevalue(folder)))
    actual = sorted(tuple(row.values()) for row in job_result(name, folder).to_pylist())
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == tuple(
            pytest.approx(x, abs=1e-9) if isinstance(x, float) else x
            for x in expected_row
        )
