"""Dense NumPy reference implementations of the recommenders, written for clarity rather than speed."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from tests.support import read_parquet

RATING_COLUMNS = ["user_id", "movie_id", "label", "rated_at"]


def get_latest_ratings(df: pd.DataFrame) -> pd.DataFrame:
    """Return the latest valid rating per user and movie with its split ``bucket``, breaking ties by highest label."""
    df = df[RATING_COLUMNS].dropna().astype("int64")
    valid = df[
        (df.user_id >= 1)
        & (df.movie_id >= 1)
        & df.label.between(0, 5)
        & (df.rated_at >= 0)
    ]
    latest = valid.sort_values(["rated_at", "label"]).drop_duplicates(
        RATING_COLUMNS[:2], keep="last"
    )
    buckets = [
        (5761 * user + 503 * movie) % 10000
        for user, movie in latest[RATING_COLUMNS[:2]].values.tolist()
    ]
    return (
        latest.assign(bucket=buckets)
        .astype({"label": "int32"})
        .sort_values(RATING_COLUMNS[:2], ignore_index=True)
    )


@cache
def current(source: str, of: str = "ratings") -> pd.DataFrame:
    """Load ``ratings``, ``merged`` (ratings plus the feed) or ``lines`` and apply `get_latest_ratings`."""
    if of == "lines":
        lines = read_parquet(f"{source}/rating_lines.parquet").raw_line
        well_formed = [
            line
            for line in lines
            if re.fullmatch("_".join(["-?[0-9]{1,18}"] * 4), line)
        ]
        return get_latest_ratings(
            pd.DataFrame(
                [list(map(int, line.split("_"))) for line in well_formed],
                columns=RATING_COLUMNS,
            )
        )
    tables = ["ratings", "rating_feed"] if of == "merged" else ["ratings"]
    return get_latest_ratings(
        pd.concat(
            [
                read_parquet(f"{source}/{table}.parquet")[RATING_COLUMNS]
                for table in tables
            ]
        )
    )


def user_bucket(ratings: pd.DataFrame) -> pd.Series:
    """Return the split bucket of each rating's user."""
    return ratings.user_id.map(lambda user: 5761 * int(user) % 10000)


def rmse(errors) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))


class Dense:
    """A dense user-by-movie utility matrix."""

    def __init__(self, ratings: pd.DataFrame):
        self.users = pd.Index(np.unique(ratings.user_id))
        self.movies = pd.Index(np.unique(ratings.movie_id))
        self.labels = np.zeros((len(self.users), len(self.movies)))
        self.rated = np.zeros(self.labels.shape, bool)
        self.labels[self.cells(ratings)], self.rated[self.cells(ratings)] = (
            ratings.label,
            True,
        )

    def cells(self, pairs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column index of each user-movie pair, with -1 for unknown ids."""
        return self.users.get_indexer(pairs.user_id), self.movies.get_indexer(
            pairs.movie_id
        )

    def warm(self, pairs: pd.DataFrame) -> pd.DataFrame:
        """Return the pairs whose user and movie are both in the matrix."""
        return pairs[pairs.user_id.isin(self.users) & pairs.movie_id.isin(self.movies)]

    def squared_distances(self) -> np.ndarray:
        """Return pairwise squared Euclidean distances between movies."""
        gram = self.labels.T @ self.labels
        return np.diag(gram)[:, None] + np.diag(gram) - 2 * gram

    def correlations(self) -> np.ndarray:
        """Return pairwise Pearson correlations between movies, with NaN for constant vectors and on the diagonal."""
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(
                np.eye(len(self.movies)), np.nan, np.corrcoef(self.labels.T)
            )

    def votes(
        self, pairs: pd.DataFrame, neighbour_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return predictions and voter counts for pairs with known users, given a movie-by-movie neighbour mask."""
        predictions, counts = [], []
        for user, movie in zip(*self.cells(pairs), strict=True):
            voters = self.rated[user] & neighbour_mask[movie] & (movie >= 0)
            predictions.append(
                np.floor(
                    self.labels[
                        user, voters if voters.any() else self.rated[user]
                    ].mean()
                )
            )
            counts.append(voters.sum())
        return np.array(predictions), np.array(counts)

    def svd(self, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top singular values and right singular vectors (as columns, largest-magnitude entry positive)."""
        _, singular_values, vt = np.linalg.svd(self.labels, full_matrices=False)
        rank = min(rank, np.count_nonzero(singular_values > 1e-6 * singular_values[0]))
        basis = vt[:rank].T
        return singular_values[:rank], basis * np.sign(
            basis[np.abs(basis).round(9).argmax(axis=0), np.arange(rank)]
        )

    def reconstruction(self, rank: int) -> np.ndarray:
        """Return the low-rank reconstruction: each user's vector projected onto the leading singular vectors."""
        _, basis = self.svd(rank)
        return self.labels @ basis @ basis.T

    def leave_one_out(self, held_out: pd.DataFrame, basis: np.ndarray) -> pd.DataFrame:
        """Predict each nonzero rating of the held-out users with that rating masked to 0."""
        rows = []
        for user, user_ratings in held_out.groupby("user_id"):
            columns = self.movies.get_indexer(user_ratings.movie_id)
            vector = np.zeros(len(self.movies))
            vector[columns[columns >= 0]] = user_ratings.label[columns >= 0]
            for movie, column, label in zip(
                user_ratings.movie_id, columns, user_ratings.label, strict=True
            ):
                masked_vector = np.where(np.arange(len(vector)) == column, 0, vector)
                rows.append(
                    (
                        user,
                        movie,
                        label,
                        masked_vector @ basis @ basis[column] if column >= 0 else 0.0,
                    )
                )
        return pd.DataFrame(
            rows, columns=["user_id", "movie_id", "label", "prediction"]
        ).query("label > 0")

    def als(
        self,
        regularization: float = 0.8,
        rank: int = 10,
        iterations: int = 40,
        initial_factors=None,
    ) -> Factors:
        """Fit factors by alternating least squares. The default number of iterations is enough to converge."""
        movie_factors = (
            np.random.default_rng(0).random((len(self.movies), rank))
            if initial_factors is None
            else initial_factors
        )
        user_factors = solve_ridge_rows(
            self.labels, self.rated, movie_factors, regularization
        )
        for _ in range(iterations):
            movie_factors = solve_ridge_rows(
                self.labels.T, self.rated.T, user_factors, regularization
            )
            user_factors = solve_ridge_rows(
                self.labels, self.rated, movie_factors, regularization
            )
        return Factors(self, user_factors, movie_factors, regularization)


def solve_ridge_rows(
    labels: np.ndarray,
    rated: np.ndarray,
    fixed_factors: np.ndarray,
    regularization: float,
) -> np.ndarray:
    """Solve a ridge regression for each row's factors, holding the column factors fixed."""
    row_factors = np.zeros((len(labels), fixed_factors.shape[1]))
    for row, mask in enumerate(rated):
        rated_factors = fixed_factors[mask]
        penalty = regularization * len(rated_factors) * np.eye(fixed_factors.shape[1])
        row_factors[row] = np.linalg.solve(
            rated_factors.T @ rated_factors + penalty,
            rated_factors.T @ labels[row, mask],
        )
    return row_factors


def factor_matrix(df: pd.DataFrame, id_col: str, ids: pd.Index) -> np.ndarray:
    """Stack the ``factors`` column into a matrix with rows in the order of ``ids``."""
    return np.stack(df.set_index(id_col).factors.loc[ids])


@dataclass
class Factors:
    """User and movie factors of a dense matrix."""

    matrix: Dense
    users: np.ndarray
    movies: np.ndarray
    regularization: float

    @classmethod
    def of(cls, matrix: Dense, model) -> Factors:
        """Collect the factors of a model fitted with Spark."""
        user_factors = factor_matrix(model.users.toPandas(), "user_id", matrix.users)
        movie_factors = factor_matrix(
            model.movies.toPandas(), "movie_id", matrix.movies
        )
        return cls(matrix, user_factors, movie_factors, model.settings.regularization)

    def predict(self, pairs: pd.DataFrame) -> np.ndarray:
        """Predict ratings as factor dot products. Each pair's user and movie must be in the matrix."""
        user_indices, movie_indices = self.matrix.cells(pairs)
        return (self.users[user_indices] * self.movies[movie_indices]).sum(axis=1)

    def rmse(self, ratings: pd.DataFrame) -> float:
        """Return the RMSE on ``ratings``, excluding cold-start users and movies."""
        warm_ratings = self.matrix.warm(ratings)
        return rmse(warm_ratings.label - self.predict(warm_ratings))

    def objective(self) -> float:
        """Return the mean regularized loss per rating."""
        squared_norms = (self.users**2).sum(axis=1)[:, None] + (self.movies**2).sum(
            axis=1
        )
        losses = (
            self.matrix.labels - self.users @ self.movies.T
        ) ** 2 + self.regularization * squared_norms
        return float(losses[self.matrix.rated].mean())


def assert_top_n(
    scores: np.ndarray,
    excluded: np.ndarray,
    cells: tuple,
    actual_scores,
    n: int,
    tolerance: float,
) -> None:
    """Assert that ``cells`` are each row's top ``n`` non-excluded entries and that their scores match."""
    assert not excluded[cells].any()
    np.testing.assert_allclose(actual_scores, scores[cells], atol=tolerance)
    assert (
        np.bincount(cells[0], minlength=len(scores))
        == np.minimum(n, (~excluded).sum(axis=1))
    ).all()
    unselected_scores = np.where(excluded, -np.inf, scores)
    unselected_scores[cells] = -np.inf
    assert (scores[cells] >= unselected_scores.max(axis=1)[cells[0]] - tolerance).all()
