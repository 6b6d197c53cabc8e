"""End-to-end job tests, from input rating files to job output."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from reelwise.operators.hashing import MovieHasher
from reelwise.operators.matrix import RatingMatrix
from reelwise.plans import voting
from tests.brute_force import Dense, current, rmse

ALS_HEADER = ["NumIterations", "Regularization", "Rank", "RMSE"]


def share_bucket(spark, ratings, bucket_length: float, n_tables: int) -> np.ndarray:
    matrix = RatingMatrix(spark.createDataFrame(ratings))
    buckets = (
        MovieHasher.fit(matrix, bucket_length, n_tables)
        .buckets(matrix.ratings)
        .toPandas()
    )
    buckets = buckets.pivot(
        index="movie_id", columns="hash_table", values="bucket"
    ).to_numpy()
    return (buckets[:, None] == buckets).any(axis=2)


def test_lsh_vote_predictions_match_reference_per_rating(spark, odd):
    train = current(odd).query("bucket < 8000")
    matrix = Dense(train)
    is_neighbour = matrix.squared_distances() < 70**2
    actual = voting.lsh_vote_predictions(
        spark, odd, bucket_length=0.5, n_tables=2
    ).toPandas()
    predictions, n_voters = matrix.votes(
        actual, is_neighbour & share_bucket(spark, train, 0.5, 2)
    )
    assert (
        len(actual)
        == current(odd).query("bucket >= 8000").user_id.isin(matrix.users).sum()
    )
    assert (actual.prediction.tolist(), actual.n_voters.tolist()) == (
        predictions.tolist(),
        n_voters.tolist(),
    )
    assert n_voters.sum() < matrix.votes(actual, is_neighbour)[1].sum()
