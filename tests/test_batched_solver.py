"""Tests that the batched least-squares solver matches solving each problem individually."""

from __future__ import annotations

import numpy as np
import pytest

from reelwise.operators.als import Ridge
from reelwise.operators.shard import GroupedRatings


@pytest.mark.parametrize("rank", [1, 5, 20])
def test_batched_solve_is_exact_without_per_user_lapack_calls(monkeypatch, rank):
    rng = np.random.default_rng(0)
    solver = Ridge(rank, 0.05)
    counts = np.repeat([0, 1, 2, 3, 7, 8, 19, 45], 150)
    user_indices = np.repeat(np.arange(len(counts)), counts)
    movie_vectors = rng.normal(size=(60, solver.width))
    movie_indices = rng.integers(0, 60, len(user_indices))
    labels = rng.integers(0, 6, len(user_indices))
    expected = []
    for user, n_ratings in enumerate(counts):
        factors = movie_vectors[movie_indices[user_indices == user], :-1]
        normal_matrix = factors.T @ factors + solver.regularization * max(
            n_ratings, 1
        ) * np.eye(rank)
        expected.append(
            [
                *np.linalg.solve(
                    normal_matrix, factors.T @ labels[user_indices == user]
                ),
                n_ratings,
            ]
        )

    monkeypatch.delattr(np.linalg, "solve")
    grouped_ratings = GroupedRatings(user_indices, len(counts), movie_indices, labels)
    np.testing.assert_allclose(
        solver.apply(grouped_ratings, movie_vectors), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        solver.solve(solver.sums(grouped_ratings, movie_vectors)), expected, atol=1e-10
    )
