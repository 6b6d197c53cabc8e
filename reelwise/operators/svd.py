"""Truncated singular value decomposition (SVD) of the utility matrix, and SVD-based predictions.

The right singular vectors are eigenvectors of ``A^T A``, computed with a block Krylov method that never
materializes that matrix. Each pass over `UserShards` multiplies it by a block of trial vectors and extends
the search subspace with the residuals of the current Ritz vectors. By contrast, MLlib's ``computeSVD`` needs
one pass per vector, consecutive 32-bit movie indices, and enough memory for all factors on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    posexplode,
    row_number,
    signum,
    struct,
)

from reelwise.functions import metrics
from reelwise.functions.randomness import DEFAULT_SEED, gaussian_vector
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_vectors import MovieVectors, movie_vectors
from reelwise.operators.partitioning import join_lookup
from reelwise.operators.shard import UpdateRule, GroupedRatings
from reelwise.operators.user_shards import UserShards
from reelwise.sources.folders import materialize

DEFAULT_RANK = 10

# Default ranks (numbers of latent factors) for grid search.
GRID_RANKS = (3, 5, 10, 20)

# Singular values below this fraction of the largest are treated as 0.
RANK_TOLERANCE = 1e-6

# Each block is oversampled by this many vectors to speed up convergence of the trailing requested ones.
# Once the subspace reaches _BLOCKS_BEFORE_RESTART blocks, it restarts from the leading half of its Ritz vectors.
_OVERSAMPLING_VECTORS = 14
_BLOCKS_BEFORE_RESTART = 10
_MAX_PASSES = 500

# A vector has converged once its residual norm is within this fraction of its eigenvalue, or is down to
# rounding noise, which is measured relative to the largest eigenvalue.
_RESIDUAL_TOLERANCE = 1e-10
_NOISE_TOLERANCE = 1e-13

# A direction is linearly independent of the subspace if it retains this fraction of its squared norm
# after orthogonalization.
_INDEPENDENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class SvdModel:
    """Singular values in descending order, and right singular vectors as ``(movie_id, factors)`` rows."""

    singular_values: tuple[float, ...]
    movies: DataFrame

    @property
    def rank(self) -> int:
        """Number of singular vectors; fewer than requested if the matrix has lower rank."""
        return len(self.singular_values)

    def truncated(self, rank: int) -> SvdModel:
        """Return the model truncated to its leading ``rank`` singular vectors."""
        return SvdModel(
            self.singular_values[:rank],
            self.movies.withColumn("factors", F.slice("factors", 1, rank)),
        )

    def _with_movie_factors(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.movies.toDF("movie_id", "movie_factors"), "movie_id", how)

    def project(self, ratings: DataFrame) -> DataFrame:
        """Project each user's label vector onto the basis, returning ``(user_id, n_used, factors)``.

        ``n_used`` counts the user's ratings of movies in the model. Other ratings are ignored.
        """
        sums = [
            coalesce(F.sum(col("label") * col("movie_factors")[i]), lit(0.0))
            for i in range(self.rank)
        ]
        return (
            self._with_movie_factors(ratings, "left")
            .groupBy("user_id")
            .agg(
                count("movie_factors").alias("n_used"),
                array(*sums).cast("array<double>").alias("factors"),
            )
        )

    def _user_factors(self, ratings: DataFrame) -> DataFrame:
        return self.project(ratings).select(
            "user_id", col("factors").alias("user_factors")
        )

    def reconstruct(self, ratings: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``pairs``, computed from each user's projected ``ratings``.

        Pairs whose user has no ratings or whose movie is unknown are dropped.
        """
        joined = self._with_movie_factors(
            join_lookup(pairs, self._user_factors(ratings), "user_id"), "inner"
        )
        prediction = metrics.dot("user_factors", "movie_factors", self.rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def reasons(
        self, ratings: DataFrame, recommendations: DataFrame, k: int
    ) -> DataFrame:
        """Return the user's top ``k`` contributing ratings for each ``(user_id, place, movie_id, score)`` row.

        A rating's ``contribution`` is its label times the dot product of the two movies' factors. Each user's
        recommendation list is short, so it is joined onto their ratings, which are never collected into a list.
        """
        entry = struct(
            "place", "movie_id", "score", col("movie_factors").alias("listed_factors")
        )
        user_recs = (
            self._with_movie_factors(recommendations, "inner")
            .groupBy("user_id")
            .agg(collect_list(entry).alias("entries"))
        )
        rated_movies = self._with_movie_factors(ratings, "inner")
        rated_movies = rated_movies.withColumnsRenamed(
            {"movie_id": "reason_movie_id", "label": "reason_label"}
        )
        contribution = col("reason_label") * metrics.dot(
            "movie_factors", "listed_factors", self.rank
        )
        pairs = join_lookup(rated_movies, user_recs, "user_id").select(
            *rated_movies.columns, inline("entries")
        )
        pairs = pairs.withColumn(
            "contribution", metrics.zero_if_negligible(contribution)
        )
        rank_window = Window.partitionBy("user_id", "place").orderBy(
            metrics.round_score(col("contribution")).desc(), "reason_movie_id"
        )
        top_k_df = pairs.withColumn(
            "reason_place", row_number().over(rank_window)
        ).where(col("reason_place") <= k)
        return top_k_df.select(
            *recommendations.columns,
            "reason_place",
            "reason_movie_id",
            "reason_label",
            "contribution",
        )

    def leave_one_out(self, ratings: DataFrame, ranks: Sequence[int]) -> DataFrame:
        """Predict each nonzero rating from the same user's other ratings, once per ``rank``.

        Holding out a rating subtracts ``label * v`` from the user's projection ``z``, where ``v`` is the
        movie's factor vector. The prediction is therefore ``dot(v, z - label * v)``, which needs one
        projection per user instead of one per rating. The prediction for an unknown movie is 0.
        """
        joined = join_lookup(
            ratings.where(col("label") != 0), self._user_factors(ratings), "user_id"
        )
        movie_factors = col("movie_factors")
        user_factors = col("user_factors")
        terms = [
            movie_factors[i] * (user_factors[i] - col("label") * movie_factors[i])
            for i in range(self.rank)
        ]
        totals = self._with_movie_factors(joined, "left").select(
            *ratings.columns,
            *[sum(terms[:rank], lit(0.0)).alias(f"total_{rank}") for rank in ranks],
        )

        def build_prediction_struct(rank: int) -> Column:
            prediction = coalesce(
                metrics.zero_if_negligible(col(f"total_{rank}")), lit(0.0)
            )
            return struct(lit(rank).alias("rank"), prediction.alias("prediction"))

        return totals.select(
            *ratings.columns, inline(array(*map(build_prediction_struct, ranks)))
        )


def _multiply_vectors(vectors: MovieVectors, weights: np.ndarray) -> MovieVectors:
    return vectors.map(lambda rows: rows @ weights)


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return weights that orthonormalize columns with this Gram matrix, dropping linearly dependent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > _INDEPENDENCE_TOLERANCE * eigenvalues.max(
        initial=1.0
    )
    return eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])


class _MatrixProduct(UpdateRule):
    """Multiplication by the utility matrix. Applying it from movies to users and back multiplies by ``A^T A``."""

    def __init__(self, width: int):
        self.width = self.sum_width = width

    def sums(
        self, grouped_ratings: GroupedRatings, input_vectors: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros((len(grouped_ratings.sizes), self.width))
        for group_indices, vectors, labels in grouped_ratings.gather(input_vectors):
            sums[group_indices] = (labels[:, None, :] @ vectors)[:, 0]
        return sums


def _compute_leading_eigenvectors(
    matrix: RatingMatrix, shards: UserShards, rank: int
) -> tuple[np.ndarray, MovieVectors]:
    """Return up to ``rank`` nonzero eigenvalues of ``A^T A`` in descending order, with their eigenvectors.

    ``subspace`` interleaves the basis vectors (even columns) with their images under ``A^T A`` (odd columns).
    The basis only needs to be approximately orthonormal, since its Gram matrix is computed with the projection.
    """
    block_size = rank + _OVERSAMPLING_VECTORS
    restart_size = _BLOCKS_BEFORE_RESTART * block_size

    def interleave_images(vectors: MovieVectors) -> MovieVectors:
        column_order = np.arange(2 * vectors.width).reshape(2, -1).T.ravel()
        return vectors.beside(
            shards.step(vectors, [_MatrixProduct(vectors.width)])
        ).map(lambda rows: rows[:, column_order])

    initial = matrix.movies.select(
        "movie_id",
        gaussian_vector(DEFAULT_SEED, block_size, "movie_id").alias("vector"),
    )
    initial = movie_vectors(
        initial, matrix.n_movies, block_size, max_width=2 * (restart_size + block_size)
    )
    subspace = interleave_images(
        _multiply_vectors(initial, _compute_whitening_matrix(initial.inner(initial)))
    ).settled(initial)
    for _ in range(_MAX_PASSES):
        basis = subspace.map(lambda rows: np.ascontiguousarray(rows[:, ::2]))
        inner_products = basis.inner(subspace)
        whitening = _compute_whitening_matrix(inner_products[:, ::2])
        projected = whitening.T @ inner_products[:, 1::2] @ whitening
        eigenvalues, rotation = np.linalg.eigh((projected + projected.T) / 2)
        eigenvalues = eigenvalues[::-1][:block_size]
        rotation = whitening @ rotation[:, ::-1]
        ritz_coeffs = rotation[:, :block_size]
        residuals = _multiply_vectors(
            subspace,
            np.kron(ritz_coeffs, [[0], [1]])
            - np.kron(ritz_coeffs * eigenvalues, [[1], [0]]),
        )
        gram, cross_gram = np.split(
            residuals.inner(residuals.beside(basis)), [len(eigenvalues)], axis=1
        )
        residual_norms = np.sqrt(np.diag(gram))
        unconverged = (
            residual_norms
            > _RESIDUAL_TOLERANCE * np.abs(eigenvalues)
            + _NOISE_TOLERANCE * eigenvalues[0]
        )
        if not unconverged[:rank].any():
            n_nonzero = np.count_nonzero(
                eigenvalues[:rank] > RANK_TOLERANCE**2 * eigenvalues[0]
            )
            # Derive the eigenvectors from the images so that movies with no nonzero label get exact zeros.
            return eigenvalues[:n_nonzero], _multiply_vectors(
                subspace,
                np.kron(
                    ritz_coeffs[:, :n_nonzero] / eigenvalues[:n_nonzero], [[0], [1]]
                ),
            ).settled(subspace)

        scaling = (
            np.eye(len(residual_norms))[:, unconverged] / residual_norms[unconverged]
        )
        overlap = whitening.T @ cross_gram.T @ scaling
        weights = np.vstack(
            [scaling, -whitening @ overlap]
        ) @ _compute_whitening_matrix(scaling.T @ gram @ scaling - overlap.T @ overlap)
        if not weights.size:
            break
        new_block = _multiply_vectors(residuals.beside(basis), weights).settled()
        retained = (
            _multiply_vectors(
                subspace, np.kron(rotation[:, : restart_size // 2], np.eye(2))
            )
            if basis.width >= restart_size
            else subspace
        )
        subspace = retained.beside(interleave_images(new_block)).settled(
            subspace, new_block
        )
    raise ArithmeticError(f"the leading {rank} singular vectors did not converge")


def fit(matrix: RatingMatrix, rank: int = DEFAULT_RANK) -> SvdModel:
    """Compute the leading singular values and right singular vectors of the uncentred matrix.

    Each vector's sign is chosen so that its largest-magnitude entry is positive, with ties going to the
    smaller movie id. A lower-rank model is a prefix of a higher-rank one.
    """
    if rank < 1:
        raise ValueError(f"rank must be positive, not {rank}")
    if not matrix.squared_norm:
        empty_factors = array().cast("array<double>")
        return SvdModel(
            (),
            materialize(
                matrix.movies.select("movie_id", empty_factors.alias("factors"))
            ),
        )
    with UserShards(matrix) as shards:
        eigenvalues, eigenvectors = _compute_leading_eigenvectors(matrix, shards, rank)
    vectors_df = eigenvectors.table(matrix.spark).toDF("movie_id", "vector")
    entries = vectors_df.select(
        "movie_id", posexplode("vector").alias("component", "entry")
    )
    max_abs_entry = max_by(
        "entry", struct(metrics.round_score(F.abs("entry")), -col("movie_id"))
    )
    signs = dict(entries.groupBy("component").agg(signum(max_abs_entry)).collect())
    factors = array(*[col("vector")[i] * signs[i] for i in range(len(eigenvalues))])
    return SvdModel(
        tuple(np.sqrt(eigenvalues).tolist()),
        materialize(vectors_df.select("movie_id", factors.alias("factors"))),
    )
