"""Alternating least squares with regularization weighted by rating counts (Zhou et al., 2008).

The loss matches MLlib's ``ALS``. That estimator is not used because it only supports 32-bit ids,
cannot warm-start from a saved model, fits one configuration at a time, and sends the factors of all
users who rated a movie to a single task. Here the movie factors are the only state: one pass over
`UserShards` derives each user's factors from them and accumulates the movies' normal equations, for
any number of configurations and folds at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    element_at,
    transform,
)

from reelwise.functions import arrays, metrics
from reelwise.functions.randomness import DEFAULT_SEED, gaussian_vector
from reelwise.limits import Limits
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_vectors import (
    BYTES_PER_NUMBER,
    MovieVectors,
    movie_vectors,
)
from reelwise.operators.shard import (
    UpdateRule,
    GroupedRatings,
    ShardContext,
    get_rule_slices,
)
from reelwise.operators.user_shards import UserShards
from reelwise.sources.folders import materialize
from reelwise.sources.reports import create_literal_table

# Default hyperparameter grid.
GRID_ITERATIONS = (5, 10, 20)
GRID_REGULARIZATIONS = (0.99, 0.9, 0.8)
GRID_RANKS = (5, 10, 20)

USER_FACTOR_SCHEMA = "user_id bigint, n_ratings bigint, factors array<double>"
MOVIE_FACTOR_SCHEMA = "movie_id bigint, n_ratings bigint, factors array<double>"

# Scale of the Gaussian noise added to every initial factor. The first factor starts at 1 because labels are positive.
INIT_NOISE = 0.3

# Intermediate models are scored in one batch once their combined vector width reaches this threshold.
_SCORING_WIDTH = 512

# Maximum combined vector size for models that are trained together but too large to broadcast.
_JOINED_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Each iteration updates all movie factors, then all user factors."""

    num_iterations: int = 20
    regularization: float = 0.8
    rank: int = 10

    def __post_init__(self) -> None:
        if self.num_iterations < 1 or self.rank < 1 or self.regularization <= 0:
            raise ValueError(
                f"iterations, regularization and rank must be positive: {self}"
            )


DEFAULT_SETTINGS = AlsSettings()


def grid(
    iterations: Iterable[int], regularizations: Iterable[float], ranks: Iterable[int]
) -> list[AlsSettings]:
    """Return every distinct combination of the given hyperparameter values."""
    return list(
        dict.fromkeys(
            AlsSettings(*values)
            for values in product(iterations, regularizations, ranks)
        )
    )


@dataclass(frozen=True)
class AlsModel:
    """Fitted factors, held in materialized DataFrames with `USER_FACTOR_SCHEMA` and `MOVIE_FACTOR_SCHEMA`."""

    settings: AlsSettings
    users: DataFrame
    movies: DataFrame

    def _with_factors(self, pairs: DataFrame) -> DataFrame:
        users = self.users.select("user_id", col("factors").alias("user_factors"))
        movies = self.movies.select("movie_id", col("factors").alias("movie_factors"))
        joined = pairs.join(users, "user_id").join(movies, "movie_id")
        return joined.withColumn(
            "prediction",
            metrics.dot("user_factors", "movie_factors", self.settings.rank),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction``, dropping rows whose user or movie has no factors."""
        return self._with_factors(pairs).select(*pairs.columns, "prediction")

    def objective(self, ratings: DataFrame) -> float | None:
        """Return the mean loss per rating: squared error plus the L2 penalty on both factor vectors."""
        squared_norms = sum(
            metrics.dot(name, name, self.settings.rank)
            for name in ("user_factors", "movie_factors")
        )
        loss = metrics.squared_error() + self.settings.regularization * squared_norms
        return self._with_factors(ratings).agg(avg(loss)).first()[0]


@dataclass(frozen=True)
class Ridge(UpdateRule):
    """Ridge regression of each user's or movie's labels on the other side's fixed factors.

    Each vector holds the factors followed by the rating count. The sums hold the packed normal equations:
    the upper triangle of the Gram matrix in row-major order, the right-hand side, then the rating count.
    """

    rank: int
    regularization: float
    held_out: tuple[int, ...] = ()

    @property
    def width(self) -> int:
        return self.rank + 1

    @property
    def sum_width(self) -> int:
        return self.rank * (self.rank + 1) // 2 + self.width

    @staticmethod
    def _equations(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Build the augmented matrix for each user or movie. Overwrites the counts in ``vectors`` with the labels."""
        vectors[..., -1] = labels
        return vectors[..., :-1].swapaxes(1, 2) @ vectors

    def sums(self, ratings: GroupedRatings, fixed_vectors: np.ndarray) -> np.ndarray:
        indices = np.arange(self.rank * self.width).reshape(self.rank, self.width)
        indices = np.r_[indices[np.triu_indices(self.rank)], indices[:, -1]]
        equations = np.zeros((len(ratings.sizes), self.sum_width))
        for group_ids, vectors, labels in ratings.gather(fixed_vectors):
            equations[group_ids, :-1] = (
                self._equations(vectors, labels)
                .reshape(len(group_ids), -1)
                .take(indices, axis=1)
            )
        equations[:, -1] = ratings.sizes
        return equations

    def solve(self, sums: np.ndarray) -> np.ndarray:
        triu_size = self.sum_width - self.width
        counts = sums[:, -1]
        indices = np.zeros((self.rank, self.rank), int)
        indices[np.triu_indices(self.rank)] = np.arange(triu_size)
        indices = np.column_stack(
            [np.maximum(indices, indices.T), triu_size + np.arange(self.rank)]
        )
        penalties = self.regularization * np.maximum(counts, 1)
        return np.column_stack(
            [arrays.solve_psd_systems(sums.take(indices, axis=1), penalties), counts]
        )

    def apply(self, ratings: GroupedRatings, fixed_vectors: np.ndarray) -> np.ndarray:
        """Solve for the factors. Most users have fewer ratings than factors and use the smaller dual form."""
        solutions = np.zeros((len(ratings.sizes), self.width))
        penalties = self.regularization * ratings.sizes
        primal_batches = []
        for group_ids, vectors, labels in ratings.gather(fixed_vectors):
            if labels.shape[1] >= self.rank:
                primal_batches.append((group_ids, self._equations(vectors, labels)))
                continue
            factors = vectors[..., :-1]
            systems = np.empty((*labels.shape, labels.shape[1] + 1))
            np.matmul(factors, factors.swapaxes(1, 2).copy(), out=systems[..., :-1])
            systems[..., -1] = labels
            solutions[group_ids] = np.einsum(
                "or,orf->of",
                arrays.solve_psd_systems(systems, penalties[group_ids]),
                vectors,
            )
        if primal_batches:
            group_ids, systems = map(np.concatenate, zip(*primal_batches, strict=True))
            solutions[group_ids, :-1] = arrays.solve_psd_systems(
                systems, penalties[group_ids]
            )
        solutions[:, -1] = ratings.sizes
        return solutions


def init_movie_factors(rank: int, seed: int = DEFAULT_SEED) -> Column:
    """Generate a movie's initial factors, which depend only on its id and the seed."""
    noise = gaussian_vector(seed, rank, "movie_id")
    return transform(
        noise, lambda sample, index: (index == 0).cast("double") + INIT_NOISE * sample
    )


def _start(
    matrix: RatingMatrix,
    rules: Sequence[Ridge],
    seed: int,
    max_width: int,
    initial_factors: DataFrame | None = None,
) -> MovieVectors:
    """Initialize the movie vectors for all rules, using ``initial_factors`` where available."""
    rank = max(rule.rank for rule in rules)
    movies = matrix.movies
    factors = init_movie_factors(rank, seed)
    if initial_factors is not None:
        movies = movies.join(
            initial_factors.select("movie_id", "factors"), "movie_id", "left"
        )
        factors = coalesce("factors", factors)
    vectors_df = movies.select(
        "movie_id", array_append(factors, col("n_ratings").cast("double"))
    )
    columns = [column for rule in rules for column in (*range(rule.rank), rank)]
    return movie_vectors(vectors_df, matrix.n_movies, rank + 1, max_width).map(
        lambda rows: rows[:, columns]
    )


def _to_factor_table(vectors: DataFrame, key: str, rank: int) -> DataFrame:
    n_ratings = element_at("vector", -1).cast("bigint")
    factors = F.slice("vector", 1, rank)
    return vectors.toDF(key, "vector").select(
        key, n_ratings.alias("n_ratings"), factors.alias("factors")
    )


def fit(
    matrix: RatingMatrix,
    settings: AlsSettings,
    seed: int = DEFAULT_SEED,
    initial_model: AlsModel | None = None,
) -> AlsModel:
    """Factorize a rating matrix, warm-starting from the movie factors of ``initial_model`` if given."""
    if initial_model and initial_model.settings.rank != settings.rank:
        raise ValueError(
            f"cannot continue a model of rank {initial_model.settings.rank} with rank {settings.rank}"
        )
    spark = matrix.spark
    rule = Ridge(settings.rank, settings.regularization)
    if not matrix.n_ratings:
        return AlsModel(
            settings,
            *[
                create_literal_table(spark, [], schema)
                for schema in (USER_FACTOR_SCHEMA, MOVIE_FACTOR_SCHEMA)
            ],
        )
    vectors = _start(
        matrix,
        [rule],
        seed,
        rule.width,
        initial_model.movies if initial_model else None,
    )
    with UserShards(matrix) as shards:
        for _ in range(settings.num_iterations):
            vectors = shards.step(vectors, [rule]).settled(vectors)
        users = shards.user_vectors(vectors, rule)
        movies = materialize(vectors.table(spark))
    return AlsModel(
        settings,
        _to_factor_table(users, "user_id", rule.rank),
        _to_factor_table(movies, "movie_id", rule.rank),
    )


def fold_in(model: AlsModel, matrix: RatingMatrix) -> DataFrame:
    """Compute factors for the users in ``matrix``, holding the model's movie factors fixed.

    Movies missing from the model fall back to `init_movie_factors`.
    """
    if not matrix.n_ratings:
        return create_literal_table(matrix.spark, [], USER_FACTOR_SCHEMA)
    rule = Ridge(model.settings.rank, model.settings.regularization)
    movies = _start(matrix, [rule], DEFAULT_SEED, rule.width, model.movies)
    with UserShards(matrix) as shards:
        return _to_factor_table(shards.user_vectors(movies, rule), "user_id", rule.rank)


@dataclass(frozen=True)
class Trial:
    """A model to evaluate: its hyperparameters and the rating splits held out from training."""

    settings: AlsSettings
    held_out: tuple[int, ...] = ()

    @property
    def rule(self) -> Ridge:
        """The update rule. Trials that differ only in iteration count share it, as snapshots of one training run."""
        return Ridge(self.settings.rank, self.settings.regularization, self.held_out)


@dataclass(frozen=True)
class Score:
    """Evaluation metrics over the ``count`` ratings in a split whose user and movie were seen in training."""

    count: int = 0
    rmse: float | None = None
    objective: float | None = None


def _sum_errors(visit: ShardContext) -> Iterator[pa.RecordBatch]:
    """Yield the count, total squared error and total penalty of the scorable ratings in each split of a shard."""
    shard = visit.shard
    users = visit.user_vectors()
    movies = visit.movie_vectors
    is_scorable = (users[shard.users, -1] > 0) & (movies[shard.movies, -1] > 0)
    if not is_scorable.any():
        return
    user_idx = shard.users[is_scorable]
    movie_idx = shard.movies[is_scorable]
    split_ids = shard.parts[is_scorable]
    predictions = np.empty(len(user_idx))
    batch_size = max(1, arrays.MAX_BATCH_ELEMENTS // (2 * visit.rule.width))
    for start in range(0, len(user_idx), batch_size):
        batch = slice(start, start + batch_size)
        factors = (
            users.take(user_idx[batch], axis=0)[:, :-1],
            movies.take(movie_idx[batch], axis=0)[:, :-1],
        )
        predictions[batch] = np.einsum("rf,rf->r", *factors)
    squared_norms = (users[:, :-1] ** 2).sum(axis=1)[user_idx] + (
        movies[:, :-1] ** 2
    ).sum(axis=1)[movie_idx]
    counts = np.bincount(split_ids)
    yield arrays.to_record_batch(
        trial=np.full(len(counts), visit.index),
        part=np.arange(len(counts)),
        n=counts,
        squared_errors=np.bincount(
            split_ids, (shard.labels[is_scorable] - predictions) ** 2
        ),
        penalty=visit.rule.regularization * np.bincount(split_ids, squared_norms),
    )


def _score_trials(
    shards: UserShards, vectors: MovieVectors, trials: list[Trial]
) -> Iterator[tuple[Trial, int, Score]]:
    """Yield each trial's score on every split that has at least one scorable rating."""
    schema = (
        "trial bigint, part bigint, n bigint, squared_errors double, penalty double"
    )
    partial_sums = shards.measure(
        vectors, [trial.rule for trial in trials], _sum_errors, schema
    )
    totals = (
        partial_sums.where(col("n") > 0)
        .groupBy("trial", "part")
        .sum("n", "squared_errors", "penalty")
    )
    for index, split_id, n, squared_errors, penalty in totals.collect():
        yield trials[index], split_id, Score(
            n, metrics.compute_rmse(squared_errors, n), (squared_errors + penalty) / n
        )


def _compute_peak_width(trials: list[Trial]) -> int:
    """Return the maximum vector width sent to executors when these trials are fitted and scored together."""
    training_width = sum(rule.width for rule in {trial.rule for trial in trials})
    return min(
        sum(trial.rule.width for trial in trials), training_width + _SCORING_WIDTH
    )


def group_trials(matrix: RatingMatrix, trials: Iterable[Trial]) -> list[list[Trial]]:
    """Group trials so their vectors fit the broadcast limit, or a per-task limit if any one rule is too large."""
    column_bytes = matrix.n_movies * BYTES_PER_NUMBER
    max_width = Limits.of(matrix.spark).broadcast_bytes // column_bytes - 1
    trials_by_rule: dict[Ridge, list[Trial]] = defaultdict(list)
    # Keep rules with the same held-out splits adjacent so that a task prepares those ratings only once.
    for trial in sorted(trials, key=lambda trial: trial.held_out):
        trials_by_rule[trial.rule].append(trial)
    if any(
        _compute_peak_width(rule_trials) > max_width
        for rule_trials in trials_by_rule.values()
    ):
        max_width = _JOINED_GROUP_BYTES // column_bytes
    groups: list[list[Trial]] = []
    for rule_trials in trials_by_rule.values():
        if groups and _compute_peak_width(groups[-1] + rule_trials) <= max_width:
            groups[-1] += rule_trials
        else:
            groups.append(rule_trials)
    return groups


def _fit_trial_group(
    shards: UserShards, matrix: RatingMatrix, trials: list[Trial], seed: int
) -> Iterator[tuple[Trial, int, Score]]:
    """Fit a group of trials in shared passes, scoring each at its configured iteration count."""
    rules = list(dict.fromkeys(trial.rule for trial in trials))
    rule_slices = dict(zip(rules, get_rule_slices(rules), strict=True))
    vectors = _start(matrix, rules, seed, _compute_peak_width(trials))
    max_iterations = max(trial.settings.num_iterations for trial in trials)
    unscored, snapshots = [], []
    for iteration in range(1, max_iterations + 1):
        vectors = shards.step(vectors, rules).settled(vectors)
        finished = [
            trial for trial in trials if trial.settings.num_iterations == iteration
        ]
        if not finished:
            continue
        columns = np.r_[tuple(rule_slices[trial.rule] for trial in finished)]
        latest = vectors.map(lambda rows, columns=columns: rows[:, columns])
        unscored, snapshots = unscored + finished, [
            (snapshots[0].beside(latest) if unscored else latest).settled(*snapshots)
        ]
        if iteration == max_iterations or snapshots[0].width >= _SCORING_WIDTH:
            yield from _score_trials(shards, snapshots[0], unscored)
            unscored = []


def evaluate(
    matrix: RatingMatrix,
    split_col: Column,
    trials: Sequence[Trial],
    seed: int = DEFAULT_SEED,
) -> dict[Trial, dict[int, Score]]:
    """Fit all trials and score each on every split. ``split_col`` gives each rating's zero-based split id.

    Trials in the same group (see `group_trials`) share their passes over the data, so each group runs for
    the highest iteration count among its trials. All groups reuse the same shards.
    """
    scores: dict[Trial, dict[int, Score]] = {
        trial: defaultdict(Score) for trial in trials
    }
    if not trials or not matrix.n_ratings:
        return scores
    groups = group_trials(matrix, scores)
    with UserShards(
        matrix, split_col, len({trial.rule for trial in groups[0]})
    ) as shards:
        for group in groups:
            for trial, split_id, score in _fit_trial_group(shards, matrix, group, seed):
                scores[trial][split_id] = score
    return scores
