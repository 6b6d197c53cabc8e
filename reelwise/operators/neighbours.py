"""Neighbourhood methods: predict a rating from the same user's ratings of similar movies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from reelwise.functions import arrays
from reelwise.functions.metrics import round_score, rmse
from reelwise.limits import estimate_task_count
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.co_ratings import CELLS_PER_TOUCH, Pairings
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import (
    CellIndices,
    ProximityMetric,
    MovieSpace,
    Tile,
    pearson_metric,
)
from reelwise.operators.partitioning import join_lookup, top_k_per_group
from reelwise.sources.folders import materialize

TARGET_COLUMNS = [*RATING_KEY_COLUMNS, "label"]
TARGET_SCHEMA = "user_id bigint, movie_id bigint, label int"

# Array columns that `find_nearest_rated_movies` can return, mapped to their element types.
NEIGHBOUR_LIST_TYPES = {
    "keys": "double",
    "neighbour_ids": "bigint",
    "labels": "tinyint",
    "scores": "double",
}

# Approximate row fan-out when each rating is exploded over its movie's neighbours.
_ROWS_PER_RATING = 32


class _TileScorer:
    """Scores (target movie, rated movie) pairs within a tile, one batch of users at a time.

    Cells are scored on demand until the number requested is comparable to the tile size, after which
    the full grid is computed once and cached. A target movie without ratings has no neighbours.
    """

    def __init__(self, tile: Tile, metric: ProximityMetric):
        self._tile, self._closeness = tile, metric
        self._grid, self._n_asked = None, 0

    def turn_to(self, user_batch: Pairings) -> None:
        """Load the targets and rating history of a batch of users for subsequent calls."""
        tile, metric = self._tile, self._closeness
        self._user_ids, self._labels = user_batch.user_ids, user_batch.target(
            "label"
        ).astype(np.int32)
        self.movie_ids, self.history_ids = user_batch.target(
            "movie_id"
        ), user_batch.history("movie_id")
        self.history_labels = user_batch.history("label")
        self._rows = arrays.find_indices(tile.row_ids, self.movie_ids)
        self._columns = arrays.find_indices(tile.column_ids, self.history_ids)
        self._n_asked += user_batch.n_pairs
        if self._grid is None and tile.size <= CELLS_PER_TOUCH * self._n_asked:
            # Unknown movies have row index -1, which selects the appended row of NaNs.
            self._grid = np.pad(
                metric.scores(tile.grid()), ((0, 1), (0, 0)), constant_values=np.nan
            )

    def _places(self, target_idx: np.ndarray, history_idx: np.ndarray) -> np.ndarray:
        return (
            self._rows[target_idx, None] * self._tile.width + self._columns[history_idx]
        )

    def scores(self, target_idx: np.ndarray, history_idx: np.ndarray) -> np.ndarray:
        """Score each target against every rating in its row of ``history_idx``."""
        if self._grid is not None:
            return self._grid.take(self._places(target_idx, history_idx))
        is_known = self._rows[target_idx] >= 0
        scores = np.full(history_idx.shape, np.nan)
        cells = CellIndices(
            self._tile,
            self._rows[target_idx[is_known], None],
            self._columns[history_idx[is_known]],
        )
        scores[is_known] = self._closeness.scores(cells)
        return scores

    @cached_property
    def _ranks(self) -> np.ndarray:
        """Rank of each cell within its grid row, so that per-target sorts only handle small integers."""
        ranks = np.empty(self._grid.shape, np.min_scalar_type(self._tile.width))
        order = np.argsort(self._closeness.sort_keys(self._grid), axis=1, kind="stable")
        np.put_along_axis(ranks, order, np.arange(self._tile.width), axis=1)
        return ranks

    def closest(
        self, target_idx: np.ndarray, history_idx: np.ndarray, mask: np.ndarray, k: int
    ) -> tuple[tuple, np.ndarray]:
        """Return the indices and scores of the ``k`` nearest movies in each row of ``history_idx``.

        Ties are broken by ascending movie id. Padding (where ``mask`` is false) sorts after every scored movie.
        """
        rows = np.arange(len(target_idx))[:, None]
        if self._grid is not None:
            ranks = np.where(
                mask,
                self._ranks.take(self._places(target_idx, history_idx)),
                self._tile.width,
            )
            top_idx = rows, np.argsort(ranks, axis=1, kind="stable")[:, :k]
            return top_idx, self.scores(target_idx, history_idx[top_idx])
        scores = self.scores(target_idx, history_idx)
        sort_keys = np.where(mask, self._closeness.sort_keys(scores), np.inf)
        top_idx = (
            rows,
            np.lexsort((self._columns[history_idx], sort_keys), axis=1)[:, :k],
        )
        return top_idx, scores[top_idx]

    def describe(self, target_idx: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "user_id": self._user_ids[target_idx],
            "movie_id": self.movie_ids[target_idx],
            "label": self._labels[target_idx],
        }


def _apply_tile_scorer(
    space: MovieSpace,
    targets_df: DataFrame,
    metric: ProximityMetric,
    func: Callable[[_TileScorer, Pairings], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch of users, reusing one scorer per tile."""

    def process_tile(
        tile: Tile, user_batches: Iterable[Pairings]
    ) -> Iterator[pa.RecordBatch]:
        scorer = _TileScorer(tile, metric)
        for user_batch in user_batches:
            scorer.turn_to(user_batch)
            yield from func(scorer, user_batch)

    return space.map_histories(targets_df, process_tile, schema)


def votes(
    space: MovieSpace,
    targets_df: DataFrame,
    distance: ProximityMetric,
    thresholds: Sequence[int],
) -> DataFrame:
    """Predict each target by averaging the user's ratings of movies within a distance threshold.

    Returns one row per threshold (``dist_thr``) and target whose user has ratings. The history is
    the user's ratings of other movies, and voters are those strictly closer than the threshold.
    ``mean`` is the voters' mean label, falling back to the history mean, or null if the history is
    empty. ``prediction`` is that mean rounded down.
    """
    sum_columns = ["n_history", "history_sum", "n_voters", "voter_sum"]

    def count_votes(
        scorer: _TileScorer, user_batch: Pairings
    ) -> Iterator[pa.RecordBatch]:
        all_target_idx = np.arange(len(scorer.movie_ids))
        n_history, history_sum = np.zeros((2, len(all_target_idx)), np.int64)
        n_voters, voter_sum = np.zeros(
            (2, len(thresholds), len(all_target_idx)), np.int64
        )
        for target_idx, history_idx, mask in user_batch.rectangles():
            is_other_movie = mask & (
                scorer.history_ids[history_idx] != scorer.movie_ids[target_idx, None]
            )
            labels = scorer.history_labels[history_idx]
            squared_distances = scorer.scores(target_idx, history_idx)
            n_history[target_idx], history_sum[target_idx] = is_other_movie.sum(
                axis=1
            ), (labels * is_other_movie).sum(axis=1)
            for i, threshold in enumerate(thresholds):
                is_voter = is_other_movie & (squared_distances < threshold**2)
                n_voters[i, target_idx], voter_sum[i, target_idx] = is_voter.sum(
                    axis=1
                ), (labels * is_voter).sum(axis=1)
        for i, threshold in enumerate(thresholds):
            yield arrays.to_record_batch(
                **scorer.describe(all_target_idx),
                dist_thr=np.full(len(all_target_idx), threshold, np.int32),
                **dict(
                    zip(
                        sum_columns,
                        (n_history, history_sum, n_voters[i], voter_sum[i]),
                        strict=True,
                    )
                ),
            )

    schema = ", ".join(
        [TARGET_SCHEMA, "dist_thr int", *[f"{name} bigint" for name in sum_columns]]
    )
    totals_df = _apply_tile_scorer(space, targets_df, distance, count_votes, schema)
    if space.tiling.panels > 1:
        totals_df = totals_df.groupBy(*TARGET_COLUMNS, "dist_thr").agg(
            *[F.sum(name).alias(name) for name in sum_columns]
        )
    mean = coalesce(
        try_divide("voter_sum", "n_voters"), try_divide("history_sum", "n_history")
    )
    return totals_df.select(
        *TARGET_COLUMNS,
        "dist_thr",
        "n_history",
        "n_voters",
        mean.alias("mean"),
        floor(mean).cast("int").alias("prediction"),
    )


def vote_summary_aggregates() -> list[Column]:
    """Return aggregates for the output of `votes`: ``n_scored``, ``n_voted`` (targets with voters) and ``rmse``."""
    n_voted = count_if(col("n_voters") > 0)
    return [
        count("*").alias("n_scored"),
        n_voted.alias("n_voted"),
        rmse().alias("rmse"),
    ]


def with_votes(
    space: MovieSpace, df: DataFrame, distance: ProximityMetric, threshold: int
) -> DataFrame:
    """Add ``n_voters`` and ``prediction`` to a batch that may contain duplicate, null or unknown ids.

    ``space`` must be materialized. Only data for the batch's users and movies is shuffled.
    """
    targets_df = materialize(
        df.select(*RATING_KEY_COLUMNS).dropna().distinct()
    ).withColumn("label", lit(0))
    predictions_df = votes(
        space.narrowed(targets_df), targets_df, distance, [threshold]
    )
    return join_lookup(
        df,
        predictions_df.select(*RATING_KEY_COLUMNS, "n_voters", "prediction"),
        RATING_KEY_COLUMNS,
        "left",
    ).fillna(0, ["n_voters"])


def find_nearest_rated_movies(
    space: MovieSpace,
    targets_df: DataFrame,
    metric: ProximityMetric,
    k: int,
    list_columns: list[str],
) -> DataFrame:
    """For each target whose user has ratings, find the ``k`` nearest other movies that the user rated.

    ``list_columns`` selects the `NEIGHBOUR_LIST_TYPES` columns to return. Each array is sorted nearest
    first, with ties broken by ascending movie id, and is shorter than ``k`` if fewer movies qualify.
    """
    needs_merge = space.tiling.panels > 1
    emitted_columns = list(NEIGHBOUR_LIST_TYPES) if needs_merge else list_columns

    def select_neighbours(
        scorer: _TileScorer, user_batch: Pairings
    ) -> Iterator[pa.RecordBatch]:
        for target_idx, history_idx, mask in user_batch.rectangles():
            top_idx, scores = scorer.closest(target_idx, history_idx, mask, k)
            is_valid = mask[top_idx] & ~np.isnan(scores)
            history_idx = history_idx[top_idx][is_valid]
            scores = scores[is_valid]
            values = {"labels": scorer.history_labels[history_idx], "scores": scores}
            if emitted_columns != ["labels"]:
                values |= {
                    "keys": metric.sort_keys(scores),
                    "neighbour_ids": scorer.history_ids[history_idx],
                }
            list_arrays = {
                name: arrays.to_list_array(values[name], is_valid.sum(axis=1))
                for name in emitted_columns
            }
            yield arrays.to_record_batch(**scorer.describe(target_idx), **list_arrays)

    schema = ", ".join(
        [
            TARGET_SCHEMA,
            *[
                f"{name} array<{NEIGHBOUR_LIST_TYPES[name]}>"
                for name in emitted_columns
            ],
        ]
    )
    neighbours_df = _apply_tile_scorer(
        space, targets_df, metric, select_neighbours, schema
    )
    if not needs_merge:
        return neighbours_df
    merged_top_k = F.slice(
        sort_array(flatten(collect_list(arrays_zip(*emitted_columns)))), 1, k
    ).alias("best")
    return (
        neighbours_df.groupBy(*TARGET_COLUMNS)
        .agg(merged_top_k)
        .select(
            *TARGET_COLUMNS, *[col(f"best.{name}").alias(name) for name in list_columns]
        )
    )


def predict_weighted_ratings(
    train: RatingMatrix, targets_df: DataFrame, k: int
) -> DataFrame:
    """Predict targets from the ``k`` most correlated movies their user rated, weighted by correlation.

    Only positive correlations are used. If there are none, the prediction falls back to the user's mean label.
    """
    metric = pearson_metric(train.n_users, positive_only=True)
    neighbours_df = find_nearest_rated_movies(
        MovieSpace.of(train), targets_df, metric, k, ["labels", "scores"]
    )

    def sum_array(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    weighted_sum = sum_array(
        zip_with("labels", "scores", lambda label, weight: label * weight)
    )
    weighted_means_df = neighbours_df.select(
        *TARGET_COLUMNS,
        size("labels").alias("n_neighbours"),
        try_divide(weighted_sum, sum_array("scores")).alias("mean"),
    )
    prediction = coalesce("mean", col("label_sum") / col("n_ratings"))
    return join_lookup(weighted_means_df, train.users, "user_id").select(
        *TARGET_COLUMNS, "n_neighbours", prediction.alias("prediction")
    )


def recommend(matrix: RatingMatrix, neighbours_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` unseen movies for each user, using item-based collaborative filtering.

    ``neighbours_df`` holds ``(movie_id, neighbour_id, score)``, a few rows per movie. Each rating
    contributes ``label * score`` to every neighbour of its movie. Unless there are oversized users,
    ratings are partitioned by user before being exploded, so the much larger table of contributions
    is aggregated and ranked without a shuffle.
    """
    candidate = struct(
        col("neighbour_id").alias("movie_id"), col("score").alias("weight")
    )
    candidates_df = materialize(
        neighbours_df.groupBy("movie_id").agg(collect_list(candidate).alias("offers"))
    )
    # Each rating also emits its own movie with a null weight to mark it as seen.
    seen_marker = array(struct("movie_id", lit(None).cast("double").alias("weight")))
    weight = col("weight")
    ratings_df = matrix.ratings
    if not matrix.n_oversized_users:
        ratings_df = ratings_df.repartition(
            estimate_task_count(matrix.spark, matrix.n_ratings * _ROWS_PER_RATING),
            "user_id",
        )
    scores_df = (
        ratings_df.join(candidates_df, "movie_id", "left")
        .select(
            "user_id",
            "label",
            inline(coalesce(concat("offers", seen_marker), seen_marker)),
        )
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum(col("label") * weight).alias("score"),
            bool_or(weight.isNull()).alias("seen"),
        )
        .where(~col("seen") & (col("score") > 0))
    )
    top_n_df = top_k_per_group(
        scores_df, ["user_id"], [round_score(col("score")).desc(), "movie_id"], n
    )
    return top_n_df.select("user_id", "place", "movie_id", "score")
