"""Co-rating aggregates: sums of products over the users who rated both movies in a pair.

These sums are the matrix product ``A.T @ A`` of the utility matrix. A self-join on the ratings
would produce a row for every pair of ratings by a user. Instead, the movie-by-movie matrix is split
into tiles and the users into shards, and each task aggregates one shard's contribution to one tile:

* a *strip* is a hash bucket of movies that forms the rows of a tile;
* a *panel* is a larger hash bucket that forms its columns;
* a *pairing* is one user's data for one tile: targets in the strip and history in the panel.

This limits skew: a popular movie is spread over many shards, and a very active user over all tiles.
Tiles are sparse, so their count and cost scale with the rating pairs, not the catalogue size squared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from reelwise.functions import arrays
from reelwise.functions.randomness import hash_bucket
from reelwise.limits import Limits, get_parallelism, get_max_tasks, pieces
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.partitioning import (
    in_pieces,
    merge_shards,
    replicate,
    stream_groups,
)
from reelwise.sources.folders import materialize

# Maps each sum to the rating column whose products it aggregates. ``rated`` is 1 for every rating.
SUMMED_COLUMNS = {"dot": "label", "n_common": "rated"}

_FEWEST_ROWS_PER_TILE = 64

# A tile is stored densely if that allocates at most this many cells per updated cell.
CELLS_PER_TOUCH = 4

# Dense multiplication is cheaper for users who update more than this fraction of a tile's cells.
_DENSE_FROM_SHARE = 0.001
_DENSE_USERS_AT_ONCE = 1024


@dataclass(frozen=True)
class Tiling:
    """Tile layout of the movie-by-movie matrix, with the maximum number of user ``shards`` per strip."""

    strips: int
    panels: int
    shards: int

    @classmethod
    def of(cls, matrix: RatingMatrix, all_pairs: bool = False) -> Tiling:
        """Return the coarsest tiling that respects the size limits and keeps all cores busy.

        Only cells with a common rater count towards a tile's size, unless ``all_pairs`` is set.
        """
        limits = Limits.of(matrix.spark)
        side_length = matrix.n_movies
        if not all_pairs and side_length**2 > limits.tile_cells * get_parallelism(
            matrix.spark
        ):
            side_length = min(side_length, math.isqrt(matrix.n_history_pairs))
        shards = pieces(matrix.n_ratings, limits.ratings_per_shard)
        min_splits = pieces(matrix.n_movies, limits.tile_cells)
        panels = max(pieces(side_length, limits.panel_movies), min_splits)
        strips = pieces(side_length * pieces(side_length, panels), limits.tile_cells)
        parallel_strips = min(
            pieces(get_parallelism(matrix.spark), panels),
            pieces(matrix.n_movies, _FEWEST_ROWS_PER_TILE),
        )
        return cls(max(strips, min_splits, parallel_strips), panels, shards)

    @property
    def n_tiles(self) -> int:
        """Total number of tiles."""
        return self.strips * self.panels

    def _tile(self) -> Column:
        return col("strip") * self.panels + col("panel")

    def _as_rows(self, movies: DataFrame) -> DataFrame:
        """Assign each movie to a ``strip`` and replicate it to every ``panel``."""
        return replicate(
            movies.withColumn("strip", hash_bucket(self.strips, "movie_id")),
            self.panels,
            "panel",
        )

    def tile_rows(self, movies: DataFrame) -> DataFrame:
        """Replicate each movie to every tile (``group``) in which it is a row."""
        return self._as_rows(movies).select(
            self._tile().alias("group"), *movies.columns
        )

    def tile_columns(self, movies: DataFrame) -> DataFrame:
        """Replicate each movie to every tile (``group``) in which it is a column."""
        replicated = replicate(
            movies.withColumn("panel", hash_bucket(self.panels, "movie_id")),
            self.strips,
            "strip",
        )
        return replicated.select(self._tile().alias("group"), *movies.columns)

    def strip_shards(self, targets: DataFrame, history: DataFrame) -> DataFrame | None:
        """Return ``(strip, n_shards)``, sized to each strip's pairings, or None for a single-shard tiling."""
        if self.shards == 1:
            return None
        target_counts = targets.groupBy(
            "user_id", hash_bucket(self.strips, "movie_id").alias("strip")
        ).count()
        history_sizes = history.groupBy("user_id").agg(
            (count("*") / self.panels).alias("per_panel")
        )
        required_shards = ceil(
            F.sum(col("count") + col("per_panel"))
            / Limits.of(targets.sparkSession).ratings_per_shard
        )
        by_strip = target_counts.join(history_sizes, "user_id").groupBy("strip")
        return materialize(
            by_strip.agg(least(required_shards, lit(self.shards)).alias("n_shards"))
        )

    def for_every_shard(
        self, tile_data: DataFrame, strip_shards: DataFrame | None
    ) -> DataFrame:
        """Replicate each tile's rows to every shard of its strip, re-keying ``group`` by shard and tile.

        Each extra replica requires a full shard of pairings, so the replicas never exceed the pairings in size.
        """
        if strip_shards is None:
            return tile_data
        with_shard_counts = tile_data.withColumn(
            "strip", expr(f"`group` DIV {self.panels}")
        ).join(strip_shards, "strip")
        replicated = replicate(
            with_shard_counts, self.shards, "shard", at_most=col("n_shards")
        )
        return replicated.withColumn(
            "group", col("shard") * self.n_tiles + col("group")
        ).select(*tile_data.columns)

    def pairings(
        self,
        targets: DataFrame,
        history: DataFrame,
        values: list[str],
        strip_shards: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per user and tile in which the user has both targets and history.

        Both sides are repartitioned once by user and panel, then aggregated and joined without another shuffle.
        """
        join_keys = ["user_id", "panel"] if self.panels > 1 else ["user_id"]
        n_tasks = min(
            max(self.shards * self.n_tiles, get_parallelism(targets.sparkSession)),
            get_max_tasks(targets.sparkSession),
        )
        entry = struct(
            "movie_id", *[col(name).cast("tinyint").alias(name) for name in values]
        )

        def collect_entries(rows: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
            return (
                rows.repartition(n_tasks, *join_keys)
                .groupBy(*keys)
                .agg(collect_list(entry).alias("entries"))
                .selectExpr(
                    *keys,
                    *[
                        f"entries.{name} AS {prefix}_{name}"
                        for name in ["movie_id", *values]
                    ],
                )
            )

        target_lists = collect_entries(
            self._as_rows(targets), "target", ["user_id", "panel", "strip"]
        )
        history_lists = collect_entries(
            history.withColumn("panel", hash_bucket(self.panels, "movie_id")),
            "history",
            join_keys,
        )
        joined = target_lists.join(history_lists.hint("merge"), join_keys)
        group = self._tile()
        if self.shards > 1:
            joined = joined.join(
                (
                    self.strip_shards(targets, history)
                    if strip_shards is None
                    else strip_shards
                ),
                "strip",
            )
            group += hash_bucket(col("n_shards"), "user_id") * self.n_tiles
        return joined.withColumn("group", group).drop("strip", "panel", "n_shards")


class Pairings:
    """A batch of pairings exposed as flat arrays, with one entry per target or history rating."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self.n_targets = arrays.lengths(batch["target_movie_id"])
        self.n_history = arrays.lengths(batch["history_movie_id"])
        self.user_ids = np.repeat(batch["user_id"].to_numpy(), self.n_targets)
        self.n_pairs = int(self.n_targets @ self.n_history)

    @classmethod
    def in_pieces(
        cls, batches: Iterable[pa.RecordBatch], n_ratings: int
    ) -> Iterator[Pairings]:
        """Iterate over pairings in chunks of about ``n_ratings`` target and history ratings."""
        return map(
            cls, in_pieces(batches, ["target_movie_id", "history_movie_id"], n_ratings)
        )

    def target(self, name: str) -> np.ndarray:
        """Return a target column as a flat array."""
        return arrays.flatten_lists(self._batch[f"target_{name}"])

    def history(self, name: str) -> np.ndarray:
        """Return a history column as a flat array."""
        return arrays.flatten_lists(self._batch[f"history_{name}"])

    def rectangles(
        self, selected: np.ndarray | bool = True
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate over ``(targets, history, mask)`` for ``selected`` pairings, with a padded history row per target."""
        offsets = arrays.get_run_offsets(self.n_history)
        sizes = self.n_history * selected
        return arrays.iter_padded_runs(
            np.repeat(offsets, self.n_targets), np.repeat(sizes, self.n_targets)
        )


def _iter_dense_batches(
    sizes: np.ndarray,
    run_indices: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    width: int,
) -> Iterator[np.ndarray]:
    """Yield the selected runs as dense matrix rows, in batches small enough for float32 to stay exact."""
    offsets = arrays.get_run_offsets(sizes)
    for start in range(0, len(run_indices), _DENSE_USERS_AT_ONCE):
        runs = run_indices[start : start + _DENSE_USERS_AT_ONCE]
        rows = np.repeat(np.arange(len(runs)), sizes[runs])
        positions = (
            np.arange(len(rows))
            + (offsets[runs] - arrays.get_run_offsets(sizes[runs]))[rows]
        )
        dense = np.zeros((len(runs), width), np.float32)
        dense[rows, columns[positions]] = values[positions]
        yield dense


class _TileAccumulator:
    """Running sums for the cells of one tile, resized as new movies are added.

    Uses a dense grid when the tile is small relative to the number of terms, and a sparse list otherwise.
    """

    def __init__(self, names: list[str]):
        self.row_ids = self.column_ids = np.empty(0, np.int64)
        self._names, self._size = names, 0
        self._grid: np.ndarray | None = np.zeros((len(names), 0), np.int64)
        self._listed: list[tuple[np.ndarray, ...]] = []

    def _place(
        self, row_movies: np.ndarray, column_movies: np.ndarray, n_terms: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resize for the given movies and ``n_terms`` more terms, and return the movies' row and column indices."""
        height = len(self.row_ids)
        width = len(self.column_ids)
        grid = self._grid
        row_ids, rows = arrays.factorize(np.r_[self.row_ids, row_movies])
        column_ids, columns = arrays.factorize(np.r_[self.column_ids, column_movies])
        size = len(row_ids) * len(column_ids)
        sparse_totals = self._totals() if grid is None else None
        n_nonzero = (
            len(sparse_totals[0])
            if sparse_totals
            else np.count_nonzero(grid.any(axis=0))
        )
        use_dense = size <= CELLS_PER_TOUCH * (n_nonzero + n_terms)
        if not use_dense and not sparse_totals:
            sparse_totals = self._totals()

        self.row_ids, self.column_ids, self._size, self._listed = (
            row_ids,
            column_ids,
            size,
            [],
        )
        self._grid = np.zeros((len(self._names), size), np.int64) if use_dense else None
        if sparse_totals:
            old_rows, old_columns = np.divmod(sparse_totals[0], width)
            self.add(rows[old_rows], columns[old_columns], sparse_totals[1])
        else:
            for total, old_total in zip(self._grid, grid, strict=True):
                total[
                    (rows[:height, None] * len(column_ids) + columns[:width]).ravel()
                ] = old_total
        return rows[height:], columns[width:]

    def add(
        self, rows: np.ndarray, columns: np.ndarray, terms: list[np.ndarray]
    ) -> None:
        """Accumulate one array of terms per sum into the given cells. Cells may repeat."""
        cells, terms = (rows * len(self.column_ids) + columns).ravel(), [
            values.astype(np.int64).ravel() for values in terms
        ]
        if self._grid is None:
            self._listed.append((cells, *terms))
        else:
            for total, values in zip(self._grid, terms, strict=True):
                np.add.at(total, cells, values)

    def add_products(self, users: Pairings) -> None:
        """Accumulate the outer product of each user's targets and history.

        Most users affect few cells, which are updated individually. With a dense grid, the few active users
        who account for most products are handled by a dense matrix multiplication instead.
        """
        rows, columns = self._place(
            users.target("movie_id"), users.history("movie_id"), users.n_pairs
        )
        operands = [
            (users.target(SUMMED_COLUMNS[name]), users.history(SUMMED_COLUMNS[name]))
            for name in self._names
        ]
        use_dense = (
            users.n_targets * users.n_history > _DENSE_FROM_SHARE * self._size
        ) & (self._grid is not None)
        for targets, history, mask in users.rectangles(~use_dense):
            products = [
                target_values[targets, None] * history_values[history] * mask
                for target_values, history_values in operands
            ]
            self.add(rows[targets, None], columns[history], products)
        for sum_index, (target_values, history_values) in enumerate(operands):
            left = _iter_dense_batches(
                users.n_targets,
                np.flatnonzero(use_dense),
                rows,
                target_values,
                len(self.row_ids),
            )
            right = _iter_dense_batches(
                users.n_history,
                np.flatnonzero(use_dense),
                columns,
                history_values,
                len(self.column_ids),
            )
            for targets, history in zip(left, right, strict=True):
                self._grid[sum_index] += (targets.T @ history).astype(np.int64).ravel()

    def add_rows(self, partials: pa.RecordBatch) -> None:
        """Merge partial sums produced by `sparse_rows` for the same tile."""
        other_ids = arrays.flatten_lists(partials["other_id"])
        rows, columns = self._place(
            partials["movie_id"].to_numpy(), other_ids, len(other_ids)
        )
        rows = np.repeat(rows, arrays.lengths(partials["other_id"]))
        self.add(
            rows,
            columns,
            [arrays.flatten_lists(partials[name]) for name in self._names],
        )

    def _totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of cells with any nonzero sum, and their totals with one row per sum."""
        if self._grid is not None:
            cells = np.flatnonzero(self._grid.any(axis=0))
            return cells, self._grid[:, cells]
        cells, *terms = map(np.concatenate, zip(*self._listed, strict=True))
        cells, inverse = np.unique(cells, return_inverse=True)
        totals = np.array([np.bincount(inverse, values) for values in terms], np.int64)
        return cells[totals.any(axis=0)], totals[:, totals.any(axis=0)]

    def sparse_rows(self, group: int, ascending: bool = False) -> pa.RecordBatch:
        """Return one row per movie, listing other movies with any nonzero sum (only higher ids if ``ascending``)."""
        cells, totals = self._totals()
        rows, columns = np.divmod(cells, len(self.column_ids))
        mask = (np.less if ascending else np.not_equal)(
            self.row_ids[rows], self.column_ids[columns]
        )
        sizes = np.bincount(rows[mask], minlength=len(self.row_ids))
        return arrays.to_record_batch(
            group=np.full(len(sizes), group),
            movie_id=self.row_ids,
            other_id=arrays.to_list_array(self.column_ids[columns[mask]], sizes),
            **{
                name: arrays.to_list_array(total[mask], sizes)
                for name, total in zip(self._names, totals, strict=True)
            },
        )


def multiply_tile(
    group: int, pairings: pa.RecordBatch, sums: list[str]
) -> pa.RecordBatch:
    """Return the `compute_tiled_products` rows for a batch of one tile's pairings. Runs inside a task."""
    tile = _TileAccumulator(sums)
    tile.add_products(Pairings(pairings))
    return tile.sparse_rows(group)


def build_products_schema(sums: list[str]) -> str:
    """Return the output schema of `compute_tiled_products` as a DDL string."""
    return ", ".join(
        [
            "group bigint",
            "movie_id bigint",
            *[f"{name} array<bigint>" for name in ["other_id", *sums]],
        ]
    )


def compute_tiled_products(
    pairings: DataFrame, tiling: Tiling, sums: list[str], ascending: bool = False
) -> DataFrame:
    """Compute ``targets.T @ history``, excluding the diagonal, for each `SUMMED_COLUMNS` key in ``sums``.

    Returns one row per tile (``group``) and ``movie_id``, with parallel arrays of ``other_id`` and
    the sums. With ``ascending``, tasks emit only the upper triangle. Each task holds one tile in
    memory and aggregates its input in chunks.
    """
    limits = Limits.of(pairings.sparkSession)
    schema = build_products_schema(sums)

    def aggregate_shard(
        group: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = _TileAccumulator(sums)
        for users in Pairings.in_pieces(batches, limits.ratings_per_piece):
            tile.add_products(users)
        yield tile.sparse_rows(group, ascending)

    def merge_partials(
        group: int, partials: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = _TileAccumulator(sums)
        for chunk in in_pieces(partials, ["other_id"], pieces(limits.tile_cells, 2)):
            tile.add_rows(chunk)
        yield tile.sparse_rows(group)

    partials = stream_groups(
        aggregate_shard, schema, tiling.shards * tiling.n_tiles, pairings
    )
    return merge_shards(
        partials, merge_partials, schema, tiling.n_tiles, tiling.shards, streamed=True
    )


def _compute_nonzero_entries(
    left: DataFrame, right: DataFrame, tiling: Tiling, ascending: bool = False
) -> DataFrame:
    """Return ``(movie_id, other_id, n_common, dot)`` for the nonzero off-diagonal entries of ``left.T @ right``."""
    products = compute_tiled_products(
        tiling.pairings(left, right, ["rated", "label"]),
        tiling,
        ["n_common", "dot"],
        ascending,
    )
    return products.select(
        "movie_id", inline(arrays_zip("other_id", "n_common", "dot"))
    )


def pair_sums(matrix: RatingMatrix) -> DataFrame:
    """Return ``(movie_a, movie_b, n_common, dot)`` for each co-rated pair, with ``movie_a < movie_b``."""
    ratings = matrix.ratings.withColumn("rated", lit(1))
    return _compute_nonzero_entries(
        ratings, ratings, Tiling.of(matrix), ascending=True
    ).toDF("movie_a", "movie_b", "n_common", "dot")


def compute_pair_sum_deltas(ratings: DataFrame) -> DataFrame:
    """Compute the incremental update to `pair_sums` from changed ratings, omitting unchanged pairs.

    ``ratings`` must contain all ratings of the affected users, with the new ``label`` and the
    ``previous_label`` (null for new ratings). With old matrix A and new matrix B, the delta
    ``B.T @ B - A.T @ A`` is the symmetric part of ``(B - A).T @ (B + A)``, so cost scales with the changes only.
    """
    old_label = coalesce("previous_label", lit(0))
    was_rated = col("previous_label").isNotNull().cast("int")
    changed = ratings.where(~col("label").eqNullSafe(col("previous_label")))
    matrix_diff = changed.withColumns(
        {"label": col("label") - old_label, "rated": 1 - was_rated}
    )
    matrix_sum = ratings.withColumns(
        {"label": col("label") + old_label, "rated": 1 + was_rated}
    )
    entries = _compute_nonzero_entries(
        matrix_diff, matrix_sum, Tiling.of(RatingMatrix(ratings))
    )
    id_columns = ["movie_id", "other_id"]
    return (
        entries.groupBy(
            least(*id_columns).alias("movie_a"), greatest(*id_columns).alias("movie_b")
        )
        .agg(*[expr(f"sum({name}) div 2").alias(name) for name in ("n_common", "dot")])
        .where((col("n_common") != 0) | (col("dot") != 0))
    )
