"""Distances and correlations between movies, evaluated one bounded tile at a time.

Both are derived from per-movie aggregates and the dot products from `co_ratings`, so the movie vectors,
which have one dimension per user, are never assembled, and the full movie-by-movie matrix is never
held in one place. Only the cells that a job selects are evaluated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelwise.functions import arrays
from reelwise.functions.metrics import DECIMALS
from reelwise.limits import Limits
from reelwise.operators.co_ratings import (
    CELLS_PER_TOUCH,
    SUMMED_COLUMNS,
    Pairings,
    Tiling,
    multiply_tile,
    compute_tiled_products,
)
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.partitioning import (
    apply_to_groups,
    join_lookup,
    prune_by_keys,
    stream_cogroups,
)
from reelwise.sources.folders import materialize

# The bucket length and the number of hash tables to use.
LshBucketParams = tuple[float, int]


class Tile:
    """A task-local tile of the movie-by-movie matrix, with rows and columns sorted by movie id.

    Selection methods return `CellIndices`; flat selections are in row-major order.
    """

    def __init__(
        self, rows: pa.RecordBatch, columns: pa.RecordBatch, products: pa.RecordBatch
    ):
        self._rows, self._columns, self._products = (
            batch.sort_by("movie_id") for batch in (rows, columns, products)
        )
        self.row_ids = self._rows["movie_id"].to_numpy()
        self.column_ids = self._columns["movie_id"].to_numpy()
        self.width, self.size = len(self.column_ids), len(self.row_ids) * len(
            self.column_ids
        )
        other_ids = self._products["other_id"]
        row_offsets = (
            np.searchsorted(self.row_ids, self._products["movie_id"].to_numpy())
            * self.width
        )
        columns = arrays.find_indices(self.column_ids, arrays.flatten_lists(other_ids))
        self._filled = np.repeat(row_offsets, arrays.lengths(other_ids)) + columns

    def margins(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-movie aggregate ``name`` for the rows and for the columns."""
        return self._rows[name].to_numpy().astype(float), self._columns[
            name
        ].to_numpy().astype(float)

    def buckets(
        self, bucket_length: float, n_tables: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the row buckets and column buckets for each of the first ``n_tables`` hash tables."""
        bucket_ids = [
            np.floor(arrays.lists_to_matrix(batch["projections"]) / bucket_length)
            for batch in (self._rows, self._columns)
        ]
        return zip(*[ids.T[:n_tables].copy() for ids in bucket_ids], strict=False)

    def sums_at(self, name: str, flat_idx: np.ndarray) -> np.ndarray:
        """Look up a co-rating sum at flat indices (``row * width + column``); 0 for pairs with no common rater."""
        values = arrays.flatten_lists(self._products[name])
        if not len(values):
            return np.zeros(flat_idx.shape)
        if self.size <= CELLS_PER_TOUCH * flat_idx.size:
            dense = np.zeros(self.size)
            dense[self._filled] = values
            return dense[flat_idx]
        positions = np.searchsorted(self._filled, flat_idx).clip(max=len(values) - 1)
        return np.where(self._filled[positions] == flat_idx, values[positions], 0.0)

    def _at(self, flat_idx: np.ndarray) -> CellIndices:
        return CellIndices(self, *np.divmod(flat_idx, self.width))

    def _union(self, *index_arrays: np.ndarray) -> CellIndices:
        merged = np.sort(np.concatenate([np.empty(0, np.int64), *index_arrays]))
        return self._at(merged[np.diff(merged, prepend=-1) > 0])

    def _stretches(
        self, order: np.ndarray, starts: np.ndarray | int, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the flat indices of the columns ``order[start:start + size]`` for each row."""
        return (
            np.repeat(np.arange(len(sizes)) * self.width, sizes)
            + order[arrays.concat_ranges(starts, sizes)]
        )

    def _bucket_stretches(
        self, lsh_params: LshBucketParams
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for row_buckets, col_buckets in self.buckets(*lsh_params):
            order = np.argsort(col_buckets)
            starts, ends = (
                np.searchsorted(col_buckets[order], row_buckets, side)
                for side in ("left", "right")
            )
            yield order, starts, ends - starts

    def _n_collisions(self, lsh_params: LshBucketParams) -> int:
        return sum(sizes.sum() for _, _, sizes in self._bucket_stretches(lsh_params))

    def grid(self) -> CellIndices:
        """Select all cells as a 2-D grid."""
        return CellIndices(
            self, np.arange(len(self.row_ids))[:, None], np.arange(self.width)
        )

    def co_rated(self, n_smallest: int = 0) -> CellIndices:
        """Select the cells with a common rater, plus those in the ``n_smallest`` columns with the smallest norms."""
        if not n_smallest:
            return self._at(self._filled)
        by_norm = np.argsort(self.margins("squared_norm")[1], kind="stable")
        sizes = np.full(len(self.row_ids), min(n_smallest, self.width))
        return self._union(self._filled, self._stretches(by_norm, 0, sizes))

    def bucket_mates(self, lsh_params: LshBucketParams) -> CellIndices:
        """Select the cells whose movies share a bucket in at least one hash table."""
        if self.size <= CELLS_PER_TOUCH * self._n_collisions(lsh_params):
            return self._at(np.flatnonzero(self.grid().share_bucket(lsh_params)))
        return self._union(
            *[self._stretches(*ranges) for ranges in self._bucket_stretches(lsh_params)]
        )

    def within_reach(
        self, threshold: float, lsh_params: LshBucketParams | None = None
    ) -> CellIndices:
        """Select candidate cells whose distance may be below ``threshold``, pruning by norm and optionally by bucket.

        Without a common rater the squared distance is the sum of the squared norms, and with one the
        distance is still at least the difference of the norms.
        """
        row_sq_norms, col_sq_norms = self.margins("squared_norm")
        by_norm = np.argsort(col_sq_norms)
        n_low_norm = np.searchsorted(col_sq_norms[by_norm], threshold**2 - row_sq_norms)
        if (
            lsh_params
            and min(self._n_collisions(lsh_params), self.size // 2) <= n_low_norm.sum()
        ):
            candidates = self.bucket_mates(lsh_params)
        else:
            candidates = self._union(
                self._filled, self._stretches(by_norm, 0, n_low_norm)
            )
            candidates = (
                candidates.where(candidates.share_bucket(lsh_params))
                if lsh_params
                else candidates
            )
        norm_diffs = (
            np.sqrt(row_sq_norms)[candidates.rows]
            - np.sqrt(col_sq_norms)[candidates.columns]
        )
        return candidates.where(np.abs(norm_diffs) < threshold + 1e-6)


@dataclass(frozen=True)
class CellIndices:
    """A selection of tile cells, as row and column index arrays that broadcast against each other."""

    tile: Tile
    rows: np.ndarray
    columns: np.ndarray

    @property
    def row_ids(self) -> np.ndarray:
        """Movie id of each cell's row."""
        return self.tile.row_ids[self.rows]

    @property
    def column_ids(self) -> np.ndarray:
        """Movie id of each cell's column."""
        return self.tile.column_ids[self.columns]

    def where(self, mask: np.ndarray) -> CellIndices:
        """Filter a flat selection of cells."""
        return CellIndices(self.tile, self.rows[mask], self.columns[mask])

    def ascending(self) -> CellIndices:
        """Keep the cells whose row movie has the smaller id, so each unordered pair appears once across all tiles."""
        return self.where(self.row_ids < self.column_ids)

    def per_row(self) -> np.ndarray:
        """Count the cells of a flat selection in each row of the tile."""
        return np.bincount(self.rows, minlength=len(self.tile.row_ids))

    def _margins(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        row_values, col_values = self.tile.margins(name)
        return row_values[self.rows], col_values[self.columns]

    def _dots(self) -> np.ndarray:
        return self.tile.sums_at("dot", self.rows * self.tile.width + self.columns)

    def squared_norms(self) -> np.ndarray:
        """Return the sum of both movies' squared norms, which is their squared distance if no user rated both."""
        return np.add(*self._margins("squared_norm"))

    def squared_distance(self) -> np.ndarray:
        """Return the squared Euclidean distance between label vectors, which is always integer-valued."""
        return self.squared_norms() - 2 * self._dots()

    def correlation(self, n_users: int) -> np.ndarray:
        """Return the Pearson correlation over all users, treating missing ratings as 0; NaN for zero variance."""
        (row_sums, col_sums), (row_sq_norms, col_sq_norms) = self._margins(
            "label_sum"
        ), self._margins("squared_norm")
        denominator = np.sqrt(
            (n_users * row_sq_norms - row_sums**2)
            * (n_users * col_sq_norms - col_sums**2)
        )
        return (n_users * self._dots() - row_sums * col_sums) / np.where(
            denominator > 0, denominator, np.nan
        )

    def share_bucket(self, lsh_params: LshBucketParams) -> np.ndarray:
        """Return a mask of the cells whose movies share a bucket in at least one hash table."""
        has_collision = np.zeros(
            np.broadcast_shapes(self.rows.shape, self.columns.shape), bool
        )
        for row_buckets, col_buckets in self.tile.buckets(*lsh_params):
            has_collision |= row_buckets[self.rows] == col_buckets[self.columns]
        return has_collision


@dataclass(frozen=True)
class ProximityMetric:
    """A distance or similarity metric between movies.

    Attributes:
        measure: Function that scores cells, returning NaN where two movies cannot be neighbours.
        sign: 1 if a smaller score is closer, -1 if a larger one is.
        buckets: Optional LSH parameters. If set, only movies that share a bucket can be neighbours.
    """

    measure: Callable[[CellIndices], np.ndarray]
    sign: int
    buckets: LshBucketParams | None = None

    def scores(self, cells: CellIndices) -> np.ndarray:
        """Score the cells, with NaN for self-pairs and, if ``buckets`` is set, for pairs that share no bucket."""
        eligible = cells.row_ids != cells.column_ids
        if self.buckets:
            eligible &= cells.share_bucket(self.buckets)
        if 2 * eligible.sum() > eligible.size:
            return np.where(eligible, self.measure(cells), np.nan)
        scores, (row_idx, col_idx) = np.full(
            eligible.shape, np.nan
        ), np.broadcast_arrays(cells.rows, cells.columns)
        scores[eligible] = self.measure(
            CellIndices(cells.tile, row_idx[eligible], col_idx[eligible])
        )
        return scores

    def sort_keys(self, scores: np.ndarray) -> np.ndarray:
        """Convert scores to sort keys that order the closest first, replacing NaN with infinity."""
        return np.where(
            np.isnan(scores), np.inf, np.round(self.sign * scores, DECIMALS)
        )


def euclidean_metric(lsh_params: LshBucketParams | None = None) -> ProximityMetric:
    """Create a squared Euclidean distance metric, optionally restricted to movies that share an LSH bucket."""
    return ProximityMetric(lambda cells: cells.squared_distance(), 1, lsh_params)


def pearson_metric(n_users: int, positive_only: bool = False) -> ProximityMetric:
    """Create a similarity metric from the signed Pearson correlation over ``n_users`` users."""

    def compute_correlation(cells: CellIndices) -> np.ndarray:
        correlation = cells.correlation(n_users)
        return (
            np.where(correlation > 0, correlation, np.nan)
            if positive_only
            else correlation
        )

    return ProximityMetric(compute_correlation, sign=-1)


@dataclass(frozen=True)
class MovieSpace:
    """The data and tiling for pairwise comparison of the movies in a utility matrix.

    Attributes:
        matrix: The rating matrix.
        tiling: How movies and users are partitioned.
        rows: The query movies, with their per-movie aggregates and optional projections.
        columns: The candidate movies, in the same format; usually the same as ``rows``.
        sums: Names of the co-rating sums available in each tile.
        products: Those sums by tile. A single shard needs no aggregation across tasks, so in that case
            this is None and each task computes its tile's products from ``pairings``.
        pairings: Each user's ratings of the row movies, paired with their ratings of the column movies.
    """

    matrix: RatingMatrix
    tiling: Tiling
    rows: DataFrame
    columns: DataFrame
    sums: list[str]
    products: DataFrame | None
    pairings: DataFrame | None = None

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        *,
        projections: DataFrame | None = None,
        count_common: bool = False,
        all_pairs: bool = False,
        probes: tuple[DataFrame, DataFrame] | None = None,
    ) -> MovieSpace:
        """Build a `MovieSpace` from a rating matrix.

        Args:
            matrix: The rating matrix.
            projections: ``(movie_id, projections)``, for metrics that use LSH buckets.
            count_common: Whether to also compute ``n_common``, so tiles include co-rated pairs whose dot product is 0.
            all_pairs: Whether callers may request every cell of a tile, including pairs with no common rater.
            probes: Query movies to use as the rows instead of the matrix's movies, and their ratings.
        """
        tiling = Tiling.of(matrix, all_pairs)
        movies = (
            matrix.movies
            if projections is None
            else matrix.movies.join(projections, "movie_id")
        )
        row_movies, row_ratings = probes or (movies, matrix.ratings)
        sum_names = ["dot", "n_common"] if count_common else ["dot"]
        flagged_ratings = [
            ratings.withColumn("rated", lit(1))
            for ratings in (row_ratings, matrix.ratings)
        ]
        pairings = tiling.pairings(
            *flagged_ratings, [SUMMED_COLUMNS[name] for name in sum_names]
        )
        products = (
            compute_tiled_products(pairings, tiling, sum_names)
            if tiling.shards > 1
            else None
        )
        return cls(matrix, tiling, row_movies, movies, sum_names, products, pairings)

    def narrowed(self, targets: DataFrame) -> MovieSpace:
        """Filter a stored space to the user histories and product rows needed by the materialised ``targets``."""

        def filter_to_targets(df: DataFrame, join_key: str) -> DataFrame:
            return join_lookup(
                prune_by_keys(df, targets, join_key),
                targets.select(join_key).distinct(),
                join_key,
                "left_semi",
            )

        matrix = RatingMatrix(
            materialize(filter_to_targets(self.matrix.ratings, "user_id"))
        )
        tiling = replace(self.tiling, shards=Tiling.of(matrix).shards)
        return replace(
            self,
            matrix=matrix,
            tiling=tiling,
            products=filter_to_targets(self.products, "movie_id"),
        )

    def _tiles(self) -> tuple[dict[str, DataFrame], Callable[..., Tile]]:
        """Return the input DataFrames, grouped by tile, and a function that builds a `Tile` inside a task."""
        sum_names = self.sums
        has_products = self.products is not None

        def build_tile(
            rows: pa.RecordBatch, columns: pa.RecordBatch, cells: pa.RecordBatch
        ) -> Tile:
            return Tile(
                rows,
                columns,
                cells if has_products else multiply_tile(0, cells, sum_names),
            )

        rows = self.tiling.tile_rows(self.rows)
        columns = self.tiling.tile_columns(self.columns)
        return {
            "rows": rows,
            "columns": columns,
            "cells": self.products if has_products else self.pairings,
        }, build_tile

    def map_tiles(
        self, func: Callable[[Tile], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every tile."""
        tile_inputs, build_tile = self._tiles()

        def process_tile(_: int, **batches: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield func(build_tile(**batches))

        return apply_to_groups(process_tile, schema, self.tiling.n_tiles, **tile_inputs)

    def map_histories(
        self,
        targets: DataFrame,
        func: Callable[[Tile, Iterable[Pairings]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Pair targets with the same user's ratings, and apply ``func`` to each tile and its pairings.

        ``targets`` holds ``(user_id, movie_id, label)`` with no duplicate user-movie pairs. A target is processed
        once for each panel in which its user has ratings, and skipped if the user has none. Each task holds
        one tile in memory and streams its users in chunks.
        """
        (tile_inputs, build_tile), tiling, limits = (
            self._tiles(),
            self.tiling,
            Limits.of(self.matrix.spark),
        )

        def process_tile(
            _: int, pairings: Iterable[pa.RecordBatch], **batches: pa.RecordBatch
        ) -> Iterable[pa.RecordBatch]:
            return func(
                build_tile(**batches),
                Pairings.in_pieces(pairings, limits.ratings_per_piece),
            )

        strip_shards = tiling.strip_shards(targets, self.matrix.ratings)
        replicated_inputs = {
            name: tiling.for_every_shard(df, strip_shards)
            for name, df in tile_inputs.items()
        }
        pairings = tiling.pairings(
            targets, self.matrix.ratings, ["label"], strip_shards
        )
        return stream_cogroups(
            process_tile,
            schema,
            tiling.shards * tiling.n_tiles,
            pairings,
            **replicated_inputs,
        )
