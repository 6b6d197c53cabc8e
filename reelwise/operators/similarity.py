"""Pairwise movie similarity and nearest neighbour search."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    flatten,
    isnan,
    shiftright,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from reelwise.functions import arrays
from reelwise.functions.metrics import zero_if_negligible
from reelwise.operators import co_ratings
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import (
    CellIndices,
    ProximityMetric,
    MovieSpace,
    Tile,
    euclidean_metric,
    pearson_metric,
)
from reelwise.operators.partitioning import top_k_per_group
from reelwise.sources.folders import materialize, release
from reelwise.sources.reports import create_literal_table

# Two movies are neighbours if the distance between their label vectors is below this threshold.
DISTANCE_THRESHOLD = 70

# Number of bits of the squared distance resolved by each pass of the quantile search.
_BITS_PER_PASS = 16


def compute_cosine_similarities(matrix: RatingMatrix) -> DataFrame:
    """Return `co_ratings.pair_sums` with each pair's ``cosine`` similarity, which is null if either norm is 0."""
    norms = materialize(
        matrix.movies.select("movie_id", sqrt("squared_norm").alias("norm"))
    )
    return (
        co_ratings.pair_sums(matrix)
        .join(norms.toDF("movie_a", "norm_a"), "movie_a")
        .join(norms.toDF("movie_b", "norm_b"), "movie_b")
        .withColumn("cosine", try_divide("dot", col("norm_a") * col("norm_b")))
        .select("movie_a", "movie_b", "n_common", "dot", "cosine")
    )


def correlations(matrix: RatingMatrix) -> DataFrame:
    """Return ``(movie_a, movie_b, correlation)`` for co-rated movies. Undefined correlations are null."""
    n_users = matrix.n_users

    def compute_tile_correlations(tile: Tile) -> pa.RecordBatch:
        cells = tile.co_rated().ascending()
        return arrays.to_record_batch(
            movie_a=cells.row_ids,
            movie_b=cells.column_ids,
            value=cells.correlation(n_users),
        )

    space = MovieSpace.of(matrix, count_common=True)
    value = col("value")
    pairs = space.map_tiles(
        compute_tile_correlations, "movie_a bigint, movie_b bigint, value double"
    )
    return pairs.select(
        "movie_a",
        "movie_b",
        when(~isnan(value), zero_if_negligible(value, 1e-12)).alias("correlation"),
    )


def _filter_within_threshold(
    candidates: CellIndices, distance: ProximityMetric, threshold: float
) -> tuple[CellIndices, np.ndarray]:
    """Return the candidate cells with distance strictly below ``threshold``, and their squared distances."""
    sq_distances = distance.measure(candidates)
    return candidates.where(sq_distances < threshold**2), sq_distances[
        sq_distances < threshold**2
    ].astype(np.int64)


def find_pairs_within(
    space: MovieSpace, distance: ProximityMetric, threshold: float
) -> DataFrame:
    """Return ``(movie_a, movie_b, squared_distance)`` for all pairs strictly closer than ``threshold``."""

    def find_tile_pairs(tile: Tile) -> pa.RecordBatch:
        cells, sq_distances = _filter_within_threshold(
            tile.within_reach(threshold, distance.buckets).ascending(),
            distance,
            threshold,
        )
        return arrays.to_record_batch(
            movie_a=cells.row_ids,
            movie_b=cells.column_ids,
            squared_distance=sq_distances,
        )

    return space.map_tiles(
        find_tile_pairs, "movie_a bigint, movie_b bigint, squared_distance bigint"
    )


def build_neighbour_lists(
    space: MovieSpace, distance: ProximityMetric, threshold: float
) -> DataFrame:
    """Return each movie's ``neighbours`` strictly closer than ``threshold``, including itself, sorted by id."""

    def build_tile_lists(tile: Tile) -> pa.RecordBatch:
        candidates = tile.within_reach(threshold, distance.buckets)
        matches, _ = _filter_within_threshold(
            candidates.where(candidates.row_ids != candidates.column_ids),
            distance,
            threshold,
        )
        diagonal_ids, rows, columns = np.intersect1d(
            tile.row_ids, tile.column_ids, return_indices=True
        )
        insert_positions = np.searchsorted(
            matches.rows * tile.width + matches.columns, rows * tile.width + columns
        )
        sizes = matches.per_row() + np.isin(tile.row_ids, diagonal_ids)
        neighbours = arrays.to_list_array(
            np.insert(matches.column_ids, insert_positions, diagonal_ids), sizes
        )
        return arrays.to_record_batch(movie_id=tile.row_ids, neighbours=neighbours)

    lists_df = space.map_tiles(
        build_tile_lists, "movie_id bigint, neighbours array<bigint>"
    )
    if space.tiling.panels > 1:
        lists_df = lists_df.groupBy("movie_id").agg(
            sort_array(flatten(collect_list("neighbours"))).alias("neighbours")
        )
    return lists_df.select(
        "movie_id",
        size("neighbours").cast("bigint").alias("n_neighbours"),
        "neighbours",
    )


def _top_k_per_row(cells: CellIndices, keys: np.ndarray, k: int) -> np.ndarray:
    """Return a mask over the flat ``cells`` for each row's ``k`` smallest finite keys. Ties go to the smaller id."""
    sizes = cells.per_row()
    mask = np.zeros(len(keys), bool)
    for _, positions, is_valid in arrays.iter_padded_runs(
        arrays.get_run_offsets(sizes), sizes
    ):
        mask[
            positions[
                arrays.find_k_smallest_per_row(
                    np.where(is_valid, keys[positions], np.inf), k
                )
            ]
        ] = True
    return mask


def _find_top_neighbours(
    matrix: RatingMatrix, metric: ProximityMetric, k: int, n_shortest: int = 0
) -> DataFrame:
    """Return ``(movie_id, place, neighbour_id, score)`` for each movie's ``k`` nearest neighbours.

    Candidates are the co-rated movies plus the ``n_shortest`` movies with the smallest norms.
    Ties go to the smaller id.
    """

    def find_tile_top_k(tile: Tile) -> pa.RecordBatch:
        cells = tile.co_rated(n_shortest)
        scores = metric.scores(cells)
        keys = metric.sort_keys(scores)
        top_k = cells.where(mask := _top_k_per_row(cells, keys, k))
        return arrays.to_record_batch(
            movie_id=top_k.row_ids,
            neighbour_id=top_k.column_ids,
            score=scores[mask],
            key=keys[mask],
        )

    schema = "movie_id bigint, neighbour_id bigint, score double, key double"
    candidates = MovieSpace.of(matrix).map_tiles(find_tile_top_k, schema)
    top_k_df = top_k_per_group(candidates, ["movie_id"], ["key", "neighbour_id"], k)
    return top_k_df.select("movie_id", "place", "neighbour_id", "score")


def find_nearest_movies(matrix: RatingMatrix, k: int) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by squared Euclidean distance.

    Among movies that share no rater with a given movie, those with the smallest norms are nearest.
    """
    return _find_top_neighbours(matrix, euclidean_metric(), k, n_shortest=k + 1)


def find_most_correlated(matrix: RatingMatrix, k: int) -> DataFrame:
    """Return each movie's top ``k`` neighbours by positive Pearson correlation, which requires a common rater."""
    return _find_top_neighbours(
        matrix, pearson_metric(matrix.n_users, positive_only=True), k
    )


def search_buckets(
    space: MovieSpace, distance: ProximityMetric, k: int, threshold: float
) -> DataFrame:
    """Find the ``k`` nearest LSH candidates for each row of a hashed space, and count those below ``threshold``.

    Candidates are the movies that share a bucket with the row's movie, excluding the movie itself.
    Returns ``movie_id``, ``neighbour_ids``, ``squared_distances`` and ``n_close``.
    """

    def search_tile(tile: Tile) -> pa.RecordBatch:
        candidates = tile.bucket_mates(distance.buckets)
        candidates = candidates.where(candidates.row_ids != candidates.column_ids)
        sq_distances = distance.measure(candidates)
        top_k = candidates.where(mask := _top_k_per_row(candidates, sq_distances, k))
        return arrays.to_record_batch(
            movie_id=tile.row_ids,
            squared=arrays.to_list_array(
                sq_distances[mask].astype(np.int64), top_k.per_row()
            ),
            ids=arrays.to_list_array(top_k.column_ids, top_k.per_row()),
            n_close=candidates.where(sq_distances < threshold**2).per_row(),
        )

    tile_results = space.map_tiles(
        search_tile,
        "movie_id bigint, squared array<bigint>, ids array<bigint>, n_close bigint",
    )
    merged_top_k = F.slice(
        sort_array(flatten(collect_list(arrays_zip("squared", "ids")))), 1, k
    )
    list_columns = merged_top_k["ids"].alias("neighbour_ids"), merged_top_k[
        "squared"
    ].alias("squared_distances")
    return tile_results.groupBy("movie_id").agg(
        *list_columns, F.sum("n_close").alias("n_close")
    )


def measure_lsh_recall(
    space: MovieSpace,
    threshold: float,
    bucket_lengths: Sequence[float],
    table_counts: Sequence[int],
) -> DataFrame:
    """Return recall per LSH setting, with counts of true neighbour pairs, candidate pairs and their overlap."""
    settings = list(product(map(float, bucket_lengths), table_counts))

    def count_pairs(tile: Tile) -> pa.RecordBatch:
        true_pairs, _ = _filter_within_threshold(
            tile.within_reach(threshold).ascending(), euclidean_metric(), threshold
        )
        return arrays.to_record_batch(
            bucket_len=np.array([length for length, _ in settings]),
            n_hash_tables=np.array([n_tables for _, n_tables in settings], np.int32),
            n_true=np.full(len(settings), len(true_pairs.rows)),
            n_candidates=np.array(
                [
                    len(tile.bucket_mates(setting).ascending().rows)
                    for setting in settings
                ]
            ),
            n_found=np.array(
                [true_pairs.share_bucket(setting).sum() for setting in settings]
            ),
        )

    schema = "bucket_len double, n_hash_tables int, n_true bigint, n_candidates bigint, n_found bigint"
    zero_counts = create_literal_table(
        space.matrix.spark, [(*setting, 0, 0, 0) for setting in settings], schema
    )
    return (
        space.map_tiles(count_pairs, schema)
        .unionByName(zero_counts)
        .groupBy("bucket_len", "n_hash_tables")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_true", "n_candidates", "n_found")]
        )
        .withColumn("recall", try_divide("n_found", "n_true"))
    )


def _compute_pair_count_deltas(matrix: RatingMatrix) -> DataFrame:
    """Return ``(squared, change)``: the correction for co-rated pairs to the pair count at each squared distance."""

    def compute_tile_deltas(tile: Tile) -> pa.RecordBatch:
        cells = tile.co_rated().ascending()
        norm_sums, n_removed = np.unique(
            cells.squared_norms().astype(np.int64), return_counts=True
        )
        sq_distances, n_added = np.unique(
            cells.squared_distance().astype(np.int64), return_counts=True
        )
        return arrays.to_record_batch(
            squared=np.r_[norm_sums, sq_distances], change=np.r_[-n_removed, n_added]
        )

    deltas_df = MovieSpace.of(matrix).map_tiles(
        compute_tile_deltas, "squared bigint, change bigint"
    )
    return deltas_df.groupBy("squared").agg(F.sum("change").alias("change"))


def _build_norm_sum_counter(matrix: RatingMatrix) -> tuple[Callable[[int], int], int]:
    """Return a function counting pairs whose squared norms sum to less than a limit, and an upper bound on that sum.

    The distinct squared norms are held on the driver. There are at most ``sqrt(2 * total)`` of them,
    where ``total`` is their sum.
    """
    histogram = (
        matrix.movies.groupBy("squared_norm").count().toArrow().sort_by("squared_norm")
    )
    norms = histogram["squared_norm"].to_numpy()
    counts = histogram["count"].to_numpy()
    cumulative_counts = np.r_[0, np.cumsum(counts)]

    def count_pairs_below(limit: int) -> int:
        return (
            int(
                counts @ cumulative_counts[np.searchsorted(norms, limit - norms)]
                - counts[2 * norms < limit].sum()
            )
            // 2
        )

    return count_pairs_below, 2 * int(norms[-1])


def compute_distance_quantiles(
    matrix: RatingMatrix, quantiles: Sequence[float]
) -> DataFrame:
    """Compute exact distance quantiles over all movie pairs while enumerating only the co-rated pairs.

    Every pair is first counted at the sum of its squared norms, which needs only a histogram of the norms.
    The counts are then corrected using the actual squared distances of co-rated pairs. Each quantile is found
    by radix selection, most significant bits first, so each pass collects a bounded number of counts.
    """
    schema = "quantile double, n_pairs bigint, distance double"
    n_pairs = math.comb(matrix.n_movies, 2)
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError(f"quantiles must lie between 0 and 1: {quantiles}")
    if not n_pairs:
        return create_literal_table(matrix.spark, [], schema)
    (count_norm_sums_below, upper_bound), deltas_df = _build_norm_sum_counter(
        matrix
    ), materialize(_compute_pair_count_deltas(matrix))

    def extend_prefix(
        q: float, prefix: int, delta_below: int, bin_deltas: dict[int, int], shift: int
    ) -> tuple[int, int]:
        """Return the quantile's extended bit prefix and the cumulative pair count delta below it."""
        bins = range(prefix << _BITS_PER_PASS, (prefix + 1) << _BITS_PER_PASS)
        cumulative_deltas = np.cumsum(
            [delta_below, *(bin_deltas.get(bin_id, 0) for bin_id in bins)]
        )

        def count_pairs_through(bin_id: int) -> int:
            return (
                count_norm_sums_below((bin_id + 1) << shift)
                + cumulative_deltas[bin_id + 1 - bins.start]
            )

        index = bisect_left(
            bins, max(1, math.ceil(q * n_pairs)), key=count_pairs_through
        )
        return bins[index], cumulative_deltas[index]

    search_states = dict.fromkeys(quantiles, (0, 0))
    for shift in reversed(range(0, upper_bound.bit_length(), _BITS_PER_PASS)):
        prefixes = [prefix for prefix, _ in search_states.values()]
        candidate_deltas = deltas_df.where(
            shiftright("squared", shift + _BITS_PER_PASS).isin(prefixes)
        )
        bin_deltas = dict(
            candidate_deltas.groupBy(shiftright("squared", shift))
            .agg(F.sum("change"))
            .collect()
        )
        search_states = {
            q: extend_prefix(q, *state, bin_deltas, shift)
            for q, state in search_states.items()
        }
    release(deltas_df)
    rows = [
        (float(q), n_pairs, math.sqrt(sq_distance))
        for q, (sq_distance, _) in search_states.items()
    ]
    return create_literal_table(matrix.spark, rows, schema)
