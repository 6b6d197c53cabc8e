"""Exact top-k inner product search using a pivot-distance index (iDistance; Jagadish et al., TODS 2005).

Vectors are augmented with one extra dimension so that they all have the same norm, which reduces maximum
inner product search to nearest neighbor search. Each vector is keyed by its nearest pivot and its distance
to that pivot, then range-partitioned into segments. By the triangle inequality, a vector can only be within
``r`` of a query if their distances to the pivot differ by at most ``r``.

Queries are processed in blocks. Each block first searches the segments overlapping its own key range to
get a search radius per query, then searches only the remaining segments within those radii. Within a
segment, annuli are scanned nearest first until the lower bound exceeds the k-th best distance. Pruning
depends on the data: it skips most of the work on clustered vectors, but almost none on uniformly
distributed high-dimensional vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

from reelwise.functions.arrays import (
    flatten_lists,
    lengths,
    concat_ranges,
    to_record_batch,
    table_to_batch,
    lists_to_matrix,
)
from reelwise.functions.randomness import DEFAULT_SEED, hash_bucket
from reelwise.operators.partitioning import top_k_per_group
from reelwise.sources.folders import materialize, release

# Inner products fit in 64 bits when both norms are below this limit.
MAX_NORM = 2.0**31
_NO_SCORE_THRESHOLD = -(2**63)
_DISTANCE_BINS = 512
_QUERY_BATCH_SIZE = 256
# Bounds are relaxed by this fraction of the largest norm, which far exceeds any rounding error.
_TOLERANCE = 1e-6

_KEYED_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, pivot int, distance double"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class IndexSettings:
    """Partitioning and performance settings. These do not affect search results.

    Attributes:
        pivots: Number of reference points to fit with k-means.
        pivot_sample: Number of vectors sampled to fit the pivots. All vectors are still indexed.
        segment_vectors: Average number of vectors searched per task.
        annulus_vectors: Number of vectors scored or pruned as a unit.
        block_queries: Average number of queries processed per task.
        seed: Random seed for sampling.
    """

    pivots: int = 64
    pivot_sample: int = 4096
    segment_vectors: int = 16_384
    annulus_vectors: int = 256
    block_queries: int = 16_384
    seed: int = DEFAULT_SEED


def _squared_norm(vector: Column | str) -> Column:
    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if any component is null or non-finite, or if the scaled vector could overflow a score.
    """
    scaled = transform(embedding, lambda x: scale * x.cast("double"))
    return when(
        _squared_norm(scaled) < MAX_NORM**2, transform(scaled, lambda x: floor(x))
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``, keeping the lexicographically largest vector."""
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.where(
        col("vec_id").isNotNull() & (_squared_norm("vector") < MAX_NORM**2)
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width``.

    Neither padding nor truncation changes the inner product with an indexed vector.
    """
    sizes = lengths(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = flatten_lists(vectors)[
        concat_ranges(0, sizes) < width
    ]
    return matrix


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SphereTransform:
    """Maps ``width``-dimensional vectors onto a sphere where a higher inner product means a smaller distance."""

    width: int
    radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Append a component to each indexed vector so that its norm equals ``radius``."""
        residual = self.radius**2 - (vectors.astype(float) ** 2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(residual, 0))])

    def stretch(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scale queries to norm ``radius``, which preserves their rankings.

        Returns the scaled queries and their scale factors. A zero vector has factor 0.
        """
        norms = np.linalg.norm(queries.astype(float), axis=1)
        factors = np.divide(
            self.radius, norms, out=np.zeros(len(norms)), where=norms > 0
        )
        return (
            np.column_stack([queries * factors[:, None], np.zeros(len(queries))]),
            factors,
        )

    def reach(
        self, factor: np.ndarray | Column, score: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return the search radius around a scaled query that covers all vectors scoring at least ``score``."""
        return (
            (2 + _TOLERANCE) * self.radius**2 - 2 * factor * score
        ) ** 0.5 + _TOLERANCE * self.radius


def _fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    pivots = points[:n_pivots].copy()
    for _ in range(8):
        labels = _compute_pivot_distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return pivots


def _assign_nearest_pivot(
    batch: pa.RecordBatch, distances: np.ndarray, /, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Return each vector with its nearest pivot and its distance to that pivot."""
    pivot = distances.argmin(axis=1).astype(np.int32)
    distance = distances.min(axis=1)
    return to_record_batch(
        vec_id=batch["vec_id"],
        vector=batch["vector"],
        pivot=pivot,
        distance=distance,
        **extra_columns,
    )


def _partition_by_key_range(
    keyed: DataFrame, sphere: _SphereTransform, target_size: int, partition_column: str
) -> DataFrame:
    """Assign rows to key-range partitions of about ``target_size`` rows and materialize the result.

    Rows with nearly equal keys are spread across their bin's row range by hashing the id, so duplicates
    of a vector produce more partitions instead of skewed ones.
    """
    distance_bin = floor(col("distance") / (2 * sphere.radius) * (_DISTANCE_BINS - 1))
    binned = keyed.withColumn("bin", col("pivot") * _DISTANCE_BINS + distance_bin)
    # Safe to collect: at most one row per pivot and distance bin.
    counts = binned.groupBy("bin").count().toArrow().sort_by("bin")
    sizes = counts["count"].to_numpy()
    bin_offsets = keyed.sparkSession.createDataFrame(
        counts.append_column("before", pa.array(np.cumsum(sizes) - sizes))
    )
    partition_id = floor(
        (col("before") + hash_bucket(col("count"), "vec_id")) / target_size
    )
    return materialize(
        binned.join(broadcast(bin_offsets), "bin").select(
            *keyed.columns, partition_id.alias(partition_column)
        )
    )


def _select_top_k(candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidates per query and a mask marking those ranked k-th.

    Each column of ``candidates`` is a ``(query, id, score)`` triple.
    """
    candidates = candidates[
        :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
    ]
    rank = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    return candidates[:, rank < k], rank[rank < k] == k - 1


def search_segment(
    queries: pa.Table,
    segment: pa.Table,
    sphere: _SphereTransform,
    k: int,
    annulus_vectors: int,
    skip_self: bool,
) -> tuple[pa.Table, int]:
    """Find each query's top ``k`` matches in a segment, using its ``floor`` as the minimum score.

    Returns the matches and the number of inner products computed.
    """
    sort_keys = [("pivot", "ascending"), ("distance", "ascending")]
    segment, queries = table_to_batch(segment.sort_by(sort_keys)), table_to_batch(
        queries.sort_by(sort_keys)
    )
    ids, pivot, distance = (
        segment[name].to_numpy() for name in ("vec_id", "pivot", "distance")
    )
    vectors = _matrix(segment["vector"], sphere.width)
    starts = np.flatnonzero(
        (np.arange(len(ids)) - np.searchsorted(pivot, pivot)) % annulus_vectors == 0
    )
    ends = np.r_[starts[1:], len(ids)]

    results, n_products = [], 0
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        query_ids, factors, min_scores = (
            batch[name].to_numpy().copy() for name in ("vec_id", "factor", "floor")
        )
        query_vectors = _matrix(batch["vector"], sphere.width)
        # Multiplication is faster in float64, and exact as long as every sum fits in 53 bits.
        exact_dtype = (
            float
            if np.linalg.norm(query_vectors.astype(float), axis=1).max() * sphere.radius
            < 2**52
            else np.int64
        )
        pivot_distances = lists_to_matrix(batch["to_pivots"])[:, pivot[starts]]
        # A vector is no farther from its own pivot than from the query's pivot, which gives a third lower bound.
        hyperplane_bound = (pivot_distances - batch["distance"].to_numpy()[:, None]) / 2
        lower_bounds = np.maximum.reduce(
            [
                pivot_distances - distance[ends - 1],
                distance[starts] - pivot_distances,
                hyperplane_bound,
            ]
        )

        top_k = np.empty((3, 0), np.int64)
        for annulus in np.argsort(lower_bounds.min(axis=0)):
            search_radius = sphere.reach(factors, min_scores)
            if lower_bounds[:, annulus].min() > search_radius.max():
                break
            active = np.flatnonzero(lower_bounds[:, annulus] <= search_radius)
            annulus_slice = slice(starts[annulus], ends[annulus])
            scores = (
                query_vectors[active].astype(exact_dtype)
                @ vectors[annulus_slice].T.astype(exact_dtype)
            ).astype(np.int64)
            n_products += scores.size
            row, column = np.nonzero(scores >= min_scores[active, None])
            candidates = np.stack(
                [active[row], ids[annulus_slice][column], scores[row, column]]
            )
            if skip_self:
                candidates = candidates[:, query_ids[candidates[0]] != candidates[1]]
            top_k, is_kth = _select_top_k(np.hstack([top_k, candidates]), k)
            min_scores[top_k[0, is_kth]] = top_k[2, is_kth]
        results.append(
            to_record_batch(
                query_id=query_ids[top_k[0]],
                vec_id=top_k[1].copy(),
                score=top_k[2].copy(),
            )
        )
    return pa.Table.from_batches(results), n_products


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index backed by two tables materialized in the shared folder.

    ``vectors`` holds each vector with its ``pivot``, ``distance`` and ``segment``. ``directory`` holds the
    minimum (``inner``) and maximum (``outer``) distance for each segment and pivot.
    """

    sphere: _SphereTransform
    pivots: np.ndarray
    vectors: DataFrame
    directory: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> PivotIndex:
        """Build an index from a DataFrame with ``vec_id`` and an integer ``vector`` column; see `quantize`.

        For both indexed vectors and queries, a row is dropped if its id, vector or any component is null, or
        if its norm is at least `MAX_NORM`. Duplicate ids keep the lexicographically largest vector. Shorter
        vectors are zero-padded. Other columns are ignored, and an empty index returns no matches.
        """
        valid_vectors = materialize(_select_valid_vectors(vectors))
        width, max_squared_norm = valid_vectors.agg(
            F.max(size("vector")), F.max(_squared_norm("vector"))
        ).first()
        sphere = _SphereTransform(width or 0, max(max_squared_norm or 0, 1) ** 0.5)
        sample = (
            valid_vectors.orderBy(xxhash64(lit(settings.seed), "vec_id"))
            .limit(settings.pivot_sample)
            .toArrow()
        )
        points = sphere.lift(_matrix(table_to_batch(sample)["vector"], sphere.width))
        pivots = (
            _fit_pivots(points, settings.pivots) if len(points) else np.zeros((1, 1))
        )

        def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pivot_distances = _compute_pivot_distances(
                    sphere.lift(_matrix(batch["vector"], sphere.width)), pivots
                )
                yield _assign_nearest_pivot(batch, pivot_distances)

        keyed = _partition_by_key_range(
            valid_vectors.mapInArrow(assign_keys, _KEYED_VECTOR_SCHEMA),
            sphere,
            settings.segment_vectors,
            "segment",
        )
        release(valid_vectors)
        distance_range = F.min("distance").alias("inner"), F.max("distance").alias(
            "outer"
        )
        return cls(
            sphere,
            pivots,
            keyed,
            materialize(keyed.groupBy("segment", "pivot").agg(*distance_range)),
            settings,
        )

    def keyed_queries(self, queries: DataFrame) -> DataFrame:
        """Key queries by pivot and distance, adding ``to_pivots`` distances, a scale ``factor`` and a ``block`` id."""
        sphere, pivots = self.sphere, self.pivots

        def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, factors = sphere.stretch(_matrix(batch["vector"], sphere.width))
                pivot_distances = _compute_pivot_distances(points, pivots)
                yield _assign_nearest_pivot(
                    batch, pivot_distances, to_pivots=pivot_distances, factor=factors
                )

        keyed = materialize(_select_valid_vectors(queries)).mapInArrow(
            assign_keys,
            f"{_KEYED_VECTOR_SCHEMA}, to_pivots array<double>, factor double",
        )
        return _partition_by_key_range(
            keyed, sphere, self.settings.block_queries, "block"
        )

    def _visit(
        self, block_segments: DataFrame, blocks: DataFrame, k: int, skip_self: bool
    ) -> DataFrame:
        """Return the top ``k`` matches per query for each ``(block, segment)`` pair."""
        sphere = self.sphere
        annulus_vectors = self.settings.annulus_vectors

        def search_group(queries: pa.Table, segment: pa.Table) -> pa.Table:
            return search_segment(
                queries, segment, sphere, k, annulus_vectors, skip_self
            )[0]

        query_groups = blocks.join(block_segments, "block").groupBy("block", "segment")
        candidate_vectors = self.vectors.join(
            block_segments.toDF("visitor", "visited"), col("segment") == col("visited")
        )
        return query_groups.cogroup(
            candidate_vectors.groupBy("visitor", "visited")
        ).applyInArrow(search_group, _MATCH_SCHEMA)

    def _gaps(
        self, queries: DataFrame, min_distance: Column | str, max_distance: Column | str
    ) -> DataFrame:
        """Return the ``gap`` between block and segment distance ranges for each ``(block, pivot, segment)``."""
        block_ranges = queries.groupBy("block", "pivot").agg(
            F.min(min_distance).alias("near"), F.max(max_distance).alias("far")
        )
        gap = greatest(col("inner") - col("far"), col("near") - col("outer"), lit(0.0))
        return block_ranges.join(self.directory, "pivot").select(
            "block", "pivot", "segment", gap.alias("gap")
        )

    def _home_segments(self, blocks: DataFrame) -> DataFrame:
        """Return ``(block, segment)`` pairs for the segments overlapping or nearest to each block's key range."""
        gaps = self._gaps(blocks, "distance", "distance")
        gaps = gaps.withColumn(
            "least", F.min("gap").over(Window.partitionBy("block", "pivot"))
        )
        return gaps.where("gap = least").select("block", "segment").distinct()

    def _reached_segments(self, blocks: DataFrame) -> DataFrame:
        """Return ``(block, segment)`` pairs where a vector could meet some query's minimum score (``floor``)."""
        search_radius = self.sphere.reach(col("factor"), col("floor"))
        pivot_distance = col("away")
        query_pivots = blocks.select(
            "block",
            "distance",
            "factor",
            "floor",
            posexplode("to_pivots").alias("pivot", "away"),
        )
        candidates = query_pivots.where(
            pivot_distance - col("distance") <= 2 * search_radius
        )
        return (
            self._gaps(
                candidates,
                pivot_distance - search_radius,
                pivot_distance + search_radius,
            )
            .where("gap = 0")
            .select("block", "segment")
        )

    def search(self, queries: DataFrame, k: int, skip_self: bool = True) -> DataFrame:
        """Find up to ``k`` matches with the highest inner product for each query (``vec_id``, ``vector``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id. If
        ``skip_self`` is set, the indexed vector with the same id as the query is excluded.
        """
        blocks = self.keyed_queries(queries)
        order = [desc("score"), "vec_id"]
        initial_segments = materialize(self._home_segments(blocks))
        initial_matches = self._visit(
            initial_segments,
            blocks.withColumn("floor", lit(_NO_SCORE_THRESHOLD)),
            k,
            skip_self,
        )
        initial_matches = materialize(
            top_k_per_group(initial_matches, ["query_id"], order, k)
        )

        min_scores = (
            initial_matches.where(col("place") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        blocks = blocks.join(min_scores, "vec_id", "left").withColumn(
            "floor", coalesce("floor", lit(_NO_SCORE_THRESHOLD))
        )
        blocks = materialize(blocks)
        remaining_segments = materialize(
            self._reached_segments(blocks).subtract(initial_segments)
        )

        matches = initial_matches.drop("place").union(
            self._visit(remaining_segments, blocks, k, skip_self)
        )
        top_k = top_k_per_group(matches, ["query_id"], order, k)
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
