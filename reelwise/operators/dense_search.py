"""Approximate nearest neighbour search on dense vectors using spherical filters (Andoni et al., SODA 2017).

A fixed number of random directions from the data's centre define cells, and each vector is assigned to
the few cells it aligns with best. Only vectors that share a cell are compared. The collision probability
depends only on the angle between two vectors, so recall and the replication factor are independent of
table size. Cells are split into chunks, and each pair of chunks is compared in one step of bounded size.

Exact search is the fallback where cells are insufficient: in a join, for vectors so near the centre that
a match can lie in any direction; in a neighbour search, for vectors with too few neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sinh,
    size,
    sort_array,
    xxhash64,
)

from reelwise.functions import arrays
from reelwise.functions.randomness import DEFAULT_SEED, hash_bucket
from reelwise.limits import Limits, get_parallelism, pieces
from reelwise.operators.partitioning import (
    apply_to_groups,
    join_lookup,
    replicate,
    top_k_per_group,
)
from reelwise.sources.folders import materialize

_PAIR_SCHEMA = "id bigint, other_id bigint, distance double"
_DISTANCES_PER_BATCH = 1 << 21
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class CellPlan:
    """Parameters that control candidate pair generation.

    Two unrelated vectors share ``cells_per_vector**2 / n_cells`` cells on average. For larger tables,
    increase ``n_cells`` and, to a lesser degree, ``cells_per_vector``. If true neighbours are much closer
    than other vectors, far fewer cells per vector are needed.

    Attributes:
        n_cells: Number of random directions.
        cells_per_vector: Number of cells each vector is assigned to, and so its shuffle replication factor.
        widest_angle: Maximum angle between two vectors, in degrees, for which cell search is relied on.
            With the default cells, recall at this angle is 90%.
        seed: Random seed for the directions.
    """

    n_cells: int = 4096
    cells_per_vector: int = 40
    widest_angle: float = 69.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            not 1 <= self.cells_per_vector <= self.n_cells
            or not 0 < self.widest_angle <= 90
        ):
            raise ValueError(
                f"need 1 to n_cells cells per vector, and an angle of up to 90 degrees: {self}"
            )


DEFAULT_CELL_PLAN = CellPlan()


def select_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return ``(id, vector)`` for embeddings with exactly ``dimension`` values, all of them finite."""
    all_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_embeddings = embeddings.where((size("embedding") == dimension) & all_finite)
    return valid_embeddings.select(
        col("vec_id").alias("id"), col("embedding").alias("vector")
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.lists_to_matrix(batch["vector"]).astype(float)


def _compute_squared_distance_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute lower bounds on pairwise squared distances in one matrix product, allowing for rounding error."""
    left_sq_norms, right_sq_norms = (
        (points**2).sum(axis=1) * (1 - 1e-13) for points in (left, right)
    )
    augmented = np.column_stack([-2 * left, left_sq_norms, np.ones(len(left))])
    return augmented @ np.column_stack([right, np.ones(len(right)), right_sq_norms]).T


Selector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _select_pairs(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    selector: Selector,
    skip_mask: np.ndarray | bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that ``selector`` picks from the bounds, with exact distances and without self-pairs."""
    ids = left["id"].to_numpy()
    other_ids = right["id"].to_numpy()
    points = _to_matrix(left)
    other_points = _to_matrix(right)
    bounds = _compute_squared_distance_bounds(points, other_points)
    bounds[skip_mask | (ids[:, None] == other_ids)] = np.inf
    pair_indices = np.stack(selector(bounds))
    for start in range(0, pair_indices.shape[1], _PAIRS_PER_BATCH):
        rows, columns = pair_indices[:, start : start + _PAIRS_PER_BATCH]
        distance = np.linalg.norm(points[rows] - other_points[columns], axis=1)
        yield arrays.to_record_batch(
            id=ids[rows], other_id=other_ids[columns], distance=distance
        )


def _compute_robust_mean(vectors: DataFrame) -> np.ndarray:
    """Compute a mean that is robust to outliers. Decimal sums make it independent of row order."""
    entries = vectors.select(posexplode("vector").alias("place", "value"))
    means = entries.groupBy("place").agg(
        sinh(avg(asinh("value").cast("decimal(12,9)")))
    )
    return np.array([mean for _, mean in sorted(means.collect())])


def assign_cells(vectors: DataFrame, plan: CellPlan) -> DataFrame:
    """Materialize each vector with its ``radius`` from the centre, its ``cells`` and its best-aligned cell (``home``)."""
    centre = _compute_robust_mean(vectors)
    chunk_size = max(1, _DISTANCES_PER_BATCH // plan.n_cells)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(abs(plan.seed)).standard_normal(
            (len(centre), plan.n_cells)
        )
        directions /= np.linalg.norm(directions, axis=0)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            centred = _to_matrix(chunk) - centre
            projections = centred @ directions
            yield arrays.to_record_batch(
                id=chunk["id"],
                vector=chunk["vector"],
                radius=np.linalg.norm(centred, axis=1),
                cells=np.argpartition(projections, -plan.cells_per_vector, axis=1)[
                    :, -plan.cells_per_vector :
                ],
                home=projections.argmax(axis=1),
            )

    schema = f"id bigint, vector {dict(vectors.dtypes)['vector']}, radius double, cells array<bigint>, home bigint"
    return materialize(vectors.mapInArrow(assign_batches, schema))


def _assign_comparison_steps(
    assignments: DataFrame, chunk_size: int
) -> tuple[DataFrame, int]:
    """Replicate each vector once per comparison ``step``, and return the result with its row count.

    A step compares a cell's ``chunk`` with its ``partner`` chunk, which may be the same chunk.
    """
    n_chunks = ceil(col("count") / chunk_size)
    chunk = col("chunk")
    partner = col("partner")
    members = assignments.select("id", "vector", "home", explode("cells").alias("cell"))
    cell_sizes = materialize(members.groupBy("cell").count().where(col("count") > 1))
    members = (
        members.join(cell_sizes, "cell")
        .withColumn("chunk", hash_bucket(n_chunks, "id"))
        .withColumn("partner", explode(sequence(lit(0), n_chunks - 1)))
        .withColumn(
            "step", xxhash64("cell", least(chunk, partner), greatest(chunk, partner))
        )
    )
    return (
        members.drop("count"),
        cell_sizes.agg(F.sum(col("count") * n_chunks)).first()[0] or 0,
    )


def _iter_slices(
    left: pa.RecordBatch, right: pa.RecordBatch, n_pairs: int
) -> Iterator[pa.RecordBatch]:
    """Split ``left`` into slices that each form about ``n_pairs`` pairs with ``right``; none if ``right`` is empty."""
    slice_size = max(1, n_pairs // max(1, len(right)))
    return (
        left.slice(start, slice_size)
        for start in range(0, len(left) if len(right) else 0, slice_size)
    )


def _search_cells(assignments: DataFrame, selector: Selector) -> DataFrame:
    """Return the selected pairs within each cell, searching in both directions. May contain duplicates."""
    limits = Limits.of(assignments.sparkSession)

    def compare_chunks(_: int, members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for step in arrays.split_batch_by(members.sort_by("id"), "step"):
            chunks = {
                chunk["chunk"][0].as_py(): chunk
                for chunk in arrays.split_batch_by(step, "chunk")
            }
            for chunk in chunks.values():
                right = chunks.get(chunk["partner"][0].as_py(), chunk.slice(0, 0))
                for left in _iter_slices(chunk, right, limits.tile_cells):
                    # Very close vectors share most cells, so pair those with the same home cell only in that cell.
                    home_cells = left["home"].to_numpy()[:, None]
                    skip_mask = (home_cells == right["home"].to_numpy()) & (
                        home_cells != left["cell"][0].as_py()
                    )
                    yield from _select_pairs(left, right, selector, skip_mask)

    members, n_rows = _assign_comparison_steps(
        assignments, limits.vectors_per_block // 8 + 1
    )
    n_groups = max(
        get_parallelism(assignments.sparkSession),
        pieces(n_rows, limits.vectors_per_block),
    )
    members = members.withColumn("group", hash_bucket(n_groups, "step"))
    return apply_to_groups(compare_chunks, _PAIR_SCHEMA, n_groups, members=members)


def _add_exact_search_pairs(
    pairs: DataFrame, queries: DataFrame, vectors: DataFrame, selector: Selector
) -> DataFrame:
    """Union ``pairs`` with the results of a blockwise brute-force search of ``queries`` against ``vectors``."""
    limits = Limits.of(pairs.sparkSession)
    queries = materialize(queries.select("id", "vector"))
    if not (n_queries := queries.count()):
        return pairs

    def compare_blocks(
        _: int, asking: pa.RecordBatch, asked: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        asked = asked.sort_by("id")
        for query_slice in _iter_slices(asking, asked, limits.tile_cells):
            yield from _select_pairs(query_slice, asked, selector)

    n_rows = pieces(n_queries, limits.vectors_per_block)
    n_columns = max(
        pieces(vectors.count(), limits.vectors_per_block),
        get_parallelism(pairs.sparkSession) // n_rows,
    )
    group = (col("row") * n_columns + col("column")).alias("group")
    query_blocks = replicate(
        queries.withColumn("row", hash_bucket(n_rows, "id")), n_columns, "column"
    )
    candidate_blocks = replicate(
        vectors.withColumn("column", hash_bucket(n_columns, "id")), n_rows, "row"
    )
    inputs = {
        "asking": query_blocks.select(group, "id", "vector"),
        "asked": candidate_blocks.select(group, "id", "vector"),
    }
    return pairs.union(
        apply_to_groups(compare_blocks, _PAIR_SCHEMA, n_rows * n_columns, **inputs)
    )


def similarity_join(
    vectors: DataFrame, threshold: float, plan: CellPlan = DEFAULT_CELL_PLAN
) -> DataFrame:
    """Return ``(id_a, id_b, distance)`` for pairs closer than ``threshold``.

    The join is approximate, but has no false positives and always finds identical vectors.
    """

    def select_within_threshold(
        squared_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(squared_distances < threshold**2)

    # Two matching vectors that are both at least this far from the centre span at most ``widest_angle``.
    safe_radius = threshold / (2 * math.sin(math.radians(plan.widest_angle) / 2))
    assignments = assign_cells(vectors, plan)
    central_vectors, candidates = (
        assignments.where(col("radius") < safe_radius + margin)
        for margin in (0, threshold)
    )
    pairs = _search_cells(
        assignments.where(col("radius") >= safe_radius), select_within_threshold
    )
    pairs = _add_exact_search_pairs(
        pairs, central_vectors, candidates, select_within_threshold
    ).where(col("distance") < threshold)
    pair_keys = least("id", "other_id").alias("id_a"), greatest("id", "other_id").alias(
        "id_b"
    )
    return pairs.groupBy(*pair_keys).agg(F.min("distance").alias("distance"))


def find_nearest_neighbours(
    vectors: DataFrame, k: int, plan: CellPlan = DEFAULT_CELL_PLAN
) -> DataFrame:
    """Return ``(id, place, neighbour_id, distance)`` for each vector's ``k`` approximate nearest neighbours.

    Neighbours are ranked nearest first. If there are fewer than ``k`` other vectors, all are returned.
    Among identical vectors, only the ``k + 1`` with the smallest ids can be neighbours, so only those
    are searched. The remaining duplicates take their neighbours from that set, at distance 0.
    """

    def select_nearest(squared_distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.find_k_smallest_per_row(squared_distances, k)

    def keep_top_k(pairs: DataFrame) -> DataFrame:
        deduplicated = (
            pairs.repartition("id")
            .groupBy("id", "other_id")
            .agg(F.min("distance").alias("distance"))
        )
        return top_k_per_group(deduplicated, ["id"], ["distance", "other_id"], k)

    candidates = materialize(
        top_k_per_group(vectors, ["vector"], ["id"], k + 1).drop("place")
    )
    duplicate_groups = (
        candidates.groupBy("vector")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .where(size("ids") > k)
    )
    duplicate_pairs = (
        join_lookup(vectors, duplicate_groups, "vector")
        .where(col("id") > element_at("ids", -1))
        .select(
            "id",
            explode(F.slice("ids", 1, k)).alias("other_id"),
            lit(0.0).alias("distance"),
        )
    )
    approximate_pairs = materialize(
        keep_top_k(_search_cells(assign_cells(candidates, plan), select_nearest))
    )
    fallback_queries = candidates.join(
        approximate_pairs.where(col("place") == k), "id", "left_anti"
    )
    nearest = keep_top_k(
        _add_exact_search_pairs(
            approximate_pairs.drop("place").union(duplicate_pairs),
            fallback_queries,
            candidates,
            select_nearest,
        )
    )
    return nearest.select(
        "id", "place", col("other_id").alias("neighbour_id"), "distance"
    )
