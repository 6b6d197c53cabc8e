"""Approximate nearest-neighbour search for users with similar label vectors.

In each of several hash tables, a weighted MinHash samples two of a user's movies; similar users tend
to get the same ones. Users are ordered by this signature and split into equal-sized leaves, within
which exact cosine similarities are computed. Even a hot key shared by a third of all users just spans
more leaves, so the work per user is constant and no user is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from reelwise.functions import arrays
from reelwise.functions.randomness import hash_bucket, uniform
from reelwise.limits import Limits, get_parallelism, pieces, estimate_task_count
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.partitioning import (
    apply_to_groups,
    join_lookup,
    top_k_per_group,
)
from reelwise.sources.folders import materialize

# The first sampled movie is hashed into zones of about `_MOVIES_PER_ZONE` movies, and the second into
# `_SLOTS` slots, which bounds the number of rows in a window partition.
_MOVIES_PER_ZONE = 256
_SLOTS = 4096

_COLUMNS_AT_ONCE = 4096
_LIST_SCHEMA = "user_id bigint, neighbour_id array<bigint>, cosine array<double>"


def _hash_users(ratings: DataFrame, n_tables: int, seed: int) -> DataFrame:
    """Compute a signature per user and hash table: the first sampled movie (``pick``) and the second's ``slot``."""

    def get_movie_at_rank(rank: int) -> Column:
        return F.max(when(col("place") == rank, col("movie_id")))

    replicated_df = ratings.withColumn(
        "table", explode(sequence(lit(1), lit(n_tables)))
    )
    hashed_df = replicated_df.withColumn(
        "time", -log(uniform(seed, "table", "movie_id")) / (col("label") * col("label"))
    )
    # Single-movie users are similar to everyone with the same pick, so spread them across all slots.
    slot = hash_bucket(_SLOTS, "table", coalesce(get_movie_at_rank(2), -col("user_id")))
    top_two_df = top_k_per_group(
        hashed_df, ["user_id", "table"], ["time", "movie_id"], 2
    )
    return top_two_df.groupBy("user_id", "table").agg(
        get_movie_at_rank(1).alias("pick"), slot.alias("slot")
    )


def _assign_leaves(signatures_df: DataFrame, n_zones: int, leaf_size: int) -> DataFrame:
    """Return ``(leaf, user_id)`` for each signature, using per-slot counts to avoid sorting the users."""
    slot_keys = ["table", "pick", "slot"]
    zone_window = Window.partitionBy("table", "zone").orderBy("pick", "slot")
    slots_df = (
        signatures_df.groupBy(*slot_keys)
        .agg(count("*").alias("size"))
        .withColumn("zone", hash_bucket(n_zones, "table", "pick"))
        .withColumn("start", F.sum("size").over(zone_window) - col("size"))
    )
    position = col("start") + hash_bucket(col("size"), "user_id", "table")
    leaf = xxhash64("table", "zone", floor(position / leaf_size))
    return join_lookup(signatures_df, slots_df, slot_keys).select(
        leaf.alias("leaf"), "user_id"
    )


def _compute_cosine_matrix(ratings: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a leaf's user ids in ascending order and their cosine similarity matrix, with a zero diagonal."""
    (user_ids, user_idx), labels = (
        arrays.factorize(ratings["user_id"].to_numpy()),
        ratings["label"].to_numpy(),
    )
    _, movie_idx, n_raters = np.unique(
        ratings["movie_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    columns = np.where(n_raters > 1, np.cumsum(n_raters > 1) - 1, -1)[movie_idx]
    dot_products = np.zeros((len(user_ids), len(user_ids)))
    for start in range(0, columns.max() + 1, _COLUMNS_AT_ONCE):
        in_block = (columns >= start) & (columns < start + _COLUMNS_AT_ONCE)
        # float32 represents these small integers exactly.
        dense = np.zeros(
            (len(user_ids), columns[in_block].max() - start + 1), np.float32
        )
        dense[user_idx[in_block], columns[in_block] - start] = labels[in_block]
        dot_products += dense @ dense.T
    np.fill_diagonal(dot_products, 0)
    squared_norms = np.bincount(user_idx, labels.astype(float) ** 2)
    return user_ids, dot_products / np.sqrt(np.outer(squared_norms, squared_norms))


def _build_neighbour_arrays(
    n_users: int, user_idx: np.ndarray, neighbour_ids: np.ndarray, cosines: np.ndarray
) -> dict[str, pa.Array]:
    sizes = np.bincount(user_idx, minlength=n_users)
    return {
        "neighbour_id": arrays.to_list_array(neighbour_ids, sizes),
        "cosine": arrays.to_list_array(cosines, sizes),
    }


def _merge_top_neighbours(found: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Merge each user's candidates from all hash tables, deduplicate them and keep the top ``k``."""
    user_ids, user_idx = arrays.factorize(found["user_id"].to_numpy())
    user_idx = np.repeat(user_idx, arrays.lengths(found["cosine"]))
    neighbour_ids = arrays.flatten_lists(found["neighbour_id"])
    cosines = arrays.flatten_lists(found["cosine"])
    order = np.lexsort((neighbour_ids, -cosines, user_idx))
    order = order[
        (np.diff(user_idx[order], prepend=-1) != 0)
        | (np.diff(neighbour_ids[order], prepend=0) != 0)
    ]
    order = order[
        np.arange(len(order)) - np.searchsorted(user_idx[order], user_idx[order]) < k
    ]
    top_neighbours = _build_neighbour_arrays(
        len(user_ids), user_idx[order], neighbour_ids[order], cosines[order]
    )
    return arrays.to_record_batch(user_id=user_ids, **top_neighbours)


def find_similar_users(
    matrix: RatingMatrix, k: int, n_tables: int, leaf_size: int, seed: int
) -> DataFrame:
    """Return ``(user_id, place, neighbour_id, cosine)`` for up to ``k`` approximate nearest neighbours per user.

    Only positive cosines are kept. More hash tables and larger leaves improve recall, at a cost linear in each.
    """

    def search_leaves(_: int, members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for user_ids, cosines in map(
            _compute_cosine_matrix, arrays.split_batch_by(members, "leaf")
        ):
            rows, columns = arrays.find_k_smallest_per_row(
                np.where(cosines > 0, -cosines, np.inf), k
            )
            yield arrays.to_record_batch(
                user_id=user_ids,
                **_build_neighbour_arrays(
                    len(user_ids), rows, user_ids[columns], cosines[rows, columns]
                ),
            )

    def merge_candidates(_: int, found: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _merge_top_neighbours(found, k)

    spark = matrix.spark
    ratings_df = matrix.ratings.where(col("label") > 0)
    partitioned_df = (
        ratings_df
        if matrix.n_oversized_users
        else ratings_df.repartition(
            estimate_task_count(spark, matrix.n_ratings), "user_id"
        )
    )
    signatures_df = materialize(_hash_users(partitioned_df, n_tables, seed))
    leaf_ratings_df = join_lookup(
        ratings_df,
        _assign_leaves(
            signatures_df, pieces(matrix.n_movies, _MOVIES_PER_ZONE), leaf_size
        ),
        "user_id",
    )
    n_groups = max(
        get_parallelism(spark),
        pieces(matrix.n_ratings * n_tables * k, 4 * Limits.of(spark).ratings_per_piece),
    )
    by_leaf_df = leaf_ratings_df.withColumn("group", hash_bucket(n_groups, "leaf"))
    candidates_df = apply_to_groups(
        search_leaves, _LIST_SCHEMA, n_groups, members=by_leaf_df
    )
    by_user_df = candidates_df.withColumn("group", hash_bucket(n_groups, "user_id"))
    return (
        apply_to_groups(merge_candidates, _LIST_SCHEMA, n_groups, found=by_user_df)
        .select(
            "user_id",
            posexplode(arrays_zip("neighbour_id", "cosine")).alias("position", "entry"),
        )
        .select("user_id", (col("position") + 1).alias("place"), "entry.*")
    )
