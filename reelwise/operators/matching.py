"""Serving from factor vectors: user-movie pair scoring and exact top-k inner product search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, sqrt, transform, when

from reelwise.functions import arrays, metrics
from reelwise.functions.metrics import DECIMALS
from reelwise.functions.randomness import hash_bucket
from reelwise.limits import Limits, get_parallelism, pieces
from reelwise.operators.partitioning import apply_to_groups, replicate, top_k_per_group
from reelwise.sources.folders import materialize

_SCORES_AT_ONCE = 1 << 17
_WIDENING = 4

# Minimum excluded pairs per item to justify replicating an item block to an additional task.
_EXCLUDED_PER_ITEM = 8


def score_requests(
    requests: DataFrame, users: DataFrame, movies: DataFrame, rank: int
) -> DataFrame:
    """Add ``status`` (``cold_user``, ``cold_movie`` or ``scored``) and ``score`` columns to the requests."""
    joined = requests.join(
        users.select("user_id", col("factors").alias("user_factors")), "user_id", "left"
    ).join(
        movies.select("movie_id", col("factors").alias("movie_factors")),
        "movie_id",
        "left",
    )
    status = (
        when(col("user_factors").isNull(), "cold_user")
        .when(col("movie_factors").isNull(), "cold_movie")
        .otherwise("scored")
    )
    score = when(status == "scored", metrics.dot("user_factors", "movie_factors", rank))
    return joined.select(
        *requests.columns, status.alias("status"), score.alias("score")
    )


def _iter_score_keys(
    queries: pa.RecordBatch, items: pa.RecordBatch, excluded: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query slice with its sort keys: negated, rounded scores, or infinity for excluded pairs."""
    col_idx = arrays.find_indices(
        items["id"].to_numpy(), excluded["item_id"].to_numpy()
    )
    row_idx = arrays.find_indices(
        queries["id"].to_numpy(), excluded["query_id"].to_numpy()
    )
    is_present = (row_idx >= 0) & (col_idx >= 0)
    row_idx = row_idx[is_present]
    col_idx = col_idx[is_present]
    query_factors = arrays.lists_to_matrix(queries["factors"])
    item_factors = arrays.lists_to_matrix(items["factors"])
    chunk_size = max(1, _SCORES_AT_ONCE // items.num_rows)
    for start in range(0, queries.num_rows, chunk_size):
        chunk = slice(start, start + chunk_size)
        keys = np.round(query_factors[chunk] @ -item_factors.T, DECIMALS)
        excluded_slice = slice(*np.searchsorted(row_idx, [chunk.start, chunk.stop]))
        keys[row_idx[excluded_slice] - start, col_idx[excluded_slice]] = np.inf
        yield chunk, keys


def _search_block(
    queries: pa.RecordBatch, items: pa.RecordBatch, excluded: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` items for each query in a block, pruning candidates by norm.

    Items with the largest norms are scored first, and the candidate set grows only for queries whose top
    ``k`` could still change. A score is bounded by the product of the two norms (Cauchy-Schwarz). Factor
    norms are highly skewed, so most queries need only a small fraction of the items.
    """
    queries = queries.sort_by("id")
    items = items.sort_by("id")
    excluded = excluded.sort_by("query_id")
    item_norms = np.linalg.norm(arrays.lists_to_matrix(items["factors"]), axis=1)
    by_norm_desc = np.argsort(-item_norms)
    n_candidates = k
    while queries.num_rows:
        n_candidates *= _WIDENING
        candidates = items.take(np.sort(by_norm_desc[:n_candidates]))
        query_ids = queries["id"].to_numpy()
        query_norms = np.linalg.norm(arrays.lists_to_matrix(queries["factors"]), axis=1)
        is_resolved = np.ones(queries.num_rows, bool)
        for chunk, keys in _iter_score_keys(queries, candidates, excluded):
            if n_candidates < items.num_rows:
                upper_bound = (
                    query_norms[chunk]
                    * item_norms[by_norm_desc[n_candidates]]
                    * (1 + 1e-12)
                    + 10.0**-DECIMALS
                )
                is_resolved[chunk] = (
                    np.count_nonzero(keys < -upper_bound[:, None], axis=1) >= k
                )
            keys = keys[is_resolved[chunk]]
            row_idx, col_idx = arrays.find_k_smallest_per_row(keys, k)
            yield arrays.to_record_batch(
                query_id=query_ids[chunk][is_resolved[chunk]][row_idx],
                place=(
                    np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) + 1
                ).astype(np.int32),
                item_id=candidates["id"].to_numpy()[col_idx],
                score=0.0 - keys[row_idx, col_idx],
            )
        queries = queries.filter(~is_resolved)


def best_matches(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` items by dot product as ``(query_id, place, item_id, score)``.

    ``queries`` and ``items`` hold an id and factors, ``excluded`` a query id and an item id; all
    three should be cheap to scan. Both sides are hash-partitioned into bounded blocks, and each task searches
    one item block for one query block. Scores are rounded to `DECIMALS`; ties go to the smaller id.
    """
    spark = queries.sparkSession
    limits = Limits.of(queries.sparkSession)
    queries = queries.toDF("id", "factors")
    items = items.toDF("id", "factors")
    excluded = excluded.toDF("query_id", "item_id")
    n_item_blocks = pieces(n_items := items.count(), limits.vectors_per_block)
    replication_threshold = min(
        _EXCLUDED_PER_ITEM * pieces(n_items, n_item_blocks), limits.ratings_per_shard
    )
    n_query_blocks = max(
        pieces(queries.count(), limits.vectors_per_block),
        pieces(
            excluded.count(),
            max(limits.ratings_per_piece, replication_threshold) * n_item_blocks,
        ),
        pieces(get_parallelism(spark), n_item_blocks),
    )

    def assign_group(
        df: DataFrame, query_block: Column, item_block: Column
    ) -> DataFrame:
        return df.withColumn("group", query_block * n_item_blocks + item_block).drop(
            "copy"
        )

    def search_group(_: int, **block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if block["items"].num_rows:
            yield from _search_block(**block, k=k)

    matches = apply_to_groups(
        search_group,
        "query_id bigint, place int, item_id bigint, score double",
        n_query_blocks * n_item_blocks,
        queries=assign_group(
            replicate(queries, n_item_blocks, "copy"),
            hash_bucket(n_query_blocks, "id"),
            col("copy"),
        ),
        items=assign_group(
            replicate(items, n_query_blocks, "copy"),
            col("copy"),
            hash_bucket(n_item_blocks, "id"),
        ),
        excluded=assign_group(
            excluded,
            hash_bucket(n_query_blocks, "query_id"),
            hash_bucket(n_item_blocks, "item_id"),
        ),
    )
    return (
        matches
        if n_item_blocks == 1
        else top_k_per_group(matches, ["query_id"], [desc("score"), "item_id"], k)
    )


def recommend_movies(
    users: DataFrame, movies: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` movies as ``(user_id, place, movie_id, score)``, excluding ``seen`` pairs."""
    users = users.select("user_id", "factors")
    movies = movies.select("movie_id", "factors")
    matches = best_matches(users, movies, seen.select("user_id", "movie_id"), n)
    return matches.toDF("user_id", "place", "movie_id", "score")


def recommend_users(
    users: DataFrame, movies: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return each movie's top ``n`` users as ``(movie_id, place, user_id, score)``, excluding ``seen`` pairs."""
    users = users.select("user_id", "factors")
    movies = movies.select("movie_id", "factors")
    matches = best_matches(movies, users, seen.select("movie_id", "user_id"), n)
    return matches.toDF("movie_id", "place", "user_id", "score")


def find_similar_movies(
    movies: DataFrame, rank: int, n: int, min_norm: float
) -> DataFrame:
    """Return each movie's top ``n`` neighbours by cosine similarity as ``(movie_id, place, neighbour_id, cosine)``.

    Only movies whose factor norm is at least ``min_norm`` are considered.
    """
    unit_vectors = materialize(
        movies.withColumn("length", sqrt(metrics.dot("factors", "factors", rank)))
        .where(col("length") >= min_norm)
        .select(
            "movie_id",
            transform("factors", lambda x: x / col("length")).alias("factors"),
        )
    )
    self_pairs = unit_vectors.select("movie_id", col("movie_id").alias("neighbour_id"))
    return best_matches(unit_vectors, unit_vectors, self_pairs, n).toDF(
        "movie_id", "place", "neighbour_id", "cosine"
    )
