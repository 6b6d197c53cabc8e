"""Approximate nearest neighbour search for movies (LSH), users and dense vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwise.functions import validity
from reelwise.functions.randomness import DEFAULT_SEED
from reelwise.operators import dense_search, similarity
from reelwise.operators.dense_search import DEFAULT_CELL_PLAN, CellPlan
from reelwise.operators.hashing import (
    BUCKET_LENGTH,
    N_HASH_TABLES,
    HashIndex,
    MovieHasher,
)
from reelwise.operators.partitioning import join_lookup
from reelwise.operators.similar_users import find_similar_users
from reelwise.operators.similarity import DISTANCE_THRESHOLD
from reelwise.plans import inputs
from reelwise.sources.folders import resolve_new_output, write_table
from reelwise.sources.models import load_index, save_index
from reelwise.sources.tables import read_table


def lsh_buckets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    bucket_length: float = BUCKET_LENGTH,
    n_tables: int = N_HASH_TABLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hash each movie vector into one random-projection bucket per hash table.

    Writes the index to ``buckets``, the indexed rating vectors to ``vectors``, and the state needed to hash
    new vectors consistently to ``hasher``. Pass the output directory to `lsh_index_search` to query it.
    """
    output_dir = resolve_new_output(spark, output, "lsh_buckets")
    matrix = inputs.read_matrix(spark, source)
    hasher = MovieHasher.fit(matrix, bucket_length, n_tables, seed)
    save_index(HashIndex(hasher, hasher.buckets(matrix.ratings), matrix), output_dir)
    return load_index(spark, output_dir).buckets


def lsh_index_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    index: str | None = None,
    n: int = 2,
    threshold: int = DISTANCE_THRESHOLD,
) -> DataFrame:
    """Query a saved LSH index with the current vectors of the movies in the rating feed.

    ``index`` is a directory written by `lsh_buckets` and is not modified. If omitted, an index is first built
    in ``output`` from the stored ratings only. Candidates are the other movies that share a bucket with the
    query movie. Returns the ``n`` nearest candidates per movie and the number below the distance threshold.
    Users missing from the index are ignored.
    """
    if not index:
        index = resolve_new_output(spark, output, "lsh_index_search")
        lsh_buckets(spark, source, index)
    lsh_index = load_index(spark, index)
    query_movie_ids = (
        read_table(spark, source, "rating_feed")
        .where(validity.is_valid())
        .select("movie_id")
        .distinct()
    )
    query_ratings = join_lookup(
        inputs.read_merged(spark, source), query_movie_ids, "movie_id", "left_semi"
    )
    search_results = similarity.search_buckets(
        lsh_index.space_for(query_ratings), lsh_index.hasher.distance, n, threshold
    )
    indexed_movies = lsh_index.buckets.where(col("hash_table") == 0).select(
        "movie_id", lit(True).alias("is_indexed")
    )
    return indexed_movies.join(search_results, "movie_id", "right").fillna(
        False, ["is_indexed"]
    )


def lsh_neighbour_lists(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: int = DISTANCE_THRESHOLD,
    bucket_length: float = BUCKET_LENGTH,
    n_tables: int = N_HASH_TABLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build each movie's neighbour list: movies that share a bucket with it and are closer than ``threshold``.

    The relation is symmetric and includes each movie itself. Writes ``neighbours`` and ``settings``.
    """
    output_dir = resolve_new_output(spark, output, "lsh_neighbour_lists")
    matrix = inputs.read_matrix(spark, source)
    hasher = MovieHasher.fit(matrix, bucket_length, n_tables, seed)
    write_table(
        hasher.as_table(spark).withColumn("threshold", lit(threshold)),
        f"{output_dir}/settings",
    )
    neighbour_lists = similarity.build_neighbour_lists(
        hasher.space(matrix, all_pairs=True), hasher.distance, threshold
    )
    return write_table(neighbour_lists, f"{output_dir}/neighbours")


def lsh_recall_sweep(
    spark: SparkSession,
    source: str,
    *,
    threshold: int = DISTANCE_THRESHOLD,
    bucket_lengths: tuple[float, ...] = (2.0, 4.0),
    table_counts: tuple[int, ...] = (3, 5),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure recall and the number of candidate pairs for each LSH configuration.

    All configurations share the same random projections; those with fewer tables use a prefix of them.
    """
    matrix = inputs.read_matrix(spark, source)
    hasher = MovieHasher.fit(matrix, min(bucket_lengths), max(table_counts), seed)
    return similarity.measure_lsh_recall(
        hasher.space(matrix, all_pairs=True), threshold, bucket_lengths, table_counts
    )


def approx_distance_quantiles(
    spark: SparkSession,
    source: str,
    *,
    quantiles: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95),
) -> DataFrame:
    """Compute quantiles of pairwise movie distances, to help choose a neighbour threshold.

    Every pair of movies is counted, so the quantiles are exact.
    """
    return similarity.compute_distance_quantiles(
        inputs.read_matrix(spark, source), quantiles
    )


def approx_similar_users(
    spark: SparkSession,
    source: str,
    *,
    n: int = 10,
    n_tables: int = 3,
    leaf_size: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find ``n`` similar users for each user, at a cost linear in the number of users.

    The search is approximate, but the returned cosine similarities are exact.
    """
    return find_similar_users(
        inputs.read_matrix(spark, source), n, n_tables, leaf_size, seed
    )


def dense_similarity_join(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = 1.1,
    dimension: int = 64,
    cells: CellPlan = DEFAULT_CELL_PLAN,
) -> DataFrame:
    """Run an approximate similarity self-join on the embeddings.

    With the default ``cells``, each matching pair is found with a probability of at least 90%. There are no
    false positives, and identical vectors are always matched.
    """
    vectors = dense_search.select_valid_vectors(
        read_table(spark, source, "embeddings"), dimension
    )
    return dense_search.similarity_join(vectors, threshold, cells)


def dense_nearest_neighbours(
    spark: SparkSession,
    source: str,
    *,
    n: int = 2,
    dimension: int = 64,
    cells: CellPlan = DEFAULT_CELL_PLAN,
) -> DataFrame:
    """Find ``n`` approximate nearest neighbours for each embedding, with exact distances."""
    vectors = dense_search.select_valid_vectors(
        read_table(spark, source, "embeddings"), dimension
    )
    return dense_search.find_nearest_neighbours(vectors, n, cells).withColumnRenamed(
        "id", "vec_id"
    )
