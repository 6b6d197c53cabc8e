"""Exact pairwise movie similarity jobs: co-rating sums, correlation, distance and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from reelwise.operators import co_ratings, similarity
from reelwise.operators.components import find_connected_components
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import MovieSpace, euclidean_metric
from reelwise.operators.similarity import DISTANCE_THRESHOLD
from reelwise.plans import inputs
from reelwise.sources.folders import (
    resolve_new_output,
    resolve_resumable_output,
    write_table,
)
from reelwise.sources.rating_store import RatingStore
from reelwise.sources.tables import read_table
from reelwise.sources.versioned import VersionedTable

MOVIE_PAIR = ["movie_a", "movie_b"]
PAIR_SUM_SCHEMA = "movie_a bigint, movie_b bigint, n_common bigint, dot bigint"


def co_rating_sums(spark: SparkSession, source: str) -> DataFrame:
    """Compute co-rating count, dot product and cosine similarity for each movie pair with a common rater."""
    return similarity.compute_cosine_similarities(inputs.read_matrix(spark, source))


def movie_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute Pearson correlation for each movie pair with a common rater.

    The correlation covers all users, treating missing ratings as 0, and is null if either movie has zero variance.
    """
    return similarity.correlations(inputs.read_matrix(spark, source))


def top_correlated_movies(
    spark: SparkSession, source: str, output: str | None = None, *, n: int = 20
) -> DataFrame:
    """Write each movie's ``n`` most positively correlated movies to a table."""
    folder = resolve_new_output(spark, output, "top_correlated_movies")
    top_correlated = similarity.find_most_correlated(
        inputs.read_matrix(spark, source), n
    )
    return write_table(top_correlated.withColumnRenamed("score", "correlation"), folder)


def movie_pairs_within(
    spark: SparkSession, source: str, *, threshold: int = DISTANCE_THRESHOLD
) -> DataFrame:
    """Find all movie pairs with Euclidean distance below the threshold, with or without a common rater.

    This is the exact ground truth for the hash-based approximate neighbour search.
    """
    space = MovieSpace.of(inputs.read_matrix(spark, source), all_pairs=True)
    return similarity.find_pairs_within(space, euclidean_metric(), threshold)


def nearest_movies(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Find each movie's exact ``n`` nearest neighbours. Useful when no single threshold suits all movies."""
    nearest = similarity.find_nearest_movies(inputs.read_matrix(spark, source), n)
    return nearest.select(
        "movie_id",
        "place",
        "neighbour_id",
        col("score").cast("bigint").alias("squared_distance"),
    )


def movie_neighbour_groups(
    spark: SparkSession, source: str, *, n: int = 5
) -> DataFrame:
    """Group movies by connected component of the mutual nearest-neighbour graph.

    Two movies share an edge if each is among the other's ``n`` most correlated. The group id is the
    smallest movie id in the component, and an isolated movie forms its own group.
    """
    matrix = inputs.read_matrix(spark, source)
    edge_columns = ["movie_id", "neighbour_id"]
    edge_counts = (
        similarity.find_most_correlated(matrix, n)
        .groupBy(least(*edge_columns), greatest(*edge_columns))
        .count()
    )
    mutual_edges = edge_counts.where(col("count") == 2).drop("count")
    return find_connected_components(
        matrix.movies.select("movie_id"), mutual_edges
    ).withColumnRenamed("node", "movie_id")


def co_rating_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored movie-pair sums from the rating feed.

    ``output`` holds the latest ratings and the ``pair_sums`` table. Returns the pairs changed by this
    run, with their old and new values. Deltas are applied per ratings version, so if a run stops between
    updating the ratings and the sums, the next run catches up. Replaying a feed is idempotent.
    """
    folder = resolve_resumable_output(spark, output, "co_rating_refresh")
    store = RatingStore(spark, folder)
    pair_sums = VersionedTable(
        spark, f"{folder}/pair_sums", PAIR_SUM_SCHEMA, tuple(MOVIE_PAIR)
    )
    store.create(read_table(spark, source, "ratings"))
    pair_sums.create(lambda: co_ratings.pair_sums(RatingMatrix(store.read(0))))

    store.merge(read_table(spark, source, "rating_feed"), store.next_version())
    base_version = pair_sums.next_version() - 1
    for version in range(base_version + 1, store.next_version()):
        pair_sums.add(
            version,
            co_ratings.compute_pair_sum_deltas(store.changed_histories(version)),
        )

    new_sums = pair_sums.changed_since(base_version).toDF(
        *MOVIE_PAIR, "new_common", "new_dot"
    )
    old_sums = pair_sums.read(base_version).toDF(*MOVIE_PAIR, "old_common", "old_dot")
    return (
        new_sums.join(old_sums, MOVIE_PAIR, "left")
        .fillna(0)
        .where(
            (col("old_common") != col("new_common"))
            | (col("old_dot") != col("new_dot"))
        )
        .select(*MOVIE_PAIR, "old_common", "new_common", "old_dot", "new_dot")
    )
