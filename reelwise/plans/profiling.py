"""Data profiling jobs for ratings: counts, skew, referential integrity and the utility matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    xxhash64,
)

from reelwise.functions import validity
from reelwise.functions.metrics import floor_power_of_two
from reelwise.operators import matrix, ml_vectors
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.genres import explode_genres
from reelwise.operators.partitioning import repartition_small_scan
from reelwise.plans import inputs
from reelwise.sources.folders import resolve_new_output, write_table
from reelwise.sources.reports import union_with_key
from reelwise.sources.tables import read_table

# A theta sketch retains the 2^14 smallest hashes: exact up to that cardinality, then within about 0.8%.
SKETCH_BITS = 14


def unknown_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find user and movie ids missing from the master tables, checking both valid and invalid ratings.

    ``out_of_range`` distinguishes ids outside the master table's range, which would break a
    fixed-size matrix, from ids that fall into a gap within that range.
    """
    ratings = read_table(spark, source, "ratings")

    def find_unmatched_ids(side: str, master_table: str) -> DataFrame:
        known_ids = read_table(spark, source, master_table).select(
            F.col(f"{side}_id").alias("id")
        )
        out_of_range = ~F.col("id").between(
            1, coalesce(known_ids.agg(F.max("id")).scalar(), lit(0))
        )
        counts = (
            ratings.groupBy(F.col(f"{side}_id").alias("id"))
            .agg(count("*").alias("n_rows"))
            .dropna()
        )
        unmatched_ids = counts.join(known_ids, "id", "left_anti")
        return unmatched_ids.select(
            lit(side).alias("side"), "id", "n_rows", out_of_range.alias("out_of_range")
        )

    return find_unmatched_ids("user", "user_profiles").unionByName(
        find_unmatched_ids("movie", "movies")
    )


def utility_matrix_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the dimensions, density and mean label of the user-by-movie matrix as a single row."""
    n_users = count_distinct("user_id")
    n_movies = count_distinct("movie_id")
    return inputs.read_current(spark, source).agg(
        count("*").alias("n_ratings"),
        count_if(F.col("label") == 0).alias("n_zero_labels"),
        n_users.alias("n_users"),
        n_movies.alias("n_movies"),
        F.max("user_id").alias("max_user_id"),
        F.max("movie_id").alias("max_movie_id"),
        try_divide(count("*"), n_users.cast("double") * n_movies).alias("density"),
        avg("label").alias("mean_label"),
    )


def activity_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Build a histogram of rating counts per user and per movie, using power-of-two buckets.

    ``n_pairs`` counts the ordered pairs of ratings that share an id, which drives the cost of neighbour
    methods. It is null on bigint overflow, as happens for a movie with over three billion ratings.
    """
    id_structs = [
        struct(lit(side).alias("side"), F.col(f"{side}_id").alias("id"))
        for side in ("user", "movie")
    ]
    n_ratings = F.col("count")
    return (
        inputs.read_current(spark, source)
        .select(inline(array(*id_structs)))
        .groupBy("side", "id")
        .count()
        .groupBy("side", floor_power_of_two("count").alias("size_from"))
        .agg(
            count("*").alias("n_ids"),
            F.sum(n_ratings).alias("n_ratings"),
            F.max(n_ratings).alias("largest"),
            F.sum(n_ratings.cast("decimal(18,0)") * (n_ratings - 1))
            .try_cast("bigint")
            .alias("n_pairs"),
        )
    )


def movie_rating_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rating count, label distribution, mean and L2 norm for every listed or rated movie."""
    label = F.col("label")
    stats = (
        inputs.read_current(spark, source)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_ratings"),
            array(*[count_if(label == stars) for stars in validity.LABELS]).alias(
                "label_counts"
            ),
            avg(label).alias("mean_label"),
            sqrt(F.sum(label * label)).alias("norm"),
        )
    )
    zero_counts = array_repeat(lit(0).cast("bigint"), len(validity.LABELS))
    return (
        read_table(spark, source, "movies")
        .select("movie_id", "title")
        .join(stats, "movie_id", "full")
        .fillna(0, ["n_ratings", "norm"])
        .withColumn("label_counts", coalesce("label_counts", zero_counts))
    )


def approx_genre_audience(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct users, movies and user-movie pairs per genre directly from the raw ratings.

    Sketches ignore duplicates, so no deduplication is needed and only sketches are shuffled.
    """
    valid_ratings = (
        repartition_small_scan(read_table(spark, source, "ratings"))
        .where(validity.is_valid())
        .select(*RATING_KEY_COLUMNS)
    )
    sketch_inputs = {
        "n_users": F.col("user_id"),
        "n_movies": F.col("movie_id"),
        "n_cells": xxhash64(*RATING_KEY_COLUMNS),
    }
    estimates = [
        theta_sketch_estimate(theta_sketch_agg(col, SKETCH_BITS)).alias(name)
        for name, col in sketch_inputs.items()
    ]
    by_genre = explode_genres(
        valid_ratings, read_table(spark, source, "movies")
    ).groupBy("genre")
    return by_genre.agg(count("*").alias("n_rows"), *estimates)


def user_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Build one sparse vector of labels per user, indexed by movie."""
    return matrix.by_user(inputs.read_matrix(spark, source).ratings)


def movie_vectors(
    spark: SparkSession, source: str, *, block_size: int = matrix.VECTOR_BLOCK
) -> DataFrame:
    """Build sparse vectors of labels per movie, indexed by user and split into blocks of bounded size."""
    return matrix.by_movie(inputs.read_matrix(spark, source).ratings, block_size)


def sparse_matrix_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the utility matrix by user and by movie as MLlib-compatible sparse vectors.

    Ids are mapped to zero-based indices in ascending order, recorded in ``user_positions`` and ``movie_positions``.
    The vectors are written to the ``features`` column of ``by_user`` and ``by_movie``, then read back and returned.
    """
    folder = resolve_new_output(spark, output, "sparse_matrix_export")
    ratings = indexed_ratings = inputs.read_matrix(spark, source).ratings
    dimensions = {}
    for side in ("user", "movie"):
        ids = ratings.select(f"{side}_id").distinct()
        positions = write_table(
            ml_vectors.assign_positions(ids), f"{folder}/{side}_positions"
        )
        indexed_ratings, dimensions[side] = (
            indexed_ratings.join(positions.toDF(f"{side}_id", side), f"{side}_id"),
            positions.count(),
        )

    def export_vectors(side: str, other_side: str) -> DataFrame:
        entries = indexed_ratings.select(f"{side}_id", side, other_side, "label").toDF(
            "id", "position", "index", "label"
        )
        return ml_vectors.unpack_sparse_vectors(
            write_table(
                ml_vectors.build_sparse_vectors(entries, dimensions[other_side]),
                f"{folder}/by_{side}",
            )
        )

    return union_with_key(
        "side",
        {
            "user": export_vectors("user", "movie"),
            "movie": export_vectors("movie", "user"),
        },
    )
