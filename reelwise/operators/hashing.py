"""Locality-sensitive hashing (LSH) of movie vectors by bucketed random projection.

A projection vector has one weight per user, far too many to store. Each weight is instead derived
from the seed, the hash table index and the user id, so projecting all movies takes one aggregation
over the ratings, and weights are already defined for users who are added later.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from reelwise.functions.randomness import DEFAULT_SEED, gaussian
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import ProximityMetric, MovieSpace, euclidean_metric
from reelwise.operators.partitioning import join_lookup
from reelwise.sources.folders import materialize
from reelwise.sources.reports import create_literal_table

# Default LSH parameters for nearest-neighbour voting.
BUCKET_LENGTH = 4.0
N_HASH_TABLES = 5

# Weights are quantised to multiples of 1 / RESOLUTION. This makes their sums exact, so a projection
# does not depend on the order in which ratings are added, or on whether they were added in batches.
RESOLUTION = 1 << 20

HASHER_SCHEMA = "seed bigint, bucket_length double, lengths array<double>"


def _projection_weight(seed: int, table_idx: int) -> Column:
    return rint(gaussian(seed, lit(table_idx), "user_id") * RESOLUTION).cast("bigint")


@dataclass(frozen=True)
class MovieHasher:
    """LSH model for movie vectors; ``lengths`` holds the norms used to normalise the projection vectors."""

    seed: int
    bucket_length: float
    lengths: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        bucket_length: float = BUCKET_LENGTH,
        n_tables: int = N_HASH_TABLES,
        seed: int = DEFAULT_SEED,
    ) -> MovieHasher:
        """Fit a hasher with one random projection vector per hash table, normalised over the matrix's users."""
        if bucket_length <= 0 or n_tables < 1:
            raise ValueError(
                "hashing needs a positive bucket length and at least one table"
            )
        weights = matrix.users.select(
            *[_projection_weight(seed, i).alias(f"entry_{i}") for i in range(n_tables)]
        )
        squared_norms = weights.agg(
            *[
                F.sum((col(name) * col(name)).cast("decimal(28,0)"))
                for name in weights.columns
            ]
        )
        norms = tuple(
            math.sqrt(total) if total else float(RESOLUTION)
            for total in squared_norms.first()
        )
        return cls(seed, float(bucket_length), norms)

    @classmethod
    def from_table(cls, df: DataFrame) -> MovieHasher:
        """Load a hasher from a DataFrame created by `as_table`."""
        row = df.first()
        return cls(row.seed, row.bucket_length, tuple(row.lengths))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the hasher as a single-row DataFrame, to be stored alongside the hashed data."""
        return create_literal_table(spark, [astuple(self)], HASHER_SCHEMA)

    @property
    def n_tables(self) -> int:
        """Number of hash tables, each with its own projection vector."""
        return len(self.lengths)

    @property
    def distance(self) -> ProximityMetric:
        """Euclidean metric restricted to movies that share a bucket, for use with `space`."""
        return euclidean_metric((self.bucket_length, self.n_tables))

    def unscaled_projections(self, label: Column) -> Column:
        """Build an aggregate over a movie's ratings: one integer projection per hash table, linear in ``label``."""
        return array(
            *[
                F.sum(label * _projection_weight(self.seed, i))
                for i in range(self.n_tables)
            ]
        )

    def with_buckets(self, df: DataFrame) -> DataFrame:
        """Replace the ``unscaled`` column with ``projection`` and ``bucket``. Requires a ``hash_table`` column."""
        projection = col("unscaled") / lit(list(self.lengths))[col("hash_table")]
        bucket = floor(projection / self.bucket_length)
        return df.withColumns({"projection": projection, "bucket": bucket}).drop(
            "unscaled"
        )

    def buckets(self, ratings: DataFrame) -> DataFrame:
        """Return ``(movie_id, hash_table, norm, projection, bucket)`` for every rated movie and hash table."""
        label = col("label")
        movies = ratings.groupBy("movie_id").agg(
            sqrt(F.sum(label * label)).alias("norm"),
            self.unscaled_projections(label).alias("sums"),
        )
        exploded = movies.select(
            "movie_id", "norm", posexplode("sums").alias("hash_table", "unscaled")
        )
        return self.with_buckets(exploded).select(
            "movie_id", "hash_table", "norm", "projection", "bucket"
        )

    def projections(self) -> Column:
        """Build the ``projections`` aggregate over a movie's ratings, with one value per hash table."""
        unscaled = self.unscaled_projections(col("label"))
        norms = lit(list(self.lengths))
        return zip_with(unscaled, norms, lambda total, norm: total / norm).alias(
            "projections"
        )

    def space(self, matrix: RatingMatrix, all_pairs: bool = False) -> MovieSpace:
        """Build a `MovieSpace` from the matrix's movies and their projections.

        With many users nearly all projections are close to 0, so the two buckets adjacent to 0 each hold
        about half of the movies. A join on the bucket would be skewed, generating all their pairs in two
        tasks per hash table. Buckets are therefore matched within tiles, whose size is bounded.
        """
        projections = matrix.ratings.groupBy("movie_id").agg(self.projections())
        return MovieSpace.of(matrix, projections=projections, all_pairs=all_pairs)


@dataclass(frozen=True)
class HashIndex:
    """LSH index of movies: the hasher, the output of `MovieHasher.buckets`, and the movies' label vectors."""

    hasher: MovieHasher
    buckets: DataFrame
    matrix: RatingMatrix

    def space_for(self, probe_ratings: DataFrame) -> MovieSpace:
        """Build a `MovieSpace` that compares probe movies with the indexed movies, without rehashing the index.

        ``probe_ratings`` should be materialised. Labels from users missing from the index are treated as 0.
        """
        indexed_users = self.matrix.users.select("user_id", lit(1).alias("weight"))
        ratings = join_lookup(probe_ratings, indexed_users, "user_id", "left").fillna(
            0, ["weight"]
        )
        ratings = materialize(
            ratings.select(
                "user_id", "movie_id", (col("label") * col("weight")).alias("label")
            )
        )
        squared_norm = F.sum(col("label") * col("label")).alias("squared_norm")
        probe_movies = ratings.groupBy("movie_id").agg(
            squared_norm, self.hasher.projections()
        )
        ordered_projections = sort_array(
            collect_list(struct("hash_table", "projection"))
        )["projection"]
        indexed_movies = self.buckets.groupBy("movie_id").agg(
            ordered_projections.alias("projections")
        )
        return MovieSpace.of(
            self.matrix,
            projections=indexed_movies,
            all_pairs=True,
            probes=(probe_movies, ratings),
        )
