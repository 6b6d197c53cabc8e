"""Saving and loading fitted models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.als import (
    MOVIE_FACTOR_SCHEMA,
    USER_FACTOR_SCHEMA,
    AlsModel,
    AlsSettings,
)
from reelwise.operators.co_ratings import (
    Tiling,
    build_products_schema,
    compute_tiled_products,
)
from reelwise.operators.hashing import HashIndex, MovieHasher
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import MovieSpace
from reelwise.operators.svd import SvdModel
from reelwise.sources.folders import materialize, write_table
from reelwise.sources.reports import create_literal_table
from reelwise.sources.versioned import SNAPSHOT, VersionedTable

ALS_SETTINGS_SCHEMA = "num_iterations int, regularization double, rank int"
_SPECTRUM_SCHEMA = "component int, singular_value double"


class AlsStore:
    """Versioned storage for an ALS model. Older versions remain loadable.

    A version's settings are written last and act as its commit marker. The serving version is the latest,
    unless one was pinned with `promote`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._users = VersionedTable(
            spark, f"{folder}/user_factors", USER_FACTOR_SCHEMA, ("user_id",)
        )
        self._movies = VersionedTable(
            spark, f"{folder}/movie_factors", MOVIE_FACTOR_SCHEMA, ("movie_id",)
        )
        self._settings = VersionedTable(
            spark, f"{folder}/settings", ALS_SETTINGS_SCHEMA
        )
        self._serving = VersionedTable(
            spark, f"{folder}/serving", "model_version bigint"
        )

    def next_version(self) -> int:
        """Return the next version number, or 0 if the store is empty."""
        return self._settings.next_version()

    def serving_version(self) -> int:
        """Return the version that `load` uses by default, or -1 if the store is empty."""
        return (
            self._serving.read().first()[0]
            if self._serving.next_version()
            else self.next_version() - 1
        )

    def promote(self, version: int) -> None:
        """Atomically pin a stored version for serving. Later calls to `save` do not change it."""
        pointer = create_literal_table(self._spark, [(version,)], self._serving.schema)
        self._serving.write(self._serving.next_version(), pointer, SNAPSHOT)

    def _publish(self, version: int, settings: AlsSettings) -> None:
        self._settings.write(
            version,
            create_literal_table(self._spark, [astuple(settings)], ALS_SETTINGS_SCHEMA),
            SNAPSHOT,
        )

    def save(self, model: AlsModel) -> None:
        """Save a full model snapshot as the next version."""
        version = self.next_version()
        self._users.write(version, model.users, SNAPSHOT)
        self._movies.write(version, model.movies, SNAPSHOT)
        self._publish(version, model.settings)

    def update(self, users: DataFrame, movies: DataFrame | None = None) -> None:
        """Upsert factors into the latest model and publish the result as the next version."""
        version = self.next_version()
        settings = self.load().settings
        if self.serving_version() != version - 1:
            raise ValueError(
                f"only the latest version can be updated, and {self._folder} serves an earlier one"
            )
        self._users.write(version, users)
        self._movies.write(
            version,
            (
                create_literal_table(self._spark, [], MOVIE_FACTOR_SCHEMA)
                if movies is None
                else movies
            ),
        )
        self._publish(version, settings)
        if self._serving.next_version():
            self.promote(version)

    def load(
        self, version: int | None = None, only_users: DataFrame | None = None
    ) -> AlsModel:
        """Load a version (the serving one by default), optionally filtered to the user IDs in ``only_users``."""
        version = self.serving_version() if version is None else version
        if not 0 <= version < self.next_version():
            raise FileNotFoundError(f"no such model in {self._folder}")
        settings = AlsSettings(*self._settings.read(version).first())
        users = (
            self._users.read(version)
            if only_users is None
            else self._users.lookup(only_users, version)
        )
        return AlsModel(settings, users, self._movies.read(version))


def save_svd(model: SvdModel, folder: str) -> None:
    """Write movie factors and singular values to a new folder."""
    write_table(model.movies, f"{folder}/movie_factors")
    spectrum = create_literal_table(
        model.movies.sparkSession, enumerate(model.singular_values, 1), _SPECTRUM_SCHEMA
    )
    write_table(spectrum.coalesce(1), f"{folder}/singular_values")


def load_svd(spark: SparkSession, folder: str) -> SvdModel:
    """Load a model written by `save_svd`."""
    spectrum = sorted(spark.read.parquet(f"{folder}/singular_values").collect())
    return SvdModel(
        tuple(value for _, value in spectrum),
        spark.read.parquet(f"{folder}/movie_factors"),
    )


def save_index(index: HashIndex, folder: str) -> None:
    """Write a hash index to a new folder."""
    write_table(index.buckets, f"{folder}/buckets")
    write_table(index.matrix.ratings, f"{folder}/vectors")
    write_table(index.hasher.as_table(index.matrix.spark), f"{folder}/hasher")


def load_index(spark: SparkSession, folder: str) -> HashIndex:
    """Load a hash index written by `save_index`."""
    hasher, buckets, vectors = (
        spark.read.parquet(f"{folder}/{name}")
        for name in ("hasher", "buckets", "vectors")
    )
    return HashIndex(MovieHasher.from_table(hasher), buckets, RatingMatrix(vectors))


def load_or_build_movie_space(
    spark: SparkSession, folder: str, load_ratings: Callable[[], DataFrame]
) -> MovieSpace:
    """Load the neighbour model from a folder, building it first if it is missing or incomplete."""

    def open_table(name: str, schema: str, *sort_keys: str) -> VersionedTable:
        return VersionedTable(
            spark, f"{folder}/{name}", schema, sort_keys, in_key_order=bool(sort_keys)
        )

    ratings = open_table(
        "ratings", "user_id bigint, movie_id bigint, label int", "user_id", "movie_id"
    )
    movies = open_table(
        "movies", "movie_id bigint, label_sum bigint, squared_norm bigint"
    )
    products = open_table(
        "products", build_products_schema(["dot"]), "movie_id", "group"
    )
    tiling = open_table("tiling", "strips bigint, panels bigint, shards bigint")
    ratings.create(load_ratings)
    matrix = RatingMatrix(ratings.read())
    if not tiling.next_version():
        space = MovieSpace.of(matrix)
        movies.write(0, space.columns, SNAPSHOT)
        products.write(
            0,
            materialize(
                compute_tiled_products(space.pairings, space.tiling, space.sums)
            ),
            SNAPSHOT,
        )
        tiling.write(
            0,
            create_literal_table(spark, [astuple(space.tiling)], tiling.schema),
            SNAPSHOT,
        )
    return MovieSpace(
        matrix,
        Tiling(*tiling.read().first()),
        movies.read(),
        movies.read(),
        ["dot"],
        products.read(),
    )
