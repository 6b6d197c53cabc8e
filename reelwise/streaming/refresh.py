"""Incremental updates to the hash index and the latent-factor model from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from reelwise.functions.randomness import DEFAULT_SEED
from reelwise.operators import als, matching, online_als
from reelwise.operators.als import DEFAULT_SETTINGS, AlsModel, AlsSettings
from reelwise.operators.hashing import (
    BUCKET_LENGTH,
    HASHER_SCHEMA,
    N_HASH_TABLES,
    MovieHasher,
)
from reelwise.operators.matrix import RatingMatrix
from reelwise.sources.folders import materialize, resolve_resumable_output
from reelwise.sources.models import AlsStore
from reelwise.sources.rating_store import RatingStore, label_delta
from reelwise.sources.tables import read_table, stream_table
from reelwise.sources.versioned import VersionedTable
from reelwise.streaming import runner
from reelwise.streaming.runner import AVAILABLE_NOW, TriggerSettings

_INDEX_SCHEMA = "movie_id bigint, hash_table int, squared_norm bigint, unscaled bigint"
_LIST_SCHEMA = "user_id bigint, model_version bigint, movies array<struct<place: int, movie_id: bigint, score: double>>"


def _compute_index_deltas(changes: DataFrame, hasher: MovieHasher) -> DataFrame:
    movie_deltas = changes.groupBy("movie_id").agg(
        F.sum(label_delta(power=2)).alias("squared_norm"),
        hasher.unscaled_projections(label_delta()).alias("sums"),
    )
    return movie_deltas.select(
        "movie_id", "squared_norm", posexplode("sums").alias("hash_table", "unscaled")
    )


def stream_bucket_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    bucket_length: float = BUCKET_LENGTH,
    n_tables: int = N_HASH_TABLES,
    seed: int = DEFAULT_SEED,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update the movies' hash buckets as ratings arrive, without rebuilding the index.

    Projections are linear in the labels, so each changed rating contributes a known delta, and the
    ``index`` exactly matches a full rebuild with the stored ``hasher``. The hasher is fitted once, on the
    first run, with projection vectors normalized to unit length over the users in the stored ratings. If there are
    no stored ratings, it is fitted on the first micro-batch that contains a valid rating.
    """
    folder = resolve_resumable_output(spark, output, "stream_bucket_refresh")
    store = RatingStore(spark, folder)
    hasher_table = VersionedTable(spark, f"{folder}/hasher", HASHER_SCHEMA)
    index_table = VersionedTable(
        spark, f"{folder}/index", _INDEX_SCHEMA, ("movie_id", "hash_table")
    )
    store.create(read_table(spark, source, "ratings"))

    def load_or_fit_hasher(ratings: DataFrame) -> MovieHasher:
        """Load the stored hasher or fit and save one on ``ratings``; with neither, return an unsaved placeholder."""
        if not hasher_table.next_version() and ratings.isEmpty():
            return MovieHasher(seed, bucket_length, (1.0,) * n_tables)
        hasher_table.create(
            lambda: MovieHasher.fit(
                RatingMatrix(ratings), bucket_length, n_tables, seed
            ).as_table(spark)
        )
        return MovieHasher.from_table(hasher_table.read())

    def update_index(events: DataFrame, version: int) -> None:
        changes = store.merge(events, version)
        index_table.add(
            version, _compute_index_deltas(changes, load_or_fit_hasher(changes))
        )

    initial_ratings = store.read(0).withColumn("previous_label", lit(None))
    index_table.create(
        lambda: _compute_index_deltas(
            initial_ratings, load_or_fit_hasher(initial_ratings)
        )
    )
    runner.run(
        stream_table(spark, source, "rating_feed", pace.source_options),
        folder,
        update_index,
        pace,
    )
    return load_or_fit_hasher(initial_ratings).with_buckets(index_table.read())


class _OnlineModel:
    """Online ALS state: ratings, normal equations, model and recommendations, derived in that order.

    All are versioned by micro-batch, so each step reads the same inputs when retried after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ratings = RatingStore(spark, folder)
        self.models = AlsStore(spark, f"{folder}/model")
        self.equations = VersionedTable(
            spark,
            f"{folder}/equations",
            online_als.EQUATION_SCHEMA,
            ("movie_id", "term"),
        )
        self.lists = VersionedTable(
            spark, f"{folder}/recommendations", _LIST_SCHEMA, ("user_id",)
        )

    def start(self, ratings: DataFrame, settings: AlsSettings, seed: int) -> None:
        """Initialize version 0 of the ratings, model and normal equations, skipping any that already exist."""
        self.ratings.create(ratings)
        if not self.models.next_version():
            self.models.save(
                als.fit(RatingMatrix(self.ratings.read(0)), settings, seed)
            )
        initial_model = self.models.load(0)
        self.equations.create(
            lambda: online_als.equations(
                self.ratings.read(0), initial_model.users, initial_model.settings.rank
            )
        )

    def advance(self, events: DataFrame, version: int, n: int) -> None:
        """Process one micro-batch: upsert its ratings, update the model and commit new recommendations."""
        self.ratings.merge(events, version)
        histories = self.ratings.changed_histories(version)
        if self.models.next_version() <= version:
            self._refit(histories, version)
        self.lists.commit(version, lambda: self._recommend(histories, version, n))

    def _model_for(self, histories: DataFrame, version: int) -> AlsModel:
        return self.models.load(
            version, only_users=histories.select("user_id").distinct()
        )

    def _refit(self, histories: DataFrame, version: int) -> None:
        old_model = self._model_for(histories, version - 1)
        users = als.fold_in(old_model, RatingMatrix(histories))
        rank = old_model.settings.rank
        old_ratings = histories.where(col("previous_label").isNotNull()).withColumn(
            "label", col("previous_label")
        )
        old_terms = online_als.equations(old_ratings, old_model.users, rank)
        new_terms = online_als.equations(histories, users, rank)
        self.equations.add(
            version, online_als.compute_equation_deltas(old_terms, new_terms)
        )
        self.models.update(
            users, online_als.solve(self.equations.changes(version), old_model.settings)
        )

    def _recommend(self, histories: DataFrame, version: int, n: int) -> DataFrame:
        model = self._model_for(histories, version)
        top_n = matching.recommend_movies(
            materialize(model.users), materialize(model.movies), histories, n
        )
        ranked_movies = sort_array(collect_list(struct("place", "movie_id", "score")))
        return (
            top_n.groupBy("user_id")
            .agg(ranked_movies.alias("movies"))
            .withColumn("model_version", lit(version))
        )


def stream_model_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = 10,
    settings: AlsSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update the latent factors from the rating feed and republish recommendations for the affected users.

    The first run fits a model to the stored ratings. Each micro-batch then recomputes the factors of
    the users whose labels changed and of the movies they rated, including new ones, and saves them as
    the next version of ``model``. Returns the latest top-``n`` recommendations for every user updated so
    far, with the ``model_version`` that produced them.
    """
    folder = resolve_resumable_output(spark, output, "stream_model_refresh")
    online_model = _OnlineModel(spark, folder)
    online_model.start(read_table(spark, source, "ratings"), settings, seed)
    feed = stream_table(spark, source, "rating_feed", pace.source_options)
    runner.run(
        feed,
        folder,
        lambda events, version: online_model.advance(events, version, n),
        pace,
    )
    return online_model.lists.read().select(
        "user_id", inline("movies"), "model_version"
    )
