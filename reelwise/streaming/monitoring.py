"""Streaming monitors for the rating feed: data quality, per-movie statistics and prediction error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    sqrt,
    try_divide,
)

from reelwise.functions import metrics, validity
from reelwise.operators import neighbours
from reelwise.operators.movie_space import euclidean_metric
from reelwise.operators.similarity import DISTANCE_THRESHOLD
from reelwise.plans import inputs
from reelwise.sources.folders import resolve_resumable_output
from reelwise.sources.models import load_or_build_movie_space
from reelwise.sources.rating_store import RatingStore, label_delta
from reelwise.sources.tables import stream_table
from reelwise.sources.versioned import VersionedTable
from reelwise.streaming import runner
from reelwise.streaming.runner import AVAILABLE_NOW, TriggerSettings

_HOUR_SCHEMA = (
    "arrival_date date, arrival_hour int, "
    "n_events bigint, n_corrupt bigint, n_bad_id bigint, n_late bigint, passed boolean"
)
_MOVIE_SCHEMA = (
    "movie_id bigint, n_ratings bigint, label_sum bigint, squared_norm bigint"
)
_DAY_SCHEMA = "arrival_date date, n_cold bigint, n_scored bigint, squared_errors bigint"


def stream_integrity_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    late_after_seconds: int = 3600,
    max_delay: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Run the integrity check on the rating feed and upsert one result per UTC hour into ``verdicts``.

    An hour's result is updated whenever its events arrive, even out of order. ``n_late`` counts non-corrupt
    events that arrived more than ``late_after_seconds`` after they were rated.
    """
    folder = resolve_resumable_output(spark, output, "stream_integrity_monitor")
    results_table = VersionedTable(
        spark, f"{folder}/verdicts", _HOUR_SCHEMA, ("arrival_date", "arrival_hour")
    )
    is_corrupt = validity.is_corrupt()
    is_late = (
        col("rated_at") < floor(runner.epoch_seconds("arrived_at")) - late_after_seconds
    )
    hourly_counts = (
        runner.once(
            stream_table(spark, source, "rating_feed", pace.source_options),
            "event",
            "arrived_at",
            max_delay,
        )
        .groupBy(
            col("arrived_at").cast("date").alias("arrival_date"),
            hour("arrived_at").alias("arrival_hour"),
        )
        .agg(
            count("*").alias("n_events"),
            count_if(is_corrupt).alias("n_corrupt"),
            count_if(~is_corrupt & validity.bad_id()).alias("n_bad_id"),
            count_if(~is_corrupt & is_late).alias("n_late"),
        )
        .withColumn("passed", col("n_corrupt") == 0)
    )
    runner.run(
        hourly_counts,
        folder,
        lambda batch, version: results_table.commit(version, lambda: batch),
        pace,
        mode="update",
    )
    return results_table.read()


def stream_movie_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain each movie's rating count, mean and squared norm as ratings change.

    Starts from empty state. An updated rating retracts its previous contribution, no matter how late the
    update arrives. The running sums are stored in ``movie_stats``.
    """
    folder = resolve_resumable_output(spark, output, "stream_movie_stats")
    store = RatingStore(spark, folder)
    stats_table = VersionedTable(
        spark, f"{folder}/movie_stats", _MOVIE_SCHEMA, ("movie_id",)
    )

    def update_stats(events: DataFrame, version: int) -> None:
        increments = (
            store.merge(events, version)
            .groupBy("movie_id")
            .agg(
                count_if(col("previous_label").isNull()).alias("n_ratings"),
                F.sum(label_delta()).alias("label_sum"),
                F.sum(label_delta(power=2)).alias("squared_norm"),
            )
        )
        stats_table.add(version, increments)

    runner.run(
        stream_table(spark, source, "rating_feed", pace.source_options),
        folder,
        update_stats,
        pace,
    )
    mean_label = col("label_sum") / col("n_ratings")
    return stats_table.read().select(
        "movie_id", "n_ratings", mean_label.alias("mean_label"), "squared_norm"
    )


def stream_prediction_error(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: int = DISTANCE_THRESHOLD,
    max_delay: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Track daily RMSE on incoming ratings for a neighbour-voting model built from the stored ratings.

    Each valid event counts once, including rating updates. The ``model`` is saved on the first run and never updated.
    ``n_cold`` counts events whose user has rated no other movie. The running sums are stored in ``daily_errors``.
    """
    folder = resolve_resumable_output(spark, output, "stream_prediction_error")
    errors_table = VersionedTable(
        spark, f"{folder}/daily_errors", _DAY_SCHEMA, ("arrival_date",)
    )
    movie_space = load_or_build_movie_space(
        spark, f"{folder}/model", lambda: inputs.read_current(spark, source)
    )

    def score_batch(events: DataFrame, version: int) -> None:
        increments = (
            neighbours.with_votes(movie_space, events, euclidean_metric(), threshold)
            .groupBy(col("arrived_at").cast("date").alias("arrival_date"))
            .agg(
                count_if(col("prediction").isNull()).alias("n_cold"),
                count("prediction").alias("n_scored"),
                coalesce(F.sum(metrics.squared_error()), lit(0)).alias(
                    "squared_errors"
                ),
            )
        )
        errors_table.add(version, increments)

    feed = stream_table(spark, source, "rating_feed", pace.source_options).where(
        validity.is_valid()
    )
    runner.run(
        runner.once(feed, "event", "arrived_at", max_delay), folder, score_batch, pace
    )
    rmse = sqrt(try_divide("squared_errors", "n_scored"))
    return errors_table.read().select(
        "arrival_date", "n_cold", "n_scored", rmse.alias("rmse")
    )
