"""Streaming jobs that score prediction requests and join them to their ground-truth ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, lit, unix_micros

from reelwise.functions import validity
from reelwise.functions.randomness import hash_bucket
from reelwise.operators import neighbours
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.movie_space import euclidean_metric
from reelwise.operators.similarity import DISTANCE_THRESHOLD
from reelwise.plans import inputs
from reelwise.sources.folders import resolve_resumable_output
from reelwise.sources.models import load_or_build_movie_space
from reelwise.sources.tables import stream_table
from reelwise.sources.versioned import VersionedTable
from reelwise.streaming import runner
from reelwise.streaming.runner import AVAILABLE_NOW, MICROS_PER_SECOND, TriggerSettings

_ANSWER_SCHEMA = "request_id bigint, n_voters bigint, prediction int"
_OUTCOME_SCHEMA = "request_id bigint, event_id bigint, user_id bigint, movie_id bigint, label int, wait_seconds bigint"

# Requests for one user-movie pair and time slot are salted across this many join keys; ratings are replicated to each.
_REQUEST_SALTS = 8


def stream_score_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: int = DISTANCE_THRESHOLD,
    max_delay: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Score a stream of requests by neighbour voting on the stored ratings, writing each result once to ``answers``.

    The prediction is null if an id is null or the user has rated no other movie. The first run saves the
    ``model``, and later runs reuse it.
    """
    folder = resolve_resumable_output(spark, output, "stream_score_requests")
    predictions_table = VersionedTable(spark, f"{folder}/answers", _ANSWER_SCHEMA)
    movie_space = load_or_build_movie_space(
        spark, f"{folder}/model", lambda: inputs.read_current(spark, source)
    )

    def score_batch(requests: DataFrame, version: int) -> None:
        predictions_table.commit(
            version,
            lambda: neighbours.with_votes(
                movie_space, requests, euclidean_metric(), threshold
            ),
        )

    requests = stream_table(spark, source, "score_requests", pace.source_options)
    runner.run(
        runner.once(requests, "request", "requested_at", max_delay),
        folder,
        score_batch,
        pace,
    )
    return predictions_table.read()


def stream_request_outcomes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within_hours: int = 24,
    max_delay: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Join requests to ratings for the same user and movie that arrive up to ``within_hours`` later.

    This provides ground truth for online predictions. Each match is appended once to ``outcomes``,
    regardless of which side is read first. With ``max_delay``, the watermark evicts rows from the join
    state once they can no longer match.
    """
    folder = resolve_resumable_output(spark, output, "stream_request_outcomes")
    outcomes_table = VersionedTable(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
    requests = stream_table(
        spark, source, "score_requests", pace.source_options
    ).dropna(subset=RATING_KEY_COLUMNS)
    requests = runner.once(
        requests.where(~validity.bad_id()), "request", "requested_at", max_delay
    )
    events = stream_table(spark, source, "rating_feed", pace.source_options)
    events = runner.once(
        events.where(validity.is_valid()), "event", "arrived_at", max_delay
    )
    request_secs = col("request_time").cast("bigint")
    event_secs = col("event_time").cast("bigint")
    lag = unix_micros("event_time") - unix_micros("request_time")
    window = within_hours * 3600

    # The time slot is part of the join key, so a hot user-movie pair is compared slot by slot and spread
    # across tasks. A request can match a rating in its own slot or the next. Spark needs the range
    # condition in whole seconds to evict state; the condition on the lag in microseconds is the exact one.
    requests = requests.withColumn("salt", hash_bucket(_REQUEST_SALTS, "request_id"))
    events = events.withColumn(
        "salt", explode(lit(list(range(_REQUEST_SALTS))).cast("array<bigint>"))
    )
    matches = (
        requests.withColumn(
            "slot",
            explode(
                array(floor(request_secs / window), floor(request_secs / window) + 1)
            ),
        )
        .join(
            events.withColumn("slot", floor(event_secs / window)),
            [*RATING_KEY_COLUMNS, "slot", "salt"],
        )
        .where(
            (event_secs >= request_secs)
            & (event_secs <= request_secs + window)
            & lag.between(0, window * MICROS_PER_SECOND)
        )
        .select(
            "request_id",
            "event_id",
            *RATING_KEY_COLUMNS,
            "label",
            floor(lag / MICROS_PER_SECOND).alias("wait_seconds"),
        )
    )
    runner.run(
        matches,
        folder,
        lambda batch, version: outcomes_table.commit(version, lambda: batch),
        pace,
    )
    return outcomes_table.read()
