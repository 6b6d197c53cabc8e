"""Streaming ingestion of rating files and feed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from reelwise.operators import cleaning
from reelwise.sources import delimited
from reelwise.sources.folders import resolve_resumable_output
from reelwise.sources.rating_store import RatingStore
from reelwise.sources.tables import RATING_SCHEMA, read_table, stream_table
from reelwise.sources.versioned import VersionedTable
from reelwise.streaming import runner
from reelwise.streaming.runner import AVAILABLE_NOW, TriggerSettings

_FILE_SCHEMA = "file_name string, n_loaded bigint, n_quarantined bigint, n_blank bigint, label_sum bigint"


def stream_ingest_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest incoming rating files exactly once: valid lines to ``ratings``, invalid lines to ``quarantine``.

    Blank lines are skipped. Returns the ``files`` table of loaded, quarantined and blank line counts per file.
    """
    folder = resolve_resumable_output(spark, output, "stream_ingest_lines")
    ratings = VersionedTable(
        spark, f"{folder}/ratings", f"file_name string, {RATING_SCHEMA}"
    )
    quarantine = VersionedTable(
        spark,
        f"{folder}/quarantine",
        "file_name string, raw_line string, status string",
    )
    file_stats = VersionedTable(spark, f"{folder}/files", _FILE_SCHEMA, ("file_name",))
    is_valid = col("status") == "ok"
    is_blank = col("status") == "blank"

    def write_batch(batch_df: DataFrame, version: int) -> None:
        ratings.commit(version, lambda: batch_df.where(is_valid))
        quarantine.commit(version, lambda: cleaning.get_rejected_lines(batch_df))
        batch_stats = batch_df.groupBy("file_name").agg(
            count_if(is_valid).alias("n_loaded"),
            count_if(~is_valid & ~is_blank).alias("n_quarantined"),
            count_if(is_blank).alias("n_blank"),
            F.sum(when(is_valid, col("label")).otherwise(0)).alias("label_sum"),
        )
        file_stats.add(version, batch_stats)

    runner.run(
        delimited.parse_lines(
            delimited.stream_lines(spark, source, pace.source_options)
        ),
        folder,
        write_batch,
        pace,
    )
    return file_stats.read()


def stream_upsert_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert live feed events into the current ratings table and return the table.

    Late events are accepted, an older rating never replaces a newer one, and invalid events go to
    ``quarantine``.
    """
    folder = resolve_resumable_output(spark, output, "stream_upsert_ratings")
    store = RatingStore(spark, folder)
    store.create(read_table(spark, source, "ratings"))
    runner.run(
        stream_table(spark, source, "rating_feed", pace.source_options),
        folder,
        store.upsert,
        pace,
    )
    return store.read()
