"""Helpers for running streaming queries that write to versioned tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros

from reelwise.sources import folders

MICROS_PER_SECOND = 1_000_000

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and micro-batch settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        every: Processing-time interval, such as ``"1 minute"``, at which to poll for new files until stopped.
            If unset, the job processes all available files and returns.
        state_partitions: Number of state store partitions, which cannot change after the first run. Defaults
            to ``spark.sql.shuffle.partitions``.
    """

    files_per_batch: int = 1000
    every: str | None = None
    state_partitions: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. ``maxFileAge`` is set high enough that old files are never skipped."""
        return {"maxFilesPerTrigger": str(self.files_per_batch), "maxFileAge": "36500d"}


AVAILABLE_NOW = TriggerSettings()


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` column to exact epoch seconds, regardless of the session time zone."""
    return (col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )


def once(
    stream: DataFrame, prefix: str, timestamp_col: str, max_delay: str | None
) -> DataFrame:
    """Deduplicate a stream by ``<prefix>_id`` and timestamp, adding the event-time column ``<prefix>_time``.

    Without ``max_delay``, state is kept indefinitely and no row is dropped as late. With a watermark delay
    such as ``"3 days"``, older ids are evicted from state. Duplicates are first dropped within each task's
    Arrow batches, so a heavily duplicated id does not cause partition skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select([f"{prefix}_id", timestamp_col]).to_pandas(
                integer_object_nulls=True
            )
            yield batch.filter(~keys.duplicated().to_numpy())

    micros = (epoch_seconds(timestamp_col) * MICROS_PER_SECOND).cast("bigint")
    df = stream.mapInArrow(deduplicate_batches, stream.schema).withColumn(
        f"{prefix}_time", timestamp_micros(micros)
    )
    if max_delay:
        df = df.withWatermark(f"{prefix}_time", max_delay)
    return df.dropDuplicates([f"{prefix}_id", f"{prefix}_time"])


@contextmanager
def _configure_state_store(
    spark: SparkSession, pace: TriggerSettings
) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session sets another provider."""
    overrides = {
        _STATE_STORE_CONFIG_KEY: spark.conf.get(_STATE_STORE_CONFIG_KEY, None)
        or _ROCKSDB_PROVIDER
    }
    if pace.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    with _start_lock:
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run(
    stream: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, int], object],
    pace: TriggerSettings,
    mode: str = "append",
) -> None:
    """Call ``batch_fn(batch, version)`` for each micro-batch, with versions starting at 1.

    After a failure the last batch is replayed with the same rows and version, so ``batch_fn`` must
    commit under that version to be idempotent. Progress and state are stored in ``<folder>/checkpoint``.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the streaming state is updated exactly once. Read it back in the caller's
        # session, because the streaming session may have adaptive query execution disabled.
        with folders.scratch_scope(spark) as scratch_dir:
            batch.write.parquet(f"{scratch_dir}/batch")
            batch_fn(
                spark.read.schema(batch.schema).parquet(f"{scratch_dir}/batch"),
                batch_id + 1,
            )

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    with _configure_state_store(spark, pace):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
