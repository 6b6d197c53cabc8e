"""Versioned table of current ratings, updated incrementally from an event feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from reelwise.functions.validity import RATING_COLUMNS
from reelwise.operators import cleaning
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.partitioning import repartition_small_scan
from reelwise.sources.folders import materialize
from reelwise.sources.tables import RATING_SCHEMA, SCHEMAS
from reelwise.sources.versioned import VersionedTable

_PRECEDENCE_COLUMNS = ("rated_at", "label")
_STORED_SCHEMA = f"{RATING_SCHEMA}, previous_label int"
_QUARANTINE_SCHEMA = f"{SCHEMAS['rating_feed']}, fault string"


def label_delta(power: int = 1) -> Column:
    """Return the delta that a changed rating contributes to ``sum(label ** power)``."""
    return (
        F.pow("label", power) - F.pow(coalesce("previous_label", lit(0)), power)
    ).cast("int")


def _with_null_previous_label(ratings: DataFrame) -> DataFrame:
    return cleaning.get_latest_ratings(ratings).withColumn("previous_label", lit(None))


class RatingStore:
    """Stores current ratings in ``<folder>/ratings`` and invalid events in ``<folder>/quarantine``.

    An event replaces a stored rating only if it has a later timestamp, or the same timestamp and a
    higher label, so stale and redelivered events have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark,
            f"{folder}/ratings",
            _STORED_SCHEMA,
            tuple(RATING_KEY_COLUMNS),
            _PRECEDENCE_COLUMNS,
            in_key_order=True,
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ("event_id",)
        )

    def create(self, ratings: DataFrame) -> None:
        """Initialize the store with the latest rating per user and movie. No-op if it already exists."""
        self._table.create(
            lambda: _with_null_previous_label(
                repartition_small_scan(ratings, *RATING_KEY_COLUMNS)
            )
        )

    def next_version(self) -> int:
        """Return the version number for the next upsert or merge."""
        return self._table.next_version()

    def _commit(
        self, events: DataFrame, version: int, build_changes: Callable[[], DataFrame]
    ) -> None:
        self.quarantine.commit(
            version, lambda: cleaning.get_invalid_ratings(events).distinct()
        )
        self._table.commit(version, build_changes)

    def upsert(self, events: DataFrame, version: int) -> None:
        """Idempotently commit feed events as ``version``, without reading the table.

        The cost depends only on the events; key conflicts are resolved at read time (merge-on-read).
        """
        self._commit(events, version, lambda: _with_null_previous_label(events))

    def merge(self, events: DataFrame, version: int) -> DataFrame:
        """Like `upsert`, but commit only the events that insert or update a rating, and return them as `changes`.

        This reads the stored ratings of the events' users, and lets derived tables be updated incrementally.
        """

        def build_changes() -> DataFrame:
            incoming = materialize(cleaning.get_latest_ratings(events))
            precedence = struct(*_PRECEDENCE_COLUMNS)
            stored = self._table.lookup(
                incoming.select(*RATING_KEY_COLUMNS), version - 1
            ).select(*RATING_KEY_COLUMNS, precedence.alias("stored"))
            should_apply = col("stored").isNull() | (precedence > col("stored"))
            return (
                incoming.join(stored, RATING_KEY_COLUMNS, "left")
                .where(should_apply)
                .withColumn("previous_label", col("stored.label"))
            )

        self._commit(events, version, build_changes)
        return self.changes(version)

    def changes(self, version: int) -> DataFrame:
        """Return the ratings that a merge inserted or updated; ``previous_label`` is null for inserts."""
        return self._table.changes(version)

    def changed_histories(self, version: int) -> DataFrame:
        """Return all ratings, with pre- and post-merge labels, for users whose labels changed in ``version``."""
        changes = self.changes(version).where(
            ~col("label").eqNullSafe(col("previous_label"))
        )
        previous = self._table.lookup(changes.select("user_id").distinct(), version - 1)
        unchanged = previous.join(changes, RATING_KEY_COLUMNS, "left_anti").withColumn(
            "previous_label", col("label")
        )
        return materialize(unchanged.unionByName(changes).drop("rated_at"))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current ratings as of a version (the latest by default)."""
        return self._table.read(version).select(*RATING_COLUMNS)
