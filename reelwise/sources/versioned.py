"""Versioned Parquet tables with append-only storage, so failed writes never affect readers."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from reelwise.operators.partitioning import cluster_by_keys, prune_by_keys
from reelwise.sources import folders
from reelwise.sources.reports import create_literal_table

SNAPSHOT, CHANGES, DIGEST = KINDS = ("snapshot", "changes", "digest")

# Compaction fan-in: this many change sets are compacted into a digest, this many digests into a larger one, and so on.
DIGEST_EVERY = 8


def _digest_span(version: int) -> int:
    """Return the number of versions covered by the digest at ``version``, or 1 if no compaction is due."""
    span = 1
    while version and version % (span * DIGEST_EVERY) == 0:
        span *= DIGEST_EVERY
    return span


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table stored as folders named ``<version>-<attempt>-<kind>``.

    A snapshot holds the full table. A change set holds rows to upsert by ``keys``, or to append if
    the table has no keys. Digests are compacted change sets that limit the number of folders to read
    without rewriting a snapshot. A folder is committed once Spark writes its ``_SUCCESS`` marker,
    so partial writes are ignored. Nothing is renamed or deleted.

    Rows with the same keys are deduplicated by keeping the greatest ``precedence`` values, with ties
    going to the latest version. With ``in_key_order``, snapshots and digests are sorted by key, so a
    `lookup` of a few values of the first key reads only the Parquet pages that contain them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    in_key_order: bool = False

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table does not exist yet."""
        return next((version + 1 for version, _, _ in self._complete_folders()), 0)

    def write(self, version: int, rows: DataFrame, kind: str = CHANGES) -> None:
        """Write a version, superseding any earlier attempt at the same version."""
        prefix = f"{version:010d}-"
        attempt = sum(
            name.startswith(prefix)
            for name in folders.list_children(self.spark, self.path)
        )
        typed_df = rows.select(
            *[
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )
        typed_df = (
            cluster_by_keys(typed_df, *self.keys)
            if self.in_key_order and kind != CHANGES
            else typed_df
        )
        writer = typed_df.write.mode("errorifexists").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{prefix}{attempt:04d}-{kind}")
        if self.keys and kind == CHANGES and (span := _digest_span(version)) > 1:
            parts_to_compact = {
                v: folder
                for v, folder in self._parts(version)[1].items()
                if v > version - span
            }
            self.write(version, self._winners(parts_to_compact), DIGEST)

    def create(self, rows: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot as version 0. No-op if the table already exists."""
        if self.next_version() == 0:
            self.write(0, rows(), SNAPSHOT)

    def commit(self, version: int, rows: Callable[[], DataFrame]) -> None:
        """Write a change set. No-op if the table has already reached ``version``."""
        if version >= self.next_version():
            self.write(version, rows())

    def add(self, version: int, increments: DataFrame) -> None:
        """Commit a version that adds ``increments`` to the stored totals for their keys."""

        def compute_totals() -> DataFrame:
            deltas = folders.materialize(increments)
            stored = self.lookup(deltas.select(*self.keys), version - 1)
            sums = [
                F.sum(name).alias(name)
                for name in stored.columns
                if name not in self.keys
            ]
            return stored.unionByName(deltas).groupBy(*self.keys).agg(*sums)

        self.commit(version, compute_totals)

    def changes(self, version: int) -> DataFrame:
        """Read the change set committed as ``version``."""
        for folder_version, kind, folder in self._complete_folders(version):
            if (folder_version, kind) == (version, CHANGES):
                return self._scan([folder])
        raise FileNotFoundError(f"{self.path} has no change set {version}")

    def changed_since(self, version: int) -> DataFrame:
        """Read the change sets committed after ``version``, deduplicated by key."""
        newer_entries = takewhile(
            lambda entry: entry[0] > version, self._complete_folders()
        )
        return self._winners(
            {
                v: folder
                for v, kind, folder in reversed(list(newer_entries))
                if kind == CHANGES
            }
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version (the latest by default). Only changed keys are aggregated."""
        snapshot, change_sets = self._parts(version)
        if not self.keys or len(snapshot) + len(change_sets) < 2:
            return self._scan([*snapshot.values(), *change_sets.values()])
        changed_keys = self._scan(list(change_sets.values())).select(*self.keys)
        unchanged = self._scan(list(snapshot.values())).join(
            changed_keys, list(self.keys), "left_anti"
        )
        merged = (
            self._winners(snapshot | change_sets, changed_keys)
            if self.precedence
            else self._winners(change_sets)
        )
        return unchanged.unionByName(merged)

    def lookup(self, lookup_keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching ``lookup_keys``, which may contain a subset of the key columns."""
        snapshot, change_sets = self._parts(version)
        return self._winners(snapshot | change_sets, lookup_keys)

    def _complete_folders(
        self, as_of: int | None = None
    ) -> Iterator[tuple[int, str, str]]:
        """Yield ``(version, kind, folder)`` for committed folders up to version ``as_of``, newest first."""
        for name in reversed(folders.list_children(self.spark, self.path)):
            match = re.fullmatch(rf"(\d+)-\d+-({'|'.join(KINDS)})", name)
            folder = f"{self.path}/{name}"
            if (
                match
                and (as_of is None or int(match[1]) <= as_of)
                and folders.exists(self.spark, f"{folder}/_SUCCESS")
            ):
                yield int(match[1]), match[2], folder

    def _parts(self, as_of: int | None) -> tuple[dict[int, str], dict[int, str]]:
        """Return the latest snapshot folder, if any, and the fewest folders covering later changes, by version."""
        change_sets: dict[int, str] = {}
        max_uncovered = math.inf
        for version, kind, folder in self._complete_folders(as_of):
            if kind == SNAPSHOT and version not in change_sets:
                return {version: folder}, change_sets
            if version <= max_uncovered:
                change_sets[version], max_uncovered = folder, version - (
                    _digest_span(version) if kind == DIGEST else 1
                )
        return {}, change_sets

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _winners(
        self, parts: dict[int, str], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate keys across ``parts`` by precedence, then version, optionally filtering to ``lookup_keys``."""
        scans = [
            self._scan([folder]).withColumn("version", lit(version))
            for version, folder in parts.items()
        ]
        rows = reduce(DataFrame.unionByName, scans or [self._scan([])])
        if lookup_keys is not None:
            rows = (
                prune_by_keys(rows, lookup_keys, self.keys[0])
                if self.in_key_order
                else rows
            )
            rows = rows.join(lookup_keys, lookup_keys.columns, "left_semi")
        if len(parts) < 2:
            return rows.drop("version")
        values = struct(
            *[name for name in rows.columns if name not in (*self.keys, "version")]
        )
        deduped = rows.groupBy(*self.keys).agg(
            max_by(values, struct(*self.precedence, "version")).alias("winner")
        )
        return deduped.select(*self.keys, "winner.*")
