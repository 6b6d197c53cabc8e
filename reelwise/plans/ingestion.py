"""Jobs for parsing, validating, loading, merging and exporting ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelwise.functions import validity
from reelwise.functions.validity import RATING_COLUMNS
from reelwise.operators import cleaning
from reelwise.operators.cleaning import RATING_KEY_COLUMNS
from reelwise.operators.partitioning import join_lookup, repartition_small_scan
from reelwise.plans import inputs
from reelwise.sources import delimited
from reelwise.sources.folders import (
    materialize,
    resolve_new_output,
    release,
    resolve_resumable_output,
    write_table,
)
from reelwise.sources.rating_store import RatingStore
from reelwise.sources.tables import RATING_SCHEMA, read_table
from reelwise.sources.versioned import VersionedTable


def parse_rating_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw lines into typed ratings and tag each invalid line with a rejection reason.

    Returns one row per line with its parsed values and ``status``. Valid lines are written to
    ``ratings``; all others go to ``quarantine`` with their file name, text and status.
    """
    output_dir = resolve_new_output(spark, output, "parse_rating_lines")
    parsed = inputs.materialize_parsed_lines(inputs.read_parsed_lines(spark, source))
    is_valid = col("status") == "ok"
    ratings = write_table(
        parsed.where(is_valid).select("line_id", *delimited.typed_columns()),
        f"{output_dir}/ratings",
    )
    quarantine = write_table(
        parsed.where(~is_valid), f"{output_dir}/quarantine"
    ).select("line_id", *RATING_COLUMNS, "status")
    release(parsed)
    return quarantine.unionByName(ratings.withColumn("status", lit("ok")))


def load_and_check_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load rating files into a typed table, rejecting files that fail the integrity check.

    A single malformed line, invalid label or negative timestamp rejects the whole file; an ID below 1
    is only a warning. Returns one row per file with its counts, acceptance status and loaded row count.
    Reruns with the same ``output`` are incremental: only files not yet in the table are parsed and loaded.
    """
    output_dir = resolve_resumable_output(spark, output, "load_and_check_ratings")
    table = VersionedTable(
        spark, f"{output_dir}/ratings", f"file_name string, {RATING_SCHEMA}"
    )
    lines = delimited.read_lines(spark, source).drop("line_id")
    version = table.next_version()
    if version:
        # Accepted files are loaded in full, so their integrity summaries can be recomputed from the table.
        loaded_ratings = join_lookup(
            table.read(), lines.select("file_name").distinct(), "file_name", "left_semi"
        )
        loaded_file_summaries = materialize(
            cleaning.summarize_file_integrity(
                loaded_ratings.withColumn("status", lit("ok"))
            )
        )
        lines = lines.join(loaded_file_summaries, "file_name", "left_anti")
    parsed = inputs.materialize_parsed_lines(
        delimited.parse_lines(lines if version else repartition_small_scan(lines))
    )
    file_summaries = materialize(cleaning.summarize_file_integrity(parsed))
    table.write(
        version,
        parsed.join(file_summaries.where("accepted"), "file_name", "left_semi").where(
            "status != 'blank'"
        ),
    )
    release(parsed)
    file_summaries = (
        file_summaries.union(loaded_file_summaries) if version else file_summaries
    )
    return file_summaries.withColumn(
        "n_loaded", when(col("accepted"), col("n_lines")).otherwise(0)
    )


def integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Validate the typed ratings against the integrity rules and return a single-row pass/fail summary.

    Nulls, out-of-range labels and negative timestamps fail the check. IDs below 1 (``n_bad_id``) and
    duplicate user-movie keys (``n_surplus``) are warnings.
    """
    return cleaning.summarize_integrity(
        repartition_small_scan(
            read_table(spark, source, "ratings"), *RATING_KEY_COLUMNS
        )
    )


def current_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate to the latest valid rating per user and movie, breaking ties by highest label.

    Invalid rows are routed to ``quarantine`` first, so they never supersede a valid rating. The
    result is written to ``current_ratings``.
    """
    output_dir = resolve_new_output(spark, output, "current_ratings")
    ratings = read_table(spark, source, "ratings")
    write_table(cleaning.get_invalid_ratings(ratings), f"{output_dir}/quarantine")
    return write_table(
        cleaning.get_latest_ratings_with_counts(
            repartition_small_scan(ratings, *RATING_KEY_COLUMNS)
        ),
        f"{output_dir}/current_ratings",
    )


def merge_rating_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the rating feed into the stored ratings; late or duplicate events never overwrite newer data.

    Returns the merged table with the ``outcome`` of this merge for each rating: ``inserted``,
    ``updated``, ``kept`` (its events changed nothing) or ``untouched``. The merge is committed
    atomically, so a failure leaves the previous version readable.
    """
    store = RatingStore(
        spark, resolve_resumable_output(spark, output, "merge_rating_feed")
    )
    store.create(read_table(spark, source, "ratings"))
    feed = read_table(spark, source, "rating_feed")
    changes = store.merge(feed, store.next_version())

    change_type = when(col("previous_label").isNull(), "inserted").otherwise("updated")
    feed_keys = feed.where(validity.is_valid()).select(*RATING_KEY_COLUMNS).distinct()
    outcomes = feed_keys.join(
        changes.select(*RATING_KEY_COLUMNS, change_type.alias("outcome")),
        RATING_KEY_COLUMNS,
        "left",
    ).fillna("kept", ["outcome"])
    return (
        store.read()
        .join(outcomes, RATING_KEY_COLUMNS, "left")
        .fillna("untouched", ["outcome"])
    )


def export_delimited_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the current ratings as delimited files and return the lines read back from them.

    All ratings are exported. Rows containing a 19-digit number, which the load jobs reject, are written
    to separate files so that all other files pass the integrity check.
    """
    output_dir = resolve_new_output(spark, output, "export_delimited_ratings")
    return delimited.write_lines(inputs.read_current(spark, source), output_dir).select(
        *RATING_KEY_COLUMNS, "raw_line"
    )
