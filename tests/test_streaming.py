"""Tests that streaming results are independent of micro-batch boundaries, arrival order and failures."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from reelwise.operators.als import AlsSettings
from reelwise.operators.hashing import MovieHasher
from reelwise.plans import inputs
from reelwise.sources.models import AlsStore
from reelwise.sources.rating_store import RatingStore
from reelwise.sources.versioned import VersionedTable
from reelwise.streaming import (
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    refresh,
    serving,
    serving_sql,
)
from reelwise.streaming.runner import TriggerSettings
from tests import made_up
from tests.brute_force import Dense, Factors, assert_top_n, current, solve_ridge_rows
from tests.support import assert_ranked, assert_same_rows, run_sql

STREAMED_TABLES = ("rating_lines", "rating_feed", "score_requests")


@pytest.fixture
def run_with_failure(spark, tmp_path, output, monkeypatch):
    """Return a function that runs a job on half the edge-case rows, injects a failure on the rest, and restarts it.

    The failure is raised right after the job writes ``table_name``, before the micro-batch is committed.
    """

    def run(job, table_name: str, **kwargs):
        rows = made_up.make_edge_case_tables()
        original_write = VersionedTable.write
        source = made_up.write_tables(
            tmp_path / "input",
            **(rows | {name: rows[name][::2] for name in STREAMED_TABLES}),
        )
        job(spark, source, output, **kwargs)
        for name in STREAMED_TABLES:
            made_up.add_file(source, name, rows[name][1::2])

        def write_and_fail(self, *args):
            original_write(self, *args)
            if self.path.endswith(table_name):
                raise ConnectionError("the cluster went away")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(VersionedTable, "write", write_and_fail)
            job(spark, source, output, **kwargs)
        return job(spark, source, output, **kwargs)

    return run


@pytest.mark.parametrize(
    "job, statement, table",
    [
        (loading.stream_ingest_lines, loading_sql.STREAM_INGEST_LINES, "files"),
        (
            loading.stream_upsert_ratings,
            loading_sql.STREAM_UPSERT_RATINGS,
            "quarantine",
        ),
        (
            monitoring.stream_integrity_monitor,
            monitoring_sql.STREAM_INTEGRITY_MONITOR,
            "verdicts",
        ),
        (monitoring.stream_movie_stats, monitoring_sql.STREAM_MOVIE_STATS, "ratings"),
        (
            monitoring.stream_prediction_error,
            monitoring_sql.STREAM_PREDICTION_ERROR,
            "daily_errors",
        ),
        (serving.stream_score_requests, serving_sql.STREAM_SCORE_REQUESTS, "answers"),
        (
            serving.stream_request_outcomes,
            serving_sql.STREAM_REQUEST_OUTCOMES,
            "outcomes",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_output_is_exactly_once_after_failure(
    run_with_failure, odd, job, statement, table
):
    assert_same_rows(run_with_failure(job, table), run_sql(statement, odd))


def test_text_files_are_ingested_once_on_arrival(spark, tmp_path, output):
    # Synthetic input; one line is intentionally malformed.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in (
        ("first", "1_1_5_0\n\n1_1_5_0\n"),
        ("second", "2_1_3_0\nbroken\n"),
    ):
        (landing_dir / name).write_text(text)
        file_stats = loading.stream_ingest_lines(spark, str(landing_dir), output)
    assert [row[1:] for row in sorted(file_stats.collect())] == [
        (2, 0, 1, 10),
        (1, 1, 0, 3),
    ]
    assert spark.read.parquet(f"{output}/ratings/*").count() == 3
    assert [
        row[1:] for row in spark.read.parquet(f"{output}/quarantine/*").collect()
    ] == [("broken", "field_count")]


def test_watermark_evicts_state_without_losing_matches_within_max_delay(
    spark, tmp_path, output
):
    source = made_up.write_tables(tmp_path / "input")
    for day in (0, 1, 9):
        requested_at = made_up.FEED_START + timedelta(days=day)
        made_up.add_file(source, "score_requests", [(day, requested_at, 1, 1)] * 2)
        made_up.add_file(
            source,
            "rating_feed",
            [(day, requested_at + timedelta(hours=24), 1, 1, 4, 0)] * 2,
        )
    matches = serving.stream_request_outcomes(
        spark,
        source,
        output,
        max_delay="2 days",
        pace=TriggerSettings(files_per_batch=2),
    )
    assert_same_rows(matches, run_sql(serving_sql.STREAM_REQUEST_OUTCOMES, source))
    join_state = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{output}/checkpoint")
    )
    assert {
        row.request_id for row in join_state.select("value.request_id").collect()
    } == {9}


def test_refreshed_buckets_match_full_rebuild(spark, run_with_failure, odd, output):
    index = run_with_failure(refresh.stream_bucket_refresh, "index")
    hasher = MovieHasher.from_table(spark.read.parquet(f"{output}/hasher/*"))
    rebuilt = hasher.buckets(inputs.read_merged(spark, odd))
    squared_norm = "CAST(round(norm * norm) AS bigint) AS squared_norm"
    expected = rebuilt.selectExpr(
        "movie_id", "hash_table", squared_norm, "projection", "bucket"
    )
    assert sorted(index.collect()) == sorted(expected.collect())
    assert RatingStore(spark, output).quarantine.read().count() == 7


def test_hasher_is_fit_on_stored_users_or_falls_back_to_first_batch(spark, tmp_path):
    stored = made_up.make_valid_ratings()
    feed = made_up.make_edge_case_tables()["rating_feed"]
    for name, ratings, fit_ratings in (
        ("stored", stored, stored),
        ("empty", [], [event[2:] for event in feed]),
    ):
        source = made_up.write_tables(
            tmp_path / name, ratings=ratings, rating_feed=feed
        )
        refresh.stream_bucket_refresh(spark, source, f"{source}/output")
        matrix = inputs.read_matrix(
            spark, made_up.write_tables(tmp_path / name / "users", ratings=fit_ratings)
        )
        assert MovieHasher.from_table(
            spark.read.parquet(f"{source}/output/hasher/*")
        ) == MovieHasher.fit(matrix)


def test_restart_reuses_stored_model_and_state_partition_count(spark, tmp_path, output):
    source = made_up.write_tables(tmp_path / "input", ratings=[(1, 1, 4, 0)])
    serving.stream_score_requests(
        spark, source, output, pace=TriggerSettings(state_partitions=3)
    )
    made_up.add_file(source, "ratings", [(1, 1, 2, 1)])
    made_up.add_file(source, "score_requests", [(7, made_up.FEED_START, 1, 2)] * 30_000)
    assert serving.stream_score_requests(spark, source, output).collect() == [(7, 0, 4)]
    assert len(list(Path(output, "checkpoint/state/0").glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_refreshed_model_reflects_feed_updates(spark, run_with_failure, odd, output):
    settings = AlsSettings(num_iterations=6, rank=3)
    recommendations = run_with_failure(
        refresh.stream_model_refresh, "user_factors", settings=settings
    ).toPandas()
    old, new = current(odd), current(odd, "merged")
    merged = Dense(new)
    model = Factors.of(merged, AlsStore(spark, f"{output}/model").load())
    assert model.objective() == pytest.approx(merged.als(rank=3).objective(), rel=0.01)

    joined = new.merge(
        old, on=["user_id", "movie_id"], how="left", suffixes=("", "_before")
    )
    assert set(recommendations.user_id) == set(
        joined.user_id[joined.label != joined.label_before]
    )
    assert set(recommendations.model_version) == {1, 2}
    assert_ranked(recommendations, "user_id", "movie_id", "score")

    latest = recommendations[recommendations.model_version == 2]
    user_idx, movie_idx = merged.cells(latest)
    unique_user_idx, inverse_idx = np.unique(user_idx, return_inverse=True)
    scores = model.users[unique_user_idx] @ model.movies.T
    assert_top_n(
        scores,
        merged.rated[unique_user_idx],
        (inverse_idx, movie_idx),
        latest.score,
        10,
        1e-8,
    )
    is_refreshed = merged.rated[unique_user_idx].any(axis=0)
    expected_factors = solve_ridge_rows(
        merged.labels.T, merged.rated.T, model.users, settings.regularization
    )
    np.testing.assert_allclose(
        model.movies[is_refreshed], expected_factors[is_refreshed], atol=1e-9
    )
