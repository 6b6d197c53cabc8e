"""Tests for persisted job output, idempotent reruns and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from reelwise.plans import ingestion, movie_pairs, splitting
from reelwise.plans.inputs_sql import MERGED
from reelwise.plans.movie_pairs_sql import CO_RATING_REFRESH
from reelwise.sources import folders, versioned
from reelwise.sources.reports import create_literal_table
from reelwise.sources.versioned import SNAPSHOT, VersionedTable
from tests import made_up
from tests.brute_force import current
from tests.support import assert_same_rows, read_parquet, read_report, run_sql


def group_sizes(ratings, key: str):
    return ratings.groupby(key).label.transform("size")


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, output):
        return VersionedTable(spark, output, "id bigint, total bigint", ("id",))

    @pytest.fixture
    def rows(self, spark):
        return lambda totals: create_literal_table(
            spark, totals.items(), "id bigint, total bigint"
        )

    def test_upserts_rows_and_preserves_history(self, table, rows):
        table.create(lambda: rows({1: 10, 2: 20}))
        table.commit(1, lambda: rows({2: 21, 3: 30}))
        table.add(2, rows({3: 1, 4: 4}))
        assert dict(table.read().collect()) == {1: 10, 2: 21, 3: 31, 4: 4}
        assert dict(table.read(0).collect()) == {1: 10, 2: 20}
        assert dict(table.changed_since(0).collect()) == {2: 21, 3: 31, 4: 4}
        assert dict(table.lookup(rows({1: 0, 3: 0}).select("id"), 1).collect()) == {
            1: 10,
            3: 30,
        }

    def test_add_is_idempotent_per_version(self, table, rows):
        for _ in range(2):
            table.add(1, rows({1: 5}))
        assert table.read().collect() == [(1, 5)]

    def test_failed_write_leaves_previous_version_readable(self, table, rows):
        table.create(lambda: rows({1: 10}))
        with pytest.raises(PySparkException):
            table.commit(
                1,
                lambda: rows({1: 11})
                .repartition(2)
                .withColumn("total", raise_error("disk full")),
            )
        assert (table.next_version(), table.read().collect()) == (1, [(1, 10)])
        table.commit(1, lambda: rows({1: 12}))
        assert table.read().collect() == [(1, 12)]

    def test_later_write_attempt_supersedes_earlier_attempt(self, table, rows):
        table.create(lambda: rows({1: 10}))
        table.write(1, rows({9: 90}), SNAPSHOT)
        table.write(1, rows({2: 20}))
        assert dict(table.read().collect()) == {1: 10, 2: 20}

    def test_compaction_reduces_files_read_without_rewriting_snapshot(
        self, table, rows, monkeypatch
    ):
        monkeypatch.setattr(versioned, "DIGEST_EVERY", 2)
        table.create(lambda: rows({0: 0, 9: 0}))
        for version in range(1, 8):
            table.write(version, rows({0: version, version: version}))
        scanned_dirs = {
            Path(path).parent.name[9:] for path in table.read().inputFiles()
        }
        assert scanned_dirs == {
            "0-0000-snapshot",
            "4-0001-digest",
            "6-0001-digest",
            "7-0000-changes",
        }
        for version in (3, 7):
            assert dict(table.read(version).collect()) == {
                n: n for n in range(1, version + 1)
            } | {0: version, 9: 0}
        assert dict(table.changes(4).collect()) == {0: 4, 4: 4}

    def test_precedence_columns_override_version_order(self, table, rows):
        table = replace(table, precedence=("total",))
        table.create(lambda: rows({1: 10, 2: 20, 3: 30}))
        table.write(1, rows({1: 5, 2: 25, 4: 40}))
        table.write(2, rows({2: 21, 4: 41}))
        assert dict(table.read().collect()) == {1: 10, 2: 25, 3: 30, 4: 41}


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = folders.materialize(spark.range(3))
    with folders.scratch_scope(spark):
        (scoped_file,) = folders.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in scoped_file
    assert not folders.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_rerun_loads_only_new_files(spark, tmp_path, output):
    # Synthetic input; the label 9 is intentionally invalid.
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a").write_text("1_1_5_0\n\n0_2_4_0\n")
    (input_dir / "b").write_text("2_1_5_0\n2_2_9_0\n")
    ingestion.load_and_check_ratings(spark, str(input_dir), output)
    (input_dir / "c").write_text("3_1_1_0\r\n")
    report = sorted(
        ingestion.load_and_check_ratings(spark, str(input_dir), output).collect()
    )
    assert [(row.accepted, row.n_loaded) for row in report] == [
        (True, 2),
        (False, 0),
        (True, 1),
    ]
    assert [row[1:6] for row in report] == [
        (2, 0, 0, 0, 1),
        (2, 0, 1, 0, 0),
        (1, 0, 0, 0, 0),
    ]
    assert sorted(read_parquet(f"{output}/ratings").user_id) == [0, 1, 3]


def test_export_round_trips_current_ratings_within_format_limits(
    spark, odd, tmp_path, output
):
    ratings = current(odd)[["user_id", "movie_id", "label", "rated_at"]]
    fits_format = ratings.max(axis=1) < 10**18
    assert (
        ingestion.export_delimited_ratings(spark, odd, output).count()
        == len(ratings)
        > fits_format.sum()
    )
    report = ingestion.load_and_check_ratings(spark, output, str(tmp_path / "loaded"))
    assert all(
        row.accepted or row.n_malformed == row.n_lines for row in report.collect()
    )
    loaded = read_parquet(str(tmp_path / "loaded" / "ratings"))
    assert sorted(loaded[ratings.columns].values.tolist()) == sorted(
        ratings[fits_format].values.tolist()
    )
    with pytest.raises(FileExistsError):
        ingestion.export_delimited_ratings(spark, odd, output)


def test_every_raw_rating_is_used_or_quarantined(spark, odd, output):
    n_used = (
        ingestion.current_ratings(spark, odd, output).agg(F.sum("n_rows")).first()[0]
    )
    quarantine = read_parquet(f"{output}/quarantine")
    assert n_used + len(quarantine) == len(made_up.make_edge_case_tables()["ratings"])
    assert set(quarantine.fault) == {"null_field", "bad_label", "bad_id"}


def test_feed_merge_is_idempotent(spark, odd, output):
    first = ingestion.merge_rating_feed(spark, odd, output)
    second = ingestion.merge_rating_feed(spark, odd, output)
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))
    assert {row.outcome for row in second.collect()} == {"kept", "untouched"}


def test_refreshed_pair_sums_match_full_rebuild_after_failure(
    spark, odd, output, monkeypatch
):
    def fail(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "add", fail)
        movie_pairs.co_rating_refresh(spark, odd, output)
    assert_same_rows(
        movie_pairs.co_rating_refresh(spark, odd, output),
        run_sql(CO_RATING_REFRESH, odd),
    )
    assert movie_pairs.co_rating_refresh(spark, odd, output).isEmpty()

    rebuild_sql = f"""WITH {MERGED}
        SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
            CAST(sum(a.label * b.label) AS BIGINT) AS dot
        FROM merged a JOIN merged b USING (user_id) WHERE a.movie_id < b.movie_id GROUP BY ALL"""
    stored = VersionedTable(
        spark,
        f"{output}/pair_sums",
        movie_pairs.PAIR_SUM_SCHEMA,
        tuple(movie_pairs.MOVIE_PAIR),
    )
    assert_same_rows(stored.read(), run_sql(rebuild_sql, odd))


@pytest.mark.parametrize("job", [splitting.split_ratings, splitting.split_users])
def test_each_split_has_output_partition_and_reported_size(spark, odd, output, job):
    sizes = job(spark, odd, output).toPandas().split.value_counts().to_dict()
    assert {path.name for path in Path(output).glob("ratings/split=*")} == {
        f"split={name}" for name in sizes
    }
    reported = {
        name: int(size) for name, size in read_report(f"{output}/split_sizes")[1:]
    }
    assert reported == sizes | {"total": sum(sizes.values())}


def test_dense_core_is_fixed_point_and_valid_input(spark, sample, output):
    core = current(sample).drop(columns="bucket")
    n_iterations = 0
    while not (
        keep_mask := (group_sizes(core, "user_id") >= 20)
        & (group_sizes(core, "movie_id") >= 5)
    ).all():
        core = core[keep_mask]
        n_iterations = n_iterations + 1
    assert len(core) and n_iterations > 2
    assert sorted(
        splitting.dense_core_ratings(spark, sample, output).collect()
    ) == sorted(core.itertuples(index=False))
    assert ingestion.integrity_report(spark, output).first() == (
        len(core),
        0,
        0,
        0,
        0,
        0,
        0,
        True,
    )


def test_random_split_is_unbiased_and_depends_only_on_seed(spark, tmp_path, output):
    rows = [
        (user, movie, (user + movie) % 6, 0)
        for user in range(1, 21)
        for movie in range(1, 1001)
    ]

    def run_split(name: str, ratings: list, *args, **kwargs):
        source = made_up.write_tables(tmp_path / name, ratings=ratings)
        assignments = splitting.seeded_random_split(
            spark, source, *args, **kwargs
        ).toPandas()
        return assignments.sort_values(["user_id", "movie_id"], ignore_index=True)

    first = run_split("first", rows, output)
    fractions = {"train": 0.64, "validation": 0.16, "test": 0.2}
    for _, group in [(None, first), *first.groupby("user_id"), *first.groupby("label")]:
        for name, fraction in fractions.items():
            assert (
                abs((group.split == name).mean() - fraction)
                < 5 * (fraction * (1 - fraction) / len(group)) ** 0.5
            )
    assert first.equals(run_split("reordered", rows[::-1] + rows[:50]))
    agreement = (first.split == run_split("reseeded", rows, seed=2014555).split).mean()
    assert agreement == pytest.approx(
        sum(fraction**2 for fraction in fractions.values()), abs=0.02
    )
    assert read_report(f"{output}/settings") == [["seed"], ["2014554"]]
