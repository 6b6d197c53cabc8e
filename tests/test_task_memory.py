"""Tests that per-task memory stays bounded as the rating count grows and that batching does not change results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, length, lit, sin

from reelwise.functions import arrays
from reelwise.limits import SETTING_PREFIX, get_parallelism, pieces
from reelwise.operators import (
    co_ratings,
    matching,
    neighbours,
    similar_users,
    vector_sums,
)
from reelwise.operators.als import Ridge
from reelwise.operators.movie_space import MovieSpace, euclidean_metric
from reelwise.operators.movie_vectors import BYTES_PER_NUMBER, movie_vectors
from reelwise.operators.partitioning import apply_to_groups, in_pieces, stream_cogroups
from reelwise.operators.shard import Shard, pack
from reelwise.operators.user_shards import UserShards
from reelwise.operators.vector_sums import VectorSums
from reelwise.plans import inputs
from tests.test_scaling import make_sparse_ratings

SMALL_BATCH_CONFIG = {SETTING_PREFIX + "ratings_at_once": 200}


@pytest.fixture(scope="module")
def matrix(spark):
    return inputs.materialize_matrix(spark.createDataFrame(make_sparse_ratings(20)))


def make_ones_vectors(matrix, width: int):
    return movie_vectors(
        matrix.movies.select("movie_id", lit([1.0] * width)),
        matrix.n_movies,
        width,
        width,
    )


def track_max_group_sizes(monkeypatch, module) -> dict[str, int]:
    """Patch ``module.apply_to_groups`` and return a dict that records the maximum rows per group for each input."""
    max_group_sizes = {}

    def apply_to_groups_spy(function, schema, n_groups, **tables):
        for name, df in tables.items():
            max_group_sizes[name] = (
                df.groupBy("group").count().agg(F.max("count")).first()[0]
            )
        return apply_to_groups(function, schema, n_groups, **tables)

    monkeypatch.setattr(module, "apply_to_groups", apply_to_groups_spy)
    return max_group_sizes


def test_shard_pass_bounds_batch_size_without_changing_vectors(matrix, configure):
    def count_ratings(context):
        yield arrays.to_record_batch(n=[len(context.shard.labels)])

    initial_vectors = make_ones_vectors(matrix, 3)
    rules = [Ridge(2, 0.5)]
    with UserShards(matrix) as shards:
        expected = shards.step(initial_vectors, rules)
    configure(SMALL_BATCH_CONFIG)
    with UserShards(matrix) as shards:
        sizes = [
            row.n
            for row in shards.measure(
                initial_vectors, rules, count_ratings, "n bigint"
            ).collect()
        ]
        np.testing.assert_allclose(
            shards.step(initial_vectors, rules).matrix, expected.matrix, atol=1e-12
        )
    assert sum(sizes) == matrix.n_ratings and max(sizes) <= 400


def test_packed_shard_is_compact_and_lossless():
    rng, n = np.random.default_rng(1), 50_000
    users, movies = np.divmod(np.sort(rng.choice(5000 * 3000, n, replace=False)), 3000)
    ratings = {
        "user_id": users + 2**40,
        "movie_id": movies,
        "label": rng.integers(6, size=n),
        "part": movies % 3,
    }
    (packed,) = pack(0, arrays.to_record_batch(**ratings, is_split=users == 7))
    assert packed.nbytes < 4 * n
    shard = Shard(0, packed)
    unpacked = (
        shard.user_ids[shard.users],
        shard.movie_ids[shard.movies],
        shard.labels,
        shard.parts,
    )
    np.testing.assert_array_equal(unpacked, list(ratings.values()))
    assert shard.user_ids[shard.split_users].tolist() == [7 + 2**40]


def test_large_grid_runs_one_task_per_core_and_shuffles_two_partials_per_rule(
    spark, matrix, configure, monkeypatch
):
    original_reduce_to_matrix = VectorSums.reduce_to_matrix
    calls = []

    def reduce_to_matrix_spy(self, partials, n_partials, n_tasks):
        calls.append((partials.count(), n_tasks))
        return original_reduce_to_matrix(self, partials, n_partials, n_tasks)

    monkeypatch.setattr(VectorSums, "reduce_to_matrix", reduce_to_matrix_spy)
    configure({SETTING_PREFIX + "ratings_per_shard": 800})
    rules = [Ridge(1, i / 10) for i in range(1, 41)]
    with UserShards(matrix, n_rules=len(rules)) as shards:
        shards.step(make_ones_vectors(matrix, 2 * len(rules)), rules)
    assert calls == [(2 * len(rules), get_parallelism(spark))]


@pytest.mark.parametrize("n_shards", [2, 4, 24])
def test_partial_sum_merge_is_bounded_by_tile_size_for_any_shard_count(
    spark, configure, monkeypatch, n_shards
):
    def apply_to_groups_spy(function, schema, n_groups, partials):
        sizes = partials.groupBy("group").agg(F.sum(length("sums") + length("ratings")))
        cell_counts.extend(size // BYTES_PER_NUMBER for _, size in sizes.collect())
        return apply_to_groups(function, schema, n_groups, partials=partials)

    matrix = inputs.materialize_matrix(spark.createDataFrame(make_sparse_ratings(100)))
    cell_counts = []
    initial_vectors = make_ones_vectors(matrix, 8)
    rules = [Ridge(2, 0.5), Ridge(4, 0.9)]
    with UserShards(matrix, n_rules=len(rules)) as shards:
        expected = shards.step(initial_vectors, rules)
    tile_cells = matrix.n_movies * rules[1].sum_width
    batch_size = pieces(matrix.n_ratings, n_shards)
    configure(
        {
            SETTING_PREFIX + "tile_cells": tile_cells,
            SETTING_PREFIX + "ratings_at_once": batch_size,
        }
    )
    monkeypatch.setattr(vector_sums, "apply_to_groups", apply_to_groups_spy)
    with UserShards(matrix, n_rules=len(rules)) as shards:
        np.testing.assert_allclose(
            shards.step(initial_vectors, rules).matrix, expected.matrix, atol=1e-12
        )
    assert max(cell_counts) <= 1.25 * tile_cells


def test_recommend_movies_bounds_exclusions_per_group_without_changing_results(
    matrix, configure, monkeypatch
):
    users = matrix.users.select(
        "user_id", array(sin("user_id"), cos("user_id")).alias("factors")
    )
    movies = matrix.movies.select(
        "movie_id", array(sin("movie_id"), cos("movie_id")).alias("factors")
    )
    expected = sorted(
        matching.recommend_movies(users, movies, matrix.ratings, 3).collect()
    )
    configure(SMALL_BATCH_CONFIG)
    max_group_sizes = track_max_group_sizes(monkeypatch, matching)
    assert (
        sorted(matching.recommend_movies(users, movies, matrix.ratings, 3).collect())
        == expected
    )
    assert max_group_sizes["excluded"] <= 400


@pytest.mark.parametrize(
    "n_movies", [20, 100, 3000], ids=["full", "filling-up", "sparse"]
)
def test_tile_is_aggregated_in_batches(spark, configure, monkeypatch, n_movies):
    ratings = make_sparse_ratings(n_movies)
    n_batches = spark.sparkContext.accumulator(0)

    def in_pieces_spy(*args):
        for batch in in_pieces(*args):
            n_batches.add(1)
            yield batch

    monkeypatch.setattr(co_ratings, "in_pieces", in_pieces_spy)
    monkeypatch.setattr(
        co_ratings.Tiling,
        "of",
        lambda _: co_ratings.Tiling(strips=1, panels=1, shards=3),
    )
    configure(SMALL_BATCH_CONFIG | {SETTING_PREFIX + "tile_cells": 200})
    actual = co_ratings.pair_sums(
        inputs.materialize_matrix(spark.createDataFrame(ratings))
    ).collect()
    pairs = (
        ratings.merge(ratings, on="user_id")
        .query("movie_id_x < movie_id_y")
        .eval("product = label_x * label_y")
    )
    expected = (
        pairs.groupby(["movie_id_x", "movie_id_y"])["product"]
        .agg(["size", "sum"])
        .reset_index()
    )
    assert sorted(map(list, actual)) == expected.values.tolist()
    assert n_batches.value >= 2 * len(ratings) // 200 + len(expected) // 200


def test_find_similar_users_bounds_group_size_without_changing_results(
    matrix, configure, monkeypatch
):
    expected = sorted(similar_users.find_similar_users(matrix, 10, 2, 16, 1).collect())
    configure(SMALL_BATCH_CONFIG)
    max_group_sizes = track_max_group_sizes(monkeypatch, similar_users)
    assert (
        sorted(similar_users.find_similar_users(matrix, 10, 2, 16, 1).collect())
        == expected
    )
    assert max(max_group_sizes.values()) <= 600


def test_neighbour_search_bounds_batch_size_without_changing_results(
    matrix, configure, monkeypatch
):
    def collect_results():
        votes = neighbours.votes(
            space, matrix.ratings, euclidean_metric(), [40, 50, 60]
        )
        nearest = neighbours.find_nearest_rated_movies(
            space, matrix.ratings, euclidean_metric(), 2, ["neighbour_ids", "scores"]
        )
        return sorted(votes.collect()), sorted(nearest.collect())

    def count_ratings(_, batches):
        for batch in batches:
            yield arrays.to_record_batch(
                targets=[batch.n_targets.sum()], history=[batch.n_history.sum()]
            )

    monkeypatch.setattr(
        co_ratings.Tiling,
        "of",
        lambda *_: co_ratings.Tiling(strips=2, panels=1, shards=1),
    )
    space = MovieSpace.of(matrix)
    expected = collect_results()
    configure(SMALL_BATCH_CONFIG)
    assert collect_results() == expected
    batch_sizes = space.map_histories(
        matrix.ratings, count_ratings, "targets bigint, history bigint"
    ).collect()
    assert (
        sum(row.targets for row in batch_sizes) == matrix.n_ratings
        and max(map(sum, batch_sizes)) <= 400
    )


def test_cogroup_loads_all_buffered_rows_before_streaming_batches(spark, configure):
    def count_rows(group, batches, held):
        sizes = [batch.num_rows for batch in batches]
        yield arrays.to_record_batch(
            group=[group],
            held=[held.num_rows],
            streamed=[sum(sizes)],
            at_once=[max(sizes)],
        )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    buffered_df = spark.range(300).withColumn("group", col("id") % 30)
    streamed_df = spark.range(600).withColumn("group", col("id") % 30 + 10)
    schema = "group bigint, held bigint, streamed bigint, at_once bigint"
    actual = stream_cogroups(
        count_rows, schema, 40, streamed_df, held=buffered_df
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (group, 10 if group < 30 else 0, 20, 7) for group in range(10, 40)
    ]
