"""Check that compute, shuffles and scratch space scale with the required work, not catalogue size or iteration count."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.sql.functions import array, lit

from reelwise.operators import als, cleaning, neighbours, similarity, svd
from reelwise.operators.als import AlsSettings, Ridge, Trial
from reelwise.operators.co_ratings import Tiling
from reelwise.operators.hashing import MovieHasher
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import ProximityMetric, MovieSpace, euclidean_metric
from reelwise.operators.movie_vectors import movie_vectors
from reelwise.operators.partitioning import cluster_by_keys, prune_by_keys
from reelwise.operators.shard import UpdateInputs, GroupedRatings
from reelwise.operators.user_shards import UserShards
from reelwise.operators.vector_sums import VectorSums, sum_partials
from reelwise.plans import inputs, profiling
from reelwise.sources import folders
from tests.brute_force import Dense
from tests.test_query_plans import get_final_plan


def with_cell_counter(spark, metric: ProximityMetric):
    """Return an instrumented copy of ``metric`` and an accumulator counting the cells it evaluates."""
    n_cells = spark.sparkContext.accumulator(0)

    def measure_and_count(cells):
        n_cells.add((scores := metric.measure(cells)).size)
        return scores

    return replace(metric, measure=measure_and_count), n_cells


def make_sparse_ratings(n_movies: int) -> pd.DataFrame:
    """Generate four random ratings for each of 1,000 users."""
    rng = np.random.default_rng(0)
    movies = np.concatenate(
        [rng.choice(n_movies, 4, replace=False) + 1 for _ in range(1000)]
    )
    labels = rng.integers(0, 6, 4000, np.int32)
    return pd.DataFrame(
        {
            "user_id": np.repeat(np.arange(1000), 4) + 1,
            "movie_id": movies,
            "label": labels,
        }
    )


@pytest.mark.parametrize("n_movies", [400, 4000])
def test_cell_and_tile_counts_scale_with_history_pairs_not_catalogue_size(
    spark, tighten, n_movies
):
    tighten(ratings_per_shard=1000, tile_cells=4000)
    ratings = make_sparse_ratings(n_movies)
    matrix = inputs.materialize_matrix(spark.createDataFrame(ratings))
    dense = Dense(ratings)
    assert (
        Tiling.of(matrix).n_tiles <= 4 <= Tiling.of(matrix, all_pairs=True).n_tiles / 10
    )

    metric, n_cells = with_cell_counter(spark, euclidean_metric())
    actual = neighbours.find_nearest_rated_movies(
        MovieSpace.of(matrix), matrix.ratings, metric, 2, ["neighbour_ids"]
    ).toPandas()
    assert n_cells.value <= 1.5 * matrix.n_history_pairs and len(actual) == len(ratings)
    sq_distances = dense.squared_distances()
    for neighbour_ids, user, movie in zip(
        actual.neighbour_ids, *dense.cells(actual), strict=True
    ):
        candidates = np.setdiff1d(np.flatnonzero(dense.rated[user]), movie)
        assert list(neighbour_ids) == list(
            dense.movies[
                candidates[
                    np.argsort(sq_distances[movie, candidates], kind="stable")[:2]
                ]
            ]
        )


def test_smaller_bucket_length_or_threshold_reduces_distance_computations(spark, odd):
    matrix, costs = inputs.read_matrix(spark, odd), {}
    dense = Dense(matrix.ratings.toPandas())
    for bucket_length, threshold in ((4.0, 70), (0.01, 70), (4.0, 3)):
        hasher = MovieHasher.fit(matrix, bucket_length, 2)
        metric, n_cells = with_cell_counter(spark, hasher.distance)
        neighbour_lists = sorted(
            similarity.build_neighbour_lists(
                hasher.space(matrix, all_pairs=True), metric, threshold
            ).collect()
        )
        buckets = (
            hasher.buckets(matrix.ratings)
            .toPandas()
            .pivot(index="movie_id", columns="hash_table")
            .bucket.values
        )
        is_neighbour = (dense.squared_distances() < threshold**2) & (
            buckets[:, None] == buckets
        ).any(axis=2)
        assert [row.neighbours for row in neighbour_lists] == [
            list(dense.movies[mask]) for mask in is_neighbour
        ]
        costs[bucket_length, threshold] = n_cells.value
    assert (
        costs[0.01, 70] < 0.1 * costs[4.0, 70] and costs[4.0, 3] < 0.7 * costs[4.0, 70]
    )


def test_step_does_not_shuffle_shards_above_broadcast_limit(spark, odd, tighten):
    tighten(ratings_per_user=1000)
    matrix = inputs.read_matrix(spark, odd)
    update_rule = Ridge(1, 0.5)
    vectors = movie_vectors(
        matrix.movies.select("movie_id", array(lit(1.0), lit(1.0))),
        matrix.n_movies,
        2,
        2,
    )
    with UserShards(matrix) as shards:
        plan = get_final_plan(
            shards.step(
                shards.step(vectors, [update_rule]).settled(), [update_rule]
            ).rows
        )
    shard_subplan = plan.partition("FlatMapCoGroupsInArrow")[2].partition(
        "InMemoryTableScan"
    )[0]
    assert shard_subplan and "Exchange" not in shard_subplan


@pytest.mark.parametrize(
    "loop",
    [
        lambda matrix: als.fit(matrix, AlsSettings(num_iterations=6, rank=1)),
        lambda matrix: svd.fit(matrix, 1),
        lambda matrix: cleaning.dense_core(matrix.ratings, 5, 7),
    ],
    ids=["als", "svd", "dense-core"],
)
def test_iterative_algorithms_delete_stale_scratch_tables(spark, odd, tighten, loop):
    tighten(ratings_per_user=1000, fan_in=16)
    matrix = inputs.read_matrix(spark, odd)
    with folders.scratch_scope(spark) as scratch_dir:
        loop(matrix)
        assert len(list(Path(scratch_dir).iterdir())) <= 3


def test_partials_use_raw_ratings_instead_of_normal_equations_for_rare_movies():
    rng = np.random.default_rng(0)
    update_rule = Ridge(20, 0.5)
    sizes = np.array([1] * 50 + [0, 3, 500])
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    ratings = GroupedRatings(
        group_ids,
        len(sizes),
        rng.integers(0, 90, len(group_ids)),
        rng.integers(0, 6, len(group_ids)),
    )
    update_inputs = UpdateInputs(
        np.arange(len(sizes)), ratings, rng.random((90, update_rule.width))
    )
    (row,) = VectorSums([update_rule], 1, None).partial(0, 0, update_inputs)
    normal_equations = update_rule.sums(ratings, update_inputs.others)
    np.testing.assert_allclose(sum_partials(update_rule, row)[1], normal_equations)
    assert row.nbytes < 0.15 * normal_equations.nbytes


def test_grid_search_trials_are_grouped_to_fit_broadcast_limit(spark, tighten):
    matrix = RatingMatrix(spark.createDataFrame(make_sparse_ratings(100)))
    trials = [Trial(settings) for settings in als.grid([5], [0.1, 0.2, 0.3], [3, 9])]
    assert als.group_trials(matrix, trials) == [trials]
    tighten(broadcast_bytes=100 * 8 * 15)
    assert als.group_trials(matrix, trials) == [trials[:2], trials[2:4], trials[4:]]


def test_small_key_set_prunes_clustered_table_scan(spark):
    table = folders.materialize(
        cluster_by_keys(
            spark.range(1_000_000).selectExpr("id * 7919 % 1000000 AS key"), "key"
        )
    )
    pruned_df = prune_by_keys(
        table, spark.range(0, 1_000_000, 400_000).toDF("key"), "key"
    )
    assert sorted(pruned_df.collect()) == [(0,), (400_000,), (800_000,)]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
    assert prune_by_keys(table, spark.range(1000).toDF("key"), "key") is table


def test_exported_vectors_work_with_spark_ml_without_conversion(spark, odd, output):
    profiling.sparse_matrix_export(spark, odd, output)
    vectors = spark.read.parquet(f"{output}/by_movie")
    model = BucketedRandomProjectionLSH(
        inputCol="features", outputCol="hashes", bucketLength=4.0, seed=1
    ).fit(vectors)
    assert (
        len(model.transform(vectors).collect())
        == spark.read.parquet(f"{output}/movie_positions").count()
    )
