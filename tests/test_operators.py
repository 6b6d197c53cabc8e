"""Unit tests for individual operators and helper functions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes
from hypothesis.extra.numpy import arrays as numpy_arrays

from reelwise.functions import arrays, metrics
from reelwise.operators import features, matching, neighbours, regression, similarity
from reelwise.operators.co_ratings import Tiling
from reelwise.operators.components import find_connected_components
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_space import MovieSpace, euclidean_metric
from reelwise.operators.partitioning import replicate
from reelwise.operators.user_shards import UserShards
from reelwise.sources.reports import create_literal_table
from tests.brute_force import assert_top_n

RATING_SCHEMA = "user_id bigint, movie_id bigint, label int"
FACTOR_SCHEMA = "id bigint, factors array<double>"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300), max_size=40))
def test_padded_runs_cover_every_position_once(sizes):
    sizes, seen = np.array(sizes, np.int64), []
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    for runs, positions, valid_mask in arrays.iter_padded_runs(
        arrays.get_run_offsets(sizes), sizes
    ):
        assert ((run_ids[positions] == runs[:, None]) | ~valid_mask).all()
        seen += positions[valid_mask].tolist()
    assert sorted(seen) == list(range(sizes.sum()))


@settings(deadline=None, database=None)
@given(
    numpy_arrays(
        float,
        array_shapes(min_dims=2, max_dims=2),
        elements=st.sampled_from([-1.0, 0.0, 0.5, 2.0, np.inf]),
    ),
    st.integers(1, 8),
)
def test_k_smallest_per_row_matches_truncated_stable_sort(keys, k):
    order = np.argsort(keys, axis=1, kind="stable")[:, :k]
    expected = [
        (row, column)
        for row in range(len(keys))
        for column in order[row]
        if keys[row, column] < np.inf
    ]
    assert list(zip(*arrays.find_k_smallest_per_row(keys, k), strict=True)) == expected


def test_select_best_candidate_ranks_none_last_and_prefers_later_on_ties():
    assert (
        metrics.select_best_candidate({"a": 1.0, "b": 1.0, "c": None, "d": 2.0}) == "b"
    )
    assert metrics.select_best_candidate({"a": None, "b": None}) == "b"


@pytest.mark.parametrize("copies", [1, 2, 3, 11])
def test_replicate_emits_each_copy_index_once_per_row(spark, tighten, copies):
    tighten()
    expected = [(row, copy) for row in range(2) for copy in range(copies)]
    assert sorted(replicate(spark.range(2), copies, "copy").collect()) == expected


def test_tiling_spreads_skewed_movies_and_users_across_tasks(spark, tighten):
    tighten(ratings_per_shard=500, panel_movies=250, tile_cells=62_500)
    rows = [(user, movie, 3) for user in range(2, 1002) for movie in (1, user)] + [
        (1, m, 3) for m in range(1, 1001)
    ]
    matrix = RatingMatrix(create_literal_table(spark, rows, RATING_SCHEMA))
    pairs_per_group = Counter()
    for pairing in (
        Tiling.of(matrix).pairings(matrix.ratings, matrix.ratings, ["label"]).collect()
    ):
        pairs_per_group[pairing.group] += len(pairing.target_movie_id) * len(
            pairing.history_movie_id
        )
    assert sum(pairs_per_group.values()) == 1000**2 + 1000 * 2**2
    assert max(pairs_per_group.values()) < 0.1 * sum(pairs_per_group.values())


def test_nested_user_shards_do_not_unpersist_outer_cache(spark):
    matrix = RatingMatrix(
        create_literal_table(spark, [(1, 1, 5), (2, 1, 3)], RATING_SCHEMA)
    )
    with UserShards(matrix) as outer:
        with UserShards(matrix):
            pass
        assert outer._shards.storageLevel.useMemory
    assert not outer._shards.storageLevel.useMemory


def test_votes_round_down_and_use_exclusive_distance_threshold(spark):
    # Movie 3 is at distance 5 from movie 1, and farther from movie 2.
    train = RatingMatrix(
        create_literal_table(spark, [(1, 1, 4), (1, 2, 5), (2, 3, 3)], RATING_SCHEMA)
    )
    targets = create_literal_table(
        spark, [(1, 3, 1), (1, 99, 1), (2, 3, 1), (7, 1, 1)], RATING_SCHEMA
    )
    votes = neighbours.votes(
        MovieSpace.of(train), targets, euclidean_metric(), [5, 6]
    ).collect()
    assert {
        (row.user_id, row.movie_id, row.dist_thr): (
            row.n_voters,
            row.mean,
            row.prediction,
        )
        for row in votes
    } == {
        (1, 3, 5): (0, 4.5, 4),
        (1, 3, 6): (2, 4.5, 4),
        (1, 99, 5): (0, 4.5, 4),
        (1, 99, 6): (0, 4.5, 4),
        (2, 3, 5): (0, None, None),
        (2, 3, 6): (0, None, None),
    }


def test_correlation_is_null_for_zero_variance_movie(spark):
    rows = [(user, 1, 3) for user in (1, 2, 3)] + [(1, 2, 5), (1, 3, 4), (2, 2, 1)]
    matrix = RatingMatrix(create_literal_table(spark, rows, RATING_SCHEMA))
    correlations = {
        row[:2]: row.correlation for row in similarity.correlations(matrix).collect()
    }
    assert correlations == {
        (1, 2): None,
        (1, 3): None,
        (2, 3): pytest.approx(np.corrcoef([5, 1, 0], [4, 0, 0])[0, 1]),
    }
    outcomes = {
        row.outcome: row.n_ratings
        for row in features.count_correlation_outcomes(matrix, 1).collect()
    }
    assert outcomes == {"too_few_movies": 1, "undefined_correlation": 3, "kept": 2}


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_handle_long_chain(spark, tighten, links_per_task):
    tighten(links_per_task=links_per_task)
    chain = np.random.default_rng(0).permutation(np.arange(10, 410)).tolist()
    edges = create_literal_table(
        spark,
        [*zip(chain, chain[1:], strict=False), (1, 2), (2, 1), (3, 3)],
        "a bigint, b bigint",
    )
    nodes = create_literal_table(
        spark, [(node,) for node in (1, 2, 3, 4, *chain)], "id bigint"
    )
    component_sizes = Counter(
        row[1:] for row in find_connected_components(nodes, edges).collect()
    )
    assert component_sizes == {(10, 400): 400, (1, 2): 2, (3, 1): 1, (4, 1): 1}


@pytest.mark.parametrize("tight", [False, True])
def test_best_matches_are_exact_and_break_ties_by_lowest_id(spark, tighten, tight):
    if tight:
        tighten()
    rng = np.random.default_rng(0)
    queries = rng.integers(-2, 3, (200, 3))
    items = rng.integers(-2, 3, (400, 3)) * rng.integers(1, 6, (400, 1))
    scores = (queries @ items.T).astype(float)
    is_excluded = rng.random((200, 400)) < 0.05
    is_excluded[0], is_excluded[1, 3:] = True, True
    factor_dfs = [
        create_literal_table(spark, enumerate(factors.tolist()), FACTOR_SCHEMA)
        for factors in (queries, items)
    ]
    excluded_df = create_literal_table(
        spark, np.argwhere(is_excluded).tolist(), "query_id bigint, item_id bigint"
    )
    actual = (
        matching.best_matches(*factor_dfs, excluded_df, 5)
        .toPandas()
        .sort_values(["query_id", "place"])
    )
    assert_top_n(
        scores,
        is_excluded,
        (actual.query_id.to_numpy(), actual.item_id.to_numpy()),
        actual.score,
        5,
        0,
    )
    top_indices = np.argsort(
        np.where(is_excluded, np.inf, -scores), axis=1, kind="stable"
    )[:, :5]
    assert (
        actual.item_id.tolist()
        == top_indices[~np.take_along_axis(is_excluded, top_indices, axis=1)].tolist()
    )


def test_least_squares_returns_minimum_norm_solution(spark):
    rows = [("train", [x, x, 7.0], 1 + 2 * x) for x in (0.0, 1.0, 2.0, 5.0)]
    examples = create_literal_table(
        spark, rows, "split string, features array<double>, label double"
    )
    moments = regression.compute_moments_by_split(examples)["train"]
    model = moments.fit()
    np.testing.assert_allclose(
        [model.intercept, *model.weights], [1, 1, 1, 0], atol=1e-12
    )
    assert moments.rmse(model) == pytest.approx(0, abs=1e-7)
