"""Tests comparing approximate searches with brute-force results."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reelwise.operators import dense_search
from reelwise.operators.dense_search import DEFAULT_CELL_PLAN, CellPlan
from reelwise.operators.hashing import MovieHasher
from reelwise.plans import approximate, inputs, profiling
from reelwise.plans.profiling_sql import EXACT_GENRE_AUDIENCE
from tests import made_up
from tests.brute_force import Dense, current
from tests.support import assert_ranked, assert_same_rows, read_parquet, run_sql


def pivot_by_hash_table(buckets: pd.DataFrame, column: str) -> np.ndarray:
    return buckets.pivot(
        index="movie_id", columns="hash_table", values=column
    ).to_numpy()


def share_bucket(buckets: np.ndarray) -> np.ndarray:
    return (buckets[:, None] == buckets).any(axis=2)


def test_lsh_buckets_are_quantized_projections_onto_unit_vectors(spark, source, output):
    matrix = Dense(current(source))
    result = approximate.lsh_buckets(spark, source, output)
    buckets = result.toPandas()
    projections = pivot_by_hash_table(buckets, "projection")
    sq_distances = matrix.squared_distances()
    assert projections.shape == (len(matrix.movies), 5)
    np.testing.assert_allclose(
        pivot_by_hash_table(buckets, "norm")[:, 0],
        np.linalg.norm(matrix.labels, axis=0),
    )
    assert (buckets.bucket == np.floor(buckets.projection / 4)).all()
    assert (
        np.abs(projections[:, None] - projections).max(axis=2)
        <= np.sqrt(sq_distances) + 1e-9
    ).all()
    assert (
        1 / 3
        < (buckets.projection**2).sum() / ((buckets.norm**2).sum() / len(matrix.users))
        < 3
    )
    assert (
        share_bucket(pivot_by_hash_table(buckets, "bucket"))[
            np.triu(sq_distances < 70**2, 1)
        ].mean()
        >= 0.85
    )

    stored_hasher = MovieHasher.from_table(spark.read.parquet(f"{output}/hasher"))
    assert_same_rows(
        stored_hasher.buckets(inputs.read_current(spark, source).repartition(7)), result
    )


def test_projection_vectors_have_unit_length(spark, tmp_path):
    source = made_up.write_tables(
        tmp_path, ratings=[(n, n, 1, 0) for n in range(1, 201)]
    )
    directions = pivot_by_hash_table(
        approximate.lsh_buckets(spark, source).toPandas(), "projection"
    )
    np.testing.assert_allclose(np.linalg.norm(directions, axis=0), 1)
    np.testing.assert_allclose(directions.T @ directions, np.eye(5), atol=0.3)


@pytest.mark.parametrize("folder, tight", [("sample", False), ("odd", True)])
def test_lsh_neighbours_are_movies_within_threshold_that_share_a_bucket(
    spark, request, tighten, folder, tight
):
    source = request.getfixturevalue(folder)
    if tight:
        tighten()
    matrix = Dense(current(source))
    projections = pivot_by_hash_table(
        approximate.lsh_buckets(spark, source).toPandas(), "projection"
    )
    within_threshold = matrix.squared_distances() < 70**2
    expected = within_threshold & share_bucket(np.floor(projections / 4))
    actual = (
        approximate.lsh_neighbour_lists(spark, source)
        .toPandas()
        .sort_values("movie_id")
    )
    assert [list(neighbours) for neighbours in actual.neighbours] == [
        list(matrix.movies[row]) for row in expected
    ]
    assert actual.n_neighbours.tolist() == expected.sum(axis=1).tolist()

    sweep = approximate.lsh_recall_sweep(spark, source).collect()
    assert sorted(row[:2] for row in sweep) == [(2.0, 3), (2.0, 5), (4.0, 3), (4.0, 5)]
    for row in sweep:
        candidates = np.triu(
            share_bucket(
                np.floor(projections[:, : row.n_hash_tables] / row.bucket_len)
            ),
            1,
        )
        assert row[2:5] == (
            np.triu(within_threshold, 1).sum(),
            candidates.sum(),
            (candidates & within_threshold).sum(),
        )
        assert (
            row.recall
            == row.n_found / row.n_true
            >= {3: 0.7, 5: 0.85}[row.n_hash_tables]
        )


def assert_exact_quantiles(spark, source: str) -> None:
    matrix = Dense(current(source))
    levels = (0.0, 0.01, 0.25, 0.5, 0.95, 1.0)
    distances = np.sqrt(
        matrix.squared_distances()[np.triu_indices(len(matrix.movies), 1)]
    )
    expected = [
        (level, len(distances), np.quantile(distances, level, method="inverted_cdf"))
        for level in levels
    ]
    assert (
        sorted(
            approximate.approx_distance_quantiles(
                spark, source, quantiles=levels
            ).collect()
        )
        == expected
    )


def test_distance_quantiles_are_exact(spark, source):
    assert_exact_quantiles(spark, source)


def test_distance_quantiles_are_exact_when_two_passes_are_needed(spark, tmp_path):
    rows = [
        (user, movie, 5, 0)
        for movie in range(1, 12)
        for user in range(1, 12_000, movie)
    ]
    assert_exact_quantiles(spark, made_up.write_tables(tmp_path, ratings=rows))


@pytest.mark.parametrize("folder, tight", [("sample", False), ("odd", True)])
def test_search_finds_neighbours_of_new_vectors_without_modifying_index(
    spark, request, tighten, output, folder, tight
):
    source = request.getfixturevalue(folder)
    if tight:
        tighten()
    indexed = Dense(current(source))
    merged = current(source, "merged")
    buckets = pivot_by_hash_table(
        approximate.lsh_buckets(spark, source, output).toPandas(), "bucket"
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(output).rglob("*")}
    rows = sorted(approximate.lsh_index_search(spark, source, index=output).collect())
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in Path(output).rglob("*")
    }

    feed = read_parquet(f"{source}/rating_feed.parquet").dropna()
    feed = feed[
        (feed.user_id >= 1)
        & (feed.movie_id >= 1)
        & feed.label.between(0, 5)
        & (feed.rated_at >= 0)
    ]
    assert [row.movie_id for row in rows] == sorted(set(feed.movie_id))
    merged = merged.assign(label=merged.label * merged.user_id.isin(indexed.users))
    hasher = MovieHasher.from_table(spark.read.parquet(f"{output}/hasher"))
    queries = Dense(merged)
    query_buckets = pivot_by_hash_table(
        hasher.buckets(spark.createDataFrame(merged)).toPandas(), "bucket"
    )
    vectors = queries.labels[queries.users.isin(indexed.users)]
    all_sq_distances = (
        (vectors**2).sum(axis=0)[:, None]
        + (indexed.labels**2).sum(axis=0)
        - 2 * vectors.T @ indexed.labels
    )
    for row in rows:
        sq_distances = all_sq_distances[
            query_idx := queries.movies.get_loc(row.movie_id)
        ]
        candidates = np.flatnonzero(
            (buckets == query_buckets[query_idx]).any(axis=1)
            & (indexed.movies != row.movie_id)
        )
        nearest = candidates[np.argsort(sq_distances[candidates], kind="stable")[:2]]
        expected = (
            list(indexed.movies[nearest]),
            list(sq_distances[nearest]),
            (sq_distances[candidates] < 70**2).sum(),
        )
        assert row[1:] == (row.movie_id in indexed.movies, *expected)


def test_genre_audience_is_close_to_the_exact_counts(spark, source):
    exact = (
        run_sql(EXACT_GENRE_AUDIENCE, source)
        .to_pandas()
        .set_index("genre")
        .sort_index()
    )
    estimate = (
        profiling.approx_genre_audience(spark, source)
        .toPandas()
        .set_index("genre")
        .sort_index()
    )
    assert estimate.n_rows.to_dict() == exact.n_rows.to_dict()
    np.testing.assert_allclose(estimate, exact, rtol=0.05)


def test_duplicate_rows_do_not_change_distinct_count_estimates(spark, tmp_path):
    rows = [(user, 1 + user % 3, 4, 0) for user in range(1, 90_001)]
    estimates = [
        profiling.approx_genre_audience(
            spark, made_up.write_tables(tmp_path / name, ratings=ratings)
        ).first()[2:]
        for name, ratings in (("once", rows), ("repeated", rows[::-3] + rows[::-1]))
    ]
    assert estimates[0] == estimates[1] == pytest.approx((90_000, 3, 90_000), rel=0.05)


@pytest.mark.parametrize("folder, leaf_size", [("sample", 256), ("odd", 64)])
def test_similar_users_approximate_exact_top_k(spark, request, folder, leaf_size):
    source = request.getfixturevalue(folder)
    matrix = Dense(current(source).query("label > 0"))
    unit_vectors = matrix.labels / np.linalg.norm(matrix.labels, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    neighbours = approximate.approx_similar_users(
        spark, source, leaf_size=leaf_size
    ).toPandas()
    assert_ranked(neighbours, "user_id", "neighbour_id", "cosine")
    assert neighbours.place.max() == 10 and neighbours.cosine.min() > 0
    pair_indices = matrix.users.get_indexer(
        neighbours.user_id
    ), matrix.users.get_indexer(neighbours.neighbour_id)
    np.testing.assert_allclose(neighbours.cosine, cosines[pair_indices], atol=1e-12)
    assert neighbours.cosine.sum() >= 0.8 * np.sort(cosines, axis=1)[:, -10:].sum()


def embedding_distances(source: str) -> tuple[pd.Index, np.ndarray]:
    table = read_parquet(f"{source}/embeddings.parquet").sort_values("vec_id")
    table = table[
        [
            v is not None and len(v) == 64 and np.isfinite(v).all()
            for v in table.embedding
        ]
    ]
    points = np.stack(table.embedding).astype(float)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return pd.Index(table.vec_id), distances


@pytest.mark.parametrize("tight", [False, True])
class TestDenseVectors:
    @pytest.fixture(autouse=True)
    def limits(self, tighten, tight):
        if tight:
            tighten(tile_cells=2500, vectors_per_block=2000)

    def test_similarity_join_finds_most_close_pairs_and_all_exact_duplicates(
        self, spark, source
    ):
        ids, distances = embedding_distances(source)
        pairs = approximate.dense_similarity_join(spark, source).toPandas()
        exact_distances = distances[
            ids.get_indexer(pairs.id_a), ids.get_indexer(pairs.id_b)
        ]
        assert (pairs.id_a < pairs.id_b).all() and not pairs.duplicated(
            ["id_a", "id_b"]
        ).any()
        np.testing.assert_allclose(pairs.distance, exact_distances, atol=1e-9)
        assert exact_distances.max() < 1.1
        assert len(pairs) >= 0.85 * np.triu(distances < 1.1).sum()
        assert (exact_distances == 0).sum() == np.triu(distances == 0).sum()

    def test_nearest_neighbours_meet_recall_target(self, spark, source):
        ids, distances = embedding_distances(source)
        neighbours = approximate.dense_nearest_neighbours(spark, source).toPandas()
        row_indices = ids.get_indexer(neighbours.vec_id)
        exact_distances = distances[
            row_indices, ids.get_indexer(neighbours.neighbour_id)
        ]
        assert_ranked(
            neighbours, "vec_id", "neighbour_id", "distance", descending=False
        )
        assert neighbours.place.max() == 2
        np.testing.assert_allclose(neighbours.distance, exact_distances, atol=1e-9)
        assert (
            exact_distances <= np.sort(distances, axis=1)[row_indices, 1]
        ).sum() >= 0.7 * 2 * len(ids)


def test_cell_collision_rate_at_max_angle_meets_recall_target(spark):
    axes = np.linalg.qr(np.random.default_rng(0).standard_normal((2000, 64, 2)))[0]
    angle = np.radians(DEFAULT_CELL_PLAN.widest_angle)
    points = np.vstack([axes[..., 0], axes @ [np.cos(angle), np.sin(angle)]])
    vectors = spark.createDataFrame(
        list(enumerate(points.tolist())), "id bigint, vector array<float>"
    )
    cells = [
        set(row.cells)
        for row in sorted(
            dense_search.assign_cells(vectors, DEFAULT_CELL_PLAN).collect()
        )
    ]
    assert {len(vector_cells) for vector_cells in cells} == {
        DEFAULT_CELL_PLAN.cells_per_vector
    }
    assert (
        np.mean([bool(a & b) for a, b in zip(cells[:2000], cells[2000:], strict=True)])
        >= 0.88
    )


def test_falls_back_to_exact_search_for_vectors_near_centre_or_without_candidates(
    spark, tmp_path
):
    points = np.random.default_rng(0).standard_normal((80, 64)) * 0.09
    source = made_up.write_tables(tmp_path, embeddings=list(enumerate(points.tolist())))
    _, distances = embedding_distances(source)
    single_cell_plan = CellPlan(cells_per_vector=1)
    assert (
        approximate.dense_similarity_join(spark, source, cells=single_cell_plan).count()
        == np.triu(distances < 1.1).sum()
    )
    neighbours = sorted(
        approximate.dense_nearest_neighbours(
            spark, source, cells=single_cell_plan
        ).collect()
    )
    assert [row.neighbour_id for row in neighbours] == np.argsort(distances, axis=1)[
        :, :2
    ].ravel().tolist()
