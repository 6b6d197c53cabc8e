"""Test the pivot index against brute-force inner product search."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelwise.llm import jobs, jobs_sql
from reelwise.llm.pivot_search import (
    IndexSettings,
    PivotIndex,
    quantize,
    search_segment,
)
from reelwise.sources.reports import create_literal_table
from tests.llm.corpus import run_sql, with_clashing_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
SMALL_INDEX_SETTINGS = IndexSettings(
    pivots=12,
    pivot_sample=300,
    segment_vectors=100,
    annulus_vectors=16,
    block_queries=20,
)


def make_clustered_vectors(n: int, scale: int = 1) -> list[list[int]]:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 6))
    centroids *= 200 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        (scale * (centroids[np.arange(n) % 12] + 4 * rng.standard_normal((n, 6))))
        .astype(int)
        .tolist()
    )


def brute_force_top_k(vectors: dict, queries: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = [
            (-sum(map(mul, query, vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


def test_search_matches_sql_on_sample_data(spark, sample):
    assert_same_rows(
        jobs.best_matches(spark, sample),
        run_sql(jobs_sql.HIGHEST_INNER_PRODUCTS_SQL, sample),
    )


@pytest.mark.parametrize("scale", [1, 5_000_001], ids=["small", "beyond-doubles"])
def test_search_is_exact_with_ties_duplicates_and_edge_cases(spark, scale):
    valid_vectors = make_clustered_vectors(900, scale)
    valid_vectors = dict(
        enumerate(
            [*valid_vectors, *[valid_vectors[0]] * 400, [0] * 6, [], [1, -2], [3] * 8],
            -50,
        )
    )
    queries = {
        i: vector for i, vector in valid_vectors.items() if i % 13 == 0 or i > 1249
    } | {5000: [9] * 11}
    edge_cases = [
        (None, [1] * 6),
        (2000, None),
        (2001, [1, None]),
        (2002, [2**40]),
        (0, valid_vectors[0]),
        (1, [-(10**9) - 10**8]),
    ]

    def make_vectors_df(vectors: dict):
        return with_clashing_columns(
            create_literal_table(spark, [*vectors.items(), *edge_cases], VECTOR_SCHEMA),
            "pivot",
            "rank",
            "floor",
        )

    matches_df = PivotIndex.build(
        make_vectors_df(valid_vectors), SMALL_INDEX_SETTINGS
    ).search(make_vectors_df(queries | {1: valid_vectors[1]}), 5)
    assert sorted(matches_df.collect()) == brute_force_top_k(
        valid_vectors, queries | {1: valid_vectors[1]}, 5
    )


def test_bounds_prune_most_inner_products_on_clustered_vectors(spark):
    vectors_df = create_literal_table(
        spark, enumerate(make_clustered_vectors(3000)), VECTOR_SCHEMA
    )
    index = PivotIndex.build(vectors_df, IndexSettings(pivots=40))
    queries = (
        index.keyed_queries(vectors_df.where("vec_id % 50 = 1"))
        .withColumn("floor", lit(-(2**62)))
        .toArrow()
    )
    matches, n_products = search_segment(
        queries, index.vectors.toArrow(), index.sphere, 5, 32, skip_self=True
    )
    assert len(matches) == 5 * 60 and n_products < 0.25 * 60 * 3000


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([3e38],),
    ]
    vectors = (
        create_literal_table(spark, rows, "embedding array<float>")
        .select(quantize("embedding", 256))
        .collect()
    )
    assert [row[0] for row in vectors] == [[128, -1], [], *[None] * 5]


@pytest.mark.parametrize("n_vectors", [0, 2])
def test_search_with_fewer_than_k_candidates(spark, n_vectors):
    vectors = dict(enumerate(make_clustered_vectors(n_vectors)))
    queries = {0: [1] * 6}
    index = PivotIndex.build(
        create_literal_table(spark, vectors.items(), VECTOR_SCHEMA)
    )
    matches = index.search(
        create_literal_table(spark, queries.items(), VECTOR_SCHEMA), 5
    ).collect()
    assert matches == brute_force_top_k(vectors, queries, 5)
