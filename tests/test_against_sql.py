"""Parity tests for every job that has a reference SQL query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from reelwise.cli import get_all_jobs
from tests.support import assert_same_rows, run_sql

JOBS = get_all_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

# Together, these jobs cover every operator whose plan depends on the size limits.
SIZE_PARTITIONED_JOBS = [
    "bias_baseline",
    "co_rating_refresh",
    "euclid_features",
    "holdout_pearson_features",
    "movie_correlation",
    "movie_pairs_within",
    "nearest_movies",
    "neighbour_recommendations",
    "pearson_knn_predictions",
    "vote_predictions",
]


@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, job_result, name, folder):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(folder))
    assert expected.num_rows or folder == "empty"
    assert_same_rows(job_result(name, folder), expected)


@pytest.mark.parametrize("name", SIZE_PARTITIONED_JOBS)
def test_result_is_independent_of_partitioning(spark, odd, tighten, name):
    tighten()
    assert_same_rows(JOBS[name](spark, odd), run_sql(STATEMENTS[name], odd))
