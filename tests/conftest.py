"""Shared pytest fixtures for the Spark session and the test input folders."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwise.cli import get_all_jobs
from reelwise.limits import SETTING_PREFIX
from reelwise.session import build_session
from tests import made_up

# Limits low enough that the synthetic tables need multiple shards, panels, blocks and merge steps.
TIGHT_LIMITS = {
    "ratings_per_shard": 700,
    "ratings_per_user": 160,
    "panel_movies": 90,
    "tile_cells": 6000,
    "vectors_per_block": 150,
    "broadcast_bytes": 0,
    "links_per_task": 6,
    "fan_in": 2,
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR with the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            # Test queries are short, so it is faster to use only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the folder of sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a folder of small tables that cover edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a folder of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def source(request) -> str:
    """Parametrize a test over the sample and edge-case input folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def job_result(request, spark):
    """Yield a function that returns the result of job ``name`` on the tables of fixture ``folder``.

    Jobs spend most of their time waiting on tables this small, so all jobs needed by the module's
    selected tests are submitted up front and run concurrently.
    """

    def run_job(name: str, source: str):
        return get_all_jobs()[name](spark, source).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params for test in tests if "job_result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    yield lambda name, folder: futures[name, folder].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tighten(configure):
    """Return a function that lowers the limits and disables auto-broadcast joins to force large-input code paths."""

    def apply_limits(**limits: int) -> None:
        configure(
            {
                SETTING_PREFIX + name: value
                for name, value in (TIGHT_LIMITS | limits).items()
            }
        )
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    return apply_limits
