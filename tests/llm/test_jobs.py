"""Test every job on tables whose non-ID columns are all null, and test the CLI."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwise import cli
from reelwise.llm.__main__ import COMMANDS
from reelwise.llm.tables import SCHEMAS
from reelwise.sources.reports import create_literal_table
from tests.support import read_parquet

JOBS = {job.__name__: job for job in COMMANDS}


@pytest.fixture(scope="module")
def nulls(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in SCHEMAS.items():
        rows = [
            (row_id, *[None] * schema.count(",")) for row_id in (-(2**63), 0, 2**63 - 1)
        ]
        create_literal_table(spark, rows, schema).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


def test_jobs_handle_null_columns_and_extreme_ids(spark, nulls):
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                JOBS,
                pool.map(lambda job: job(spark, nulls).collect(), COMMANDS),
                strict=True,
            )
        )
    assert not results.pop("best_matches")
    for rows in results.values():
        assert sorted(row[0] for row in rows) == [-(2**63), 0, 2**63 - 1]


def test_cli_writes_result(spark, nulls, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    assert (
        cli.main(
            ["language_report", "--input", nulls, "--result", output],
            JOBS,
            "reelwise.llm",
        )
        == 0
    )
    assert read_parquet(output).lang_pred.tolist() == ["und"] * 3
