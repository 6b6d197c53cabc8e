"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelwise import cli
from reelwise.sources.models import AlsStore
from tests.support import read_parquet


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, odd, tmp_path, output):
    result_path = str(tmp_path / "result")
    options = [
        "--input",
        odd,
        "--output",
        output,
        "--result",
        result_path,
        "--rank",
        "3",
        "--num-iterations",
        "1",
    ]
    assert cli.main(["als_factors", *options, "--regularization", "0.25"]) == 0
    assert AlsStore(spark, output).load().settings.regularization == 0.25
    assert set(read_parquet(result_path).factors.map(len)) == {3}


def test_parses_list_options_and_prints_result(odd, capsys):
    assert (
        cli.main(
            [
                "approx_distance_quantiles",
                "--input",
                odd,
                "--quantiles",
                "0.125",
                "0.875",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "0.125" in stdout and "0.875" in stdout
