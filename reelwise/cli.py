"""Command-line interface: ``python -m reelwise <job> --input FOLDER [--output FOLDER] [parameters]``.

Every job in `reelwise.plans` and `reelwise.streaming` is exposed as a subcommand, with an option for each
of its keyword parameters.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from reelwise.operators.cleaning import CorruptRatingsError
from reelwise.plans import (
    als_models,
    approximate,
    comparison,
    feature_sets,
    file_jobs,
    ingestion,
    movie_pairs,
    profiling,
    splitting,
    svd_models,
    voting,
)
from reelwise.session import build_session
from reelwise.sources import folders
from reelwise.streaming import loading, monitoring, refresh, serving

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    file_jobs,
    ingestion,
    profiling,
    splitting,
    movie_pairs,
    approximate,
    voting,
    feature_sets,
    svd_models,
    als_models,
    comparison,
    loading,
    monitoring,
    serving,
    refresh,
)

OPTION_HELP = {
    "block_size": "users in one block of a movie's vector",
    "bucket_length": "width of a hash bucket along its direction",
    "bucket_lengths": "bucket widths to compare",
    "cells_per_vector": "cells that each vector joins",
    "confidence": "share of resamples that the interval covers",
    "cutoff": "UTC time before which feed events are trained on; later ones decide",
    "damping": "added to the number of ratings, to shrink offsets with little support",
    "dimension": "values in a usable embedding",
    "every": 'keep running and look for new files at this interval, such as "1 minute"',
    "files_per_batch": "most input files in one micro-batch",
    "index": "folder of a stored hash index to search instead of building one",
    "iterations": "numbers of iterations to try",
    "late_after_seconds": "delay beyond which an event counts as late",
    "leaf_size": "users who are compared with each other exactly",
    "liked_from": "lowest label that counts as liking a movie",
    "max_delay": 'how late a row can be delivered, such as "3 days"; bounds the state, and later rows are dropped',
    "ml_vectors": "write features as MLlib vectors instead of arrays",
    "model": "folder of a stored model to use instead of fitting one",
    "n": "length of each list",
    "n_cells": "number of cells that vectors are dealt into",
    "n_folds": "number of folds",
    "n_neighbours": "neighbouring movies to use",
    "n_reasons": "ratings named for each recommendation",
    "n_resamples": "number of bootstrap resamples",
    "n_tables": "number of hash tables",
    "num_iterations": "iterations of the fit",
    "output": "folder to write to; without it, a new one under spark.checkpoint.dir",
    "pause_after": "ranks after which the first attempt ends; 0 for no pause",
    "per_movie": "fewest ratings that a movie must keep",
    "per_user": "fewest ratings that a user must keep",
    "period_days": "length of a period",
    "quantiles": "quantiles to estimate",
    "rank": "number of latent factors",
    "ranks": "numbers of latent factors to try",
    "regularization": "penalty on factor lengths, per rating",
    "regularizations": "penalties to try",
    "seed": "seed of the job's random choices",
    "split_seed": "split at random with this seed instead of by the fixed formula",
    "state_partitions": "partitions of the state, fixed at the first start",
    "strict": "stop before any output if a file fails the integrity check",
    "svd_ranks": "numbers of singular factors to try",
    "sweeps": "times that movie and user offsets are renewed",
    "table_counts": "numbers of hash tables to compare",
    "threshold": "distance below which two vectors are neighbours",
    "thresholds": "neighbour distances to compare",
    "tuned": "folder with the outputs of the three tuning jobs, to use instead of tuning again",
    "warm_iterations": "iterations that continue the stored model",
    "widest_angle": "degrees between two vectors up to which the cells are relied on",
    "within_hours": "how long after a request a rating still answers it",
}


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_defaults(job: Job) -> dict[str, object]:
    """Return the default values of a job's optional parameters, keyed by name."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_options(
    parser: argparse.ArgumentParser, target: object, defaults: dict[str, object]
) -> None:
    """Add one option per parameter of ``target``, expanding dataclass parameters into one option per field."""
    hints = typing.get_type_hints(target)
    for name, default in defaults.items():
        flag = "--" + name.replace("_", "-")
        hint = hints[name]
        help_text = OPTION_HELP.get(name, "")
        if dataclasses.is_dataclass(default):
            _add_options(parser, hint, dataclasses.asdict(default))
        elif hint is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            value_type = next(iter(typing.get_args(hint)), hint)
            nargs = "+" if typing.get_origin(hint) is tuple else None
            help_text += "" if default is None else " (default: %(default)s)"
            parser.add_argument(
                flag, type=value_type, nargs=nargs, default=default, help=help_text
            )


def _build_job_kwargs(job: Job, options: dict[str, object]) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed options."""

    def resolve_value(name: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            return type(default)(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(default)
                }
            )
        return (
            tuple(options[name]) if isinstance(options[name], list) else options[name]
        )

    return {
        name: resolve_value(name, default)
        for name, default in _get_defaults(job).items()
    }


def build_parser(
    jobs: dict[str, Job] | None = None, program: str = "reelwise"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to the result of `get_all_jobs`."""
    parser = argparse.ArgumentParser(
        prog=program, description=import_module(program).__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables, or rating files"
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the returned rows; without it the first are shown",
        )
        _add_options(subparser, job, _get_defaults(job))
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] | None = None,
    program: str = "reelwise",
) -> int:
    """Run one job. Return 1 if the input is corrupt or the output already exists, otherwise 0."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    job = (jobs or get_all_jobs())[options["job"]]
    spark = build_session(options["job"])
    try:
        result_path = options["result"] and folders.resolve_new_output(
            spark, options["result"], options["job"]
        )
        result_df = job(spark, options["input"], **_build_job_kwargs(job, options))
    except (CorruptRatingsError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    if result_path:
        folders.write_table(result_df, result_path)
    else:
        result_df.show(30, truncate=60)
    return 0
