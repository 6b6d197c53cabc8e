"""Hadoop file system utilities for job outputs and shared scratch space."""

from __future__ import annotations

import itertools
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_application_scratch: dict[str, str] = {}
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, so other libraries resolve the path to the same location as Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwise-"))
    return sc.getCheckpointDir()


def resolve_resumable_output(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Resolve the output folder for a job that can resume from a previous run's output."""
    folder = (
        output or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    ).rstrip("/")
    log.info("%s writes to %s", job_name, folder)
    return folder


def resolve_new_output(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Resolve the output folder for a non-resumable job. Raises ``FileExistsError`` if it already exists."""
    folder = resolve_resumable_output(spark, output, job_name)
    if exists(spark, folder):
        raise FileExistsError(f"output folder already exists: {folder}")
    return folder


def next_numbered_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the first unused path of the form ``<folder>/<name>_<number>``, counting from 1."""
    existing = set(list_children(spark, folder))
    return next(
        f"{folder}/{name}_{number}"
        for number in itertools.count(1)
        if f"{name}_{number}" not in existing
    )


def _make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty, uniquely named scratch folder under the shared folder."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def _get_scratch_folder(spark: SparkSession) -> str:
    """Return the active `scratch_scope` folder, falling back to an application-scoped one."""
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        _application_scratch[app_id] = _make_scratch_folder(spark)
        fs, hadoop_path = _resolve_hadoop_path(spark, _application_scratch[app_id])
        fs.deleteOnExit(hadoop_path)
    return _application_scratch[app_id]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a dedicated scratch folder and delete it on exit, including any `materialize` output in it."""
    folder = _make_scratch_folder(spark)
    token = _scoped_scratch.set(folder)
    try:
        yield folder
    finally:
        _scoped_scratch.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Never overwrites."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    # Spark places partition columns last on read, so restore the original column order.
    return table.select(*df.columns) if partition_by else table


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder.

    The result has truncated lineage, survives executor loss, and gives the optimizer size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    table = write_table(df, path)
    _scratch_tables[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            fs, hadoop_path = _resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)
