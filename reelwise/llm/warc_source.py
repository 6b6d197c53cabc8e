"""A Spark data source named ``warc`` for WARC files on any file system that pyarrow supports.

The reader packs small files into partitions and optionally splits large ones into byte ranges. Predicates
on header columns are pushed down: a record's header is parsed first, and its content block is read only if the
record matches and a selected column needs it. The writer stages each task's files and commits them once all tasks
have succeeded, so task retries create no duplicates; output from failed attempts stays hidden in ``_staging``.
"""

from __future__ import annotations

import operator
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.llm.warc_format import (
    CORRUPTION_ERRORS,
    CorruptArchiveError,
    Record,
    encode_record,
    gzip_member,
    read_range,
)
from reelwise.sources.folders import qualify_path

# WARC header fields exposed as top-level columns, keyed by column name.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
HEADER_COLUMNS = dict.fromkeys(FIELDS, "string") | {
    "content_length": "bigint",
    "file": "string",
}
BLOCK_COLUMNS = {"http_headers": "string", "payload": "binary"}
COLUMNS = HEADER_COLUMNS | {"headers": "map<string, string>"} | BLOCK_COLUMNS

SUFFIXES = (".warc", ".warc.gz")
_BATCH_BYTES = 1 << 22
_RECORD_BYTES = 1024
_STAGING_DIR = "_staging"

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def _can_evaluate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _can_evaluate(predicate.child)
    supported_types = (
        *_COMPARISONS,
        api.In,
        api.IsNull,
        api.IsNotNull,
        api.EqualNullSafe,
    )
    return (
        isinstance(predicate, supported_types)
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in HEADER_COLUMNS
    )


def _evaluate(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", path) if ":/" in path else os.path.abspath(path)
    )


def _split_block(record: Record) -> dict:
    """Split a content block into HTTP headers and payload. A non-HTTP block is treated entirely as payload."""
    block = record.block()
    if not (record.get("Content-Type") or "").lower().startswith("application/http"):
        return {"http_headers": None, "payload": block}
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


class _FilePartition(NamedTuple):
    path: str
    start: int
    end: int
    file_size: int


class WarcReader(api.DataSourceReader):
    """Options: ``path``, ``partition_bytes``, ``min_partitions``, ``split_files`` and ``report_damage``.

    See `read_warc` for details.
    """

    def __init__(self, options: dict[str, str], schema: StructType):
        self._options = dict(options)
        self._schema = to_arrow_schema(schema)
        self._predicates: list[api.Filter] = []
        self._split_files, self._report_damage = (
            options.get(name, "false").lower() == "true"
            for name in ("split_files", "report_damage")
        )
        if self._split_files and self._report_damage:
            raise ValueError(
                "report_damage would hide a file that split_files entered at a wrong place"
            )

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._predicates = [
            predicate for predicate in filters if _can_evaluate(predicate)
        ]
        return [predicate for predicate in filters if not _can_evaluate(predicate)]

    def _files(self) -> list[fs.FileInfo]:
        file_system, root = _resolve_filesystem(self._options["path"])
        if (root_info := file_system.get_file_info(root)).is_file:
            return [root_info]
        entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
        hidden_markers = ("/_", "/.")
        visible = (
            info
            for info in entries
            if not any(
                marker in info.path[len(root.rstrip("/")) :]
                for marker in hidden_markers
            )
        )
        return sorted(
            (info for info in visible if info.is_file and info.path.endswith(SUFFIXES)),
            key=lambda info: info.path,
        )

    def partitions(self) -> Sequence[api.InputPartition]:
        files = sorted(self._files(), key=lambda info: -info.size)
        target_bytes = sum(info.size for info in files) / int(
            self._options.get("min_partitions", 1)
        )
        max_bytes = int(self._options.get("partition_bytes", 1 << 27))
        groups = [[]]
        group_bytes = 0
        for info in files:
            split_bytes = max_bytes if self._split_files else max(info.size, 1)
            for start in range(0, info.size, split_bytes):
                end = min(start + split_bytes, info.size)
                if groups[-1] and group_bytes + end - start > min(
                    target_bytes, max_bytes
                ):
                    groups.append([])
                    group_bytes = 0
                groups[-1].append(_FilePartition(info.path, start, end, info.size))
                group_bytes += end - start
        return [api.InputPartition(group) for group in groups]

    def _wanted(self, row: dict) -> bool:
        return all(_evaluate(predicate, row) for predicate in self._predicates)

    def _rows(
        self, file_system: fs.FileSystem, split: _FilePartition
    ) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.keys().isdisjoint(self._schema.names)
        path = split.path
        with file_system.open_input_file(path) as file:
            try:
                for record in read_range(file, split.start, split.end, split.file_size):
                    row = {column: record.get(name) for column, name in FIELDS.items()}
                    row |= {
                        "content_length": record.length,
                        "file": path,
                        "headers": record.fields,
                    }
                    if self._wanted(row):
                        yield row | _split_block(record) if needs_block else row
            except CORRUPTION_ERRORS as error:
                if not self._report_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                row = dict.fromkeys(COLUMNS) | {"record_type": "damaged", "file": path}
                if self._wanted(row):
                    yield row

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = _resolve_filesystem(self._options["path"])
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(file_system, split) for split in partition.value
        ):
            rows.append(row)
            buffered_bytes += _RECORD_BYTES + len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Options: ``path``, ``gzip_level`` and ``file_bytes``; see `write_warc`."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._level = int(options.get("gzip_level", 1))
        self._file_bytes = int(options.get("file_bytes", 1 << 27))

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                for row in batch.slice(offset, 256).to_pylist():
                    http_headers = (
                        b""
                        if row["http_headers"] is None
                        else row["http_headers"].encode("latin-1") + b"\r\n\r\n"
                    )
                    record = encode_record(
                        row["headers"] or (), http_headers + (row["payload"] or b"")
                    )
                    yield gzip_member(record, self._level) if self._level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, root = _resolve_filesystem(self._path)
        records, file_names = self._encoded(iterator), []
        for first_record in records:
            file_names.append(f"records-{uuid.uuid4().hex}{SUFFIXES[self._level > 0]}")
            file_system.create_dir(f"{root}/{_STAGING_DIR}")
            with file_system.open_output_stream(
                f"{root}/{_STAGING_DIR}/{file_names[-1]}", None, 1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return _StagedFiles(file_names)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        file_system, root = _resolve_filesystem(self._path)
        file_system.create_dir(root)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.move(f"{root}/{_STAGING_DIR}/{name}", f"{root}/{name}")


class WarcSource(api.DataSource):
    """Data source for ``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")``. Call `register` first."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMNS[name]}" for name in dict.fromkeys(columns))


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves formats through the calling thread's active session, and a new thread has none.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    partition_bytes: int = 1 << 27,
    report_damage: bool = False,
    split_files: bool = False,
) -> DataFrame:
    """Read a WARC file, or all ``.warc`` and ``.warc.gz`` files under a directory, as one row per record.

    Pass only the `COLUMNS` you need, since Spark does not prune columns for Python data sources. Call this
    once for each filter in a query, because scans of the same DataFrame share their pushed-down predicates.

    Missing fields are null. An empty file or directory yields no rows. A corrupt file raises an error, or with
    ``report_damage`` yields its valid records up to the corruption followed by one row of type ``damaged``.

    With ``split_files``, a file larger than ``partition_bytes`` is read by several tasks. WARC has no sync
    markers, so a payload that is itself an archive can be mistaken for a record boundary. The query then fails
    rather than return wrong rows, and that file must be read unsplit. ``split_files`` cannot be combined with
    ``report_damage``.
    """
    register(spark)
    options = {
        "partition_bytes": partition_bytes,
        "min_partitions": spark.sparkContext.defaultParallelism,
    }
    options |= {"report_damage": report_damage, "split_files": split_files}
    reader = (
        spark.read.format("warc").schema(_schema([*columns, "file"])).options(**options)
    )
    # Spark reuses the last pushed-down predicates until new ones are pushed, so add a no-op filter to every query.
    return (
        reader.load(qualify_path(spark, path))
        .where("file IS NOT NULL")
        .select(*columns)
    )


def write_warc(
    records: DataFrame, path: str, gzip_level: int = 1, file_bytes: int = 1 << 27
) -> None:
    """Append records to a directory in files of about ``file_bytes``. ``gzip_level=0`` disables compression.

    ``records`` must have the ``headers``, ``http_headers`` and ``payload`` columns, as returned by `read_warc`.
    """
    register(records.sparkSession)
    writer = (
        records.select("headers", *BLOCK_COLUMNS).write.format("warc").mode("append")
    )
    writer.options(gzip_level=gzip_level, file_bytes=file_bytes).save(
        qualify_path(records.sparkSession, path)
    )
