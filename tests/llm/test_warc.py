"""Tests for the WARC data source, using round trips and synthetic files, some of them deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from reelwise.llm import jobs, jobs_sql
from reelwise.llm.tables import SCHEMAS
from reelwise.llm.warc_format import (
    CORRUPTION_ERRORS,
    CorruptArchiveError,
    encode_record,
    gzip_member,
    read_records,
)
from reelwise.llm.warc_source import WarcReader, read_warc, write_warc
from reelwise.llm.web_archive import read_archive_inventory, archive_pages
from reelwise.sources.reports import create_literal_table
from tests.llm.corpus import generate_text, run_sql, with_clashing_columns
from tests.support import assert_same_rows

HANDWRITTEN_RECORD = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n  line\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def make_record(record_type: str, uri: str | None, payload: bytes) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": uri,
        "Content-Type": "application/http",
    }
    return encode_record(headers.items(), b"HTTP/1.1 200 OK\r\n\r\n" + payload)


RECORDS = [
    HANDWRITTEN_RECORD,
    make_record("response", "http://a.example/1", HANDWRITTEN_RECORD),
    make_record("request", "http://b.example/2", b""),
]


def read_all_rows(reader: WarcReader) -> list[tuple]:
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.fixture
def folder(tmp_path) -> Path:
    """Write the same three records in every supported file format, and to two files the reader must ignore."""
    (tmp_path / "_staging").mkdir()
    for name in ("plain.warc", "_staging/left-over.warc", "notes.txt"):
        (tmp_path / name).write_bytes(b"".join(RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "sized.warc.gz").write_bytes(
        b"".join(gzip_member(record, 6) for record in RECORDS)
    )
    (tmp_path / "empty.warc").touch()
    return tmp_path


def test_archive_report_matches_sql_when_run_from_another_thread(spark, sample):
    with ThreadPoolExecutor(1) as pool:
        report = pool.submit(jobs.archive_report, spark, sample).result()
    assert_same_rows(report, run_sql(jobs_sql.ARCHIVE_RECORDS_SQL, sample))


def test_edge_case_pages_round_trip_and_revisit_records_reference_max_id(spark, output):
    large = "é" * 500
    small = "x" * 999
    long = generate_text(1, 200_000) + HANDWRITTEN_RECORD.decode()
    rows = [
        (1, "u", large),
        (9, None, large),
        (4, "a\r\nWARC-Type: revisit", large),
        (None, "u", large),
    ]
    rows += [
        (9, None, large),
        (5, "u", small),
        (6, "u", small),
        (7, "u", None),
        (8, "u", ""),
        (-2, "ü", long),
    ]
    archive_pages(
        with_clashing_columns(
            create_literal_table(spark, rows, SCHEMAS["pages"]), "payload", "digest"
        ),
        output,
    )

    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    assert Counter(read_archive_inventory(spark, output).collect()) == Counter(
        (
            i,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 9) if i in (1, 4) else ("response", None)),
        )
        for i, payload in payloads
    )
    written = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(output).glob("*.warc.gz")
    )
    assert (
        written.count(b"WARC/1.1\r\n") == len(rows)
        and written.count(large.encode()) == 3
    )


def test_empty_table(spark, output):
    archive_pages(create_literal_table(spark, [], SCHEMAS["pages"]), output)
    assert not read_archive_inventory(spark, output).collect()


def test_all_file_formats_round_trip(spark, folder, tmp_path_factory):
    copy_dir = str(tmp_path_factory.mktemp("copy"))
    columns = ["record_type", "target_uri", "payload"]
    write_warc(read_warc(spark, str(folder)), copy_dir, gzip_level=0, file_bytes=1)
    assert len(list(Path(copy_dir).glob("*.warc"))) == 12
    assert Counter(read_warc(spark, copy_dir, columns).collect()) == {
        ("warcinfo", None, b"hi"): 4,
        ("response", "http://a.example/1", HANDWRITTEN_RECORD): 4,
        ("request", "http://b.example/2", b""): 4,
    }


def test_predicate_pushdown_preserves_sql_semantics(spark, folder):
    records = read_warc(spark, str(folder / "sized.warc.gz"))
    cases = {
        "record_type IN ('response', 'request') AND target_uri LIKE 'http://a%'": [
            "response"
        ],
        "NOT target_uri LIKE '%/1'": ["request"],
        "target_uri IS NULL AND content_length <= 2 AND headers['Note'] = 'folded line'": [
            "warcinfo"
        ],
        "record_type = 'request' OR length(payload) = 2": ["warcinfo", "request"],
        "true": ["warcinfo", "response", "request"],
    }
    for condition, expected in cases.items():
        assert [
            row.record_type for row in records.where(condition).collect()
        ] == expected
    assert (
        "Filter ("
        not in records.where("record_type = 'request'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    member = bytearray(
        gzip_member(make_record("resource", "u", generate_text(1, 100_000).encode()), 6)
    )
    member[-5000:-100] = random.Random(0).randbytes(4900)
    (tmp_path / "a.warc.gz").write_bytes(member + gzip_member(RECORDS[1], 6))
    reader = WarcReader({"path": str(tmp_path)}, StructType.fromDDL("payload binary"))
    with pytest.raises(CorruptArchiveError):
        read_all_rows(reader)
    assert not reader.pushFilters([api.EqualTo(("record_type",), "response")])
    assert read_all_rows(reader) == [(HANDWRITTEN_RECORD,)]


@pytest.mark.parametrize(
    "pack",
    [bytes, gzip.compress, partial(gzip_member, level=6)],
    ids=["plain", "gzip", "sized"],
)
def test_truncated_file_raises_or_is_reported(tmp_path, pack):
    content = pack(RECORDS[0]) + pack(RECORDS[1])[:-30]
    with pytest.raises(CORRUPTION_ERRORS):
        list(read_records(io.BufferedReader(io.BytesIO(content))))
    (tmp_path / "a.warc").write_bytes(content)
    schema = StructType.fromDDL("record_type string, payload binary")
    reader = WarcReader({"path": str(tmp_path), "report_damage": "true"}, schema)
    assert read_all_rows(reader) == [("warcinfo", b"hi"), ("damaged", None)]


def test_small_files_share_a_partition_and_a_large_one_has_its_own(tmp_path):
    for index, size in enumerate([500, 40, 40, 40, 40]):
        (tmp_path / f"{index}.warc").write_bytes(b"\n" * size)
    reader = WarcReader({"path": str(tmp_path), "partition_bytes": "100"}, StructType())
    assert [len(partition.value) for partition in reader.partitions()] == [1, 2, 2]


def make_split_reader(folder: Path, partition_bytes: int) -> WarcReader:
    options = {
        "path": str(folder),
        "partition_bytes": str(partition_bytes),
        "split_files": "true",
    }
    return WarcReader(options, StructType.fromDDL("target_uri string, payload binary"))


@pytest.mark.parametrize(
    "pack",
    [bytes, gzip.compress, partial(gzip_member, level=6)],
    ids=["plain", "gzip", "sized"],
)
@pytest.mark.parametrize("partition_bytes", [7, 333, 5000])
def test_file_splits_yield_each_record_exactly_once(tmp_path, pack, partition_bytes):
    rng = random.Random(0)
    false_boundaries = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b\x08\x00"
    rows = [
        (f"u{i}", rng.randbytes(rng.choice([0, 50, 2000])) + false_boundaries)
        for i in range(30)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(pack(make_record("response", *row)) for row in rows)
    )
    reader = make_split_reader(tmp_path, partition_bytes)
    assert read_all_rows(reader) == rows
    assert (
        sum(bool(list(reader.read(partition))) for partition in reader.partitions())
        >= 4
    )


def test_single_member_gzip_file_is_read_by_first_split(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    assert [
        payload for _, payload in read_all_rows(make_split_reader(tmp_path, 20))
    ] == [b"hi", HANDWRITTEN_RECORD, b""]


def test_split_starting_inside_nested_archive_raises(tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_record("response", "u", HANDWRITTEN_RECORD * 20)
    )
    with pytest.raises(CorruptArchiveError):
        read_all_rows(make_split_reader(tmp_path, 500))
    with pytest.raises(ValueError, match="report_damage"):
        WarcReader({"split_files": "true", "report_damage": "true"}, StructType())


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    rows = [(f"u{i}", generate_text(i, 200).encode()) for i in range(100)]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(make_record("response", *row)) for row in rows)
    )
    records = read_warc(
        spark,
        str(tmp_path),
        ["target_uri", "payload"],
        partition_bytes=10_000,
        split_files=True,
    )
    assert records.rdd.getNumPartitions() > 3 and sorted(records.collect()) == sorted(
        rows
    )
