"""Archive web pages as WARC records, deduplicating payloads shared by multiple pages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    encode,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    when,
)

from reelwise.llm.warc_source import read_warc, write_warc
from reelwise.operators.partitioning import join_lookup
from reelwise.sources.folders import materialize, release

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _build_record_id(page_id: Column, digest: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a join."""
    md5_hex = md5(concat_ws(":", page_id, digest))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Materialize ``(page_id, digest, original)`` for pages that share a payload with a page of higher id."""
    candidates = materialize(
        pages.where(length("payload") >= min_bytes)
        .select("page_id", "digest")
        .distinct()
    )
    originals = candidates.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    duplicates = join_lookup(candidates, originals.where(col("n") > 1), "digest").where(
        col("page_id") < col("original")
    )
    revisits = materialize(duplicates.select("page_id", "digest", "original"))
    release(candidates)
    return revisits


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id is written
    as a response and the rest as revisits of it. Duplicates are detected from digests alone and joined back to
    the payloads by page id, so a heavily duplicated page causes no data skew. ``date`` defaults to now.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. A page with a null id is
    always a response, and duplicate rows are each written. Other columns are ignored; empty input writes no file.
    """
    payload = encode(coalesce("html", lit("")), "UTF-8")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    revisits = _find_duplicate_payloads(pages, min_revisit_bytes)

    page_id = col("page_id")
    digest = col("digest")
    is_revisit = col("original").isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page_id, digest),
        "WARC-Date": lit(
            (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id(col("original"), digest)),
        PAGE_ID_FIELD: page_id.cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records = pages.join(
        revisits.hint("shuffle_hash"), ["page_id", "digest"], "left"
    ).select(
        map_from_arrays(lit(list(fields)), array(*fields.values())).alias("headers"),
        concat(lit(http_header_prefix), length("payload").cast("string")).alias(
            "http_headers"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)
    release(revisits)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """List the records written by `archive_pages`, recomputing size and SHA-1 from the stored payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A revisit gets
    the size, digest and page id (in ``refers_to``) of its response; all three are null if the response is missing.
    """
    page_id = col("headers")[PAGE_ID_FIELD].cast("bigint").alias("page_id")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        return read_warc(spark, path, ["record_type", "headers", *columns]).where(
            col("record_type") == record_type
        )

    payload_stats = length("payload").cast("bigint").alias("payload_bytes"), sha1(
        "payload"
    ).alias("payload_digest")
    responses = read_records("response", "record_id", "payload")
    responses = materialize(
        responses.select(page_id, *payload_stats, "record_type", "record_id")
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_records("revisit", "refers_to").select(
        page_id, "record_type", col("refers_to").alias("record_id")
    )
    resolved = join_lookup(revisits, originals, "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")
