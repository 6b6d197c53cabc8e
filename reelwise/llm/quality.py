"""Quality filtering: remove per-host boilerplate lines and reject short or repetitive documents.

Menus, footers and notices repeat across many pages of a site. Texts are scanned once to compute document
statistics and line hashes; the rest of the analysis uses the hashes. Counts are partially aggregated before
the shuffle, and adaptive query execution can split skewed partitions in the only line-level join, so a
single host or line may account for any fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from reelwise.functions.arrays import to_list_array, to_record_batch, sum_runs
from reelwise.llm.rows import pack_rows, build_row_key, unpack_rows
from reelwise.llm.text import (
    GOLDEN_GAMMA,
    encode_utf8,
    iter_chunks,
    hash_word_windows,
    hash_words,
)
from reelwise.operators.partitioning import join_lookup
from reelwise.sources.folders import materialize

SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"0" * 9)

_PROFILE_SCHEMA = """
    key struct<id: bigint, content: bigint>, host bigint,
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    lines array<struct<number: int, line: bigint, words: int>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    Attributes:
        line_documents: A boilerplate line must appear in more than this many distinct documents of its host.
        line_share: It must also appear in more than this fraction of the host's distinct documents.
        min_words: Minimum word count before boilerplate removal.
        min_words_left: Minimum word count after boilerplate removal.
        min_percent_left: Minimum percentage of words remaining after boilerplate removal.
        repeat_window: Size of the word n-grams used to detect repetition within a document.
        max_repeat_percent: Maximum percentage of words covered by repeated n-grams.
        long_line_words: Minimum word count of a long line. Unlike short lines, long lines rarely repeat by
            chance, even on a large host.
        long_line_documents: Long lines found in more than this many documents skip the ``line_share`` check.
    """

    line_documents: int = 10
    line_share: float = 0.01
    min_words: int = 20
    min_words_left: int = 10
    min_percent_left: int = 30
    repeat_window: int = 8
    max_repeat_percent: int = 30
    long_line_words: int = 5
    long_line_documents: int = 100


def _count_repeated_words(
    word_hashes: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_hashes, starts, n_ngrams = hash_word_windows(word_hashes, n_words, ngram_size)
    ngram_hashes += np.repeat(
        np.arange(len(n_words), dtype=np.uint64) * GOLDEN_GAMMA, n_ngrams
    )
    repeated_starts = starts[pd.Series(ngram_hashes).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(ngram_size):
        is_repeated[repeated_starts + offset] = True
    return sum_runs(is_repeated, n_words)


def _count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return the line number, hash and word count of each non-blank line.

    Case, whitespace and digits are normalized before hashing.
    """
    line_numbers = []
    hashes = []
    word_counts = []
    n_lines = []
    for text in encode_utf8(pc.utf8_lower(texts)):
        offset = len(line_numbers)
        for line_number, line in enumerate(
            text.translate(_DIGITS_AS_ZERO).split(b"\n")
        ):
            if words := line.split():
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                word_counts.append(len(words))
        n_lines.append(len(line_numbers) - offset)
    fields = (
        np.array(line_numbers, np.int32),
        np.array(hashes, np.uint64).view(np.int64),
        np.array(word_counts, np.int32),
    )
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["number", "line", "words"]), n_lines
    )


def _profile_texts(
    batches: Iterator[pa.RecordBatch], repeat_window: int
) -> Iterator[pa.RecordBatch]:
    """Compute the per-document statistics and line hashes used by the quality rules."""
    for chunk in iter_chunks(batches):
        texts = encode_utf8(chunk["text"])
        word_hashes, n_words = hash_words(texts)
        n_whitespace = np.array(
            [len(text) - len(text.translate(None, _WHITESPACE)) for text in texts]
        )
        yield to_record_batch(
            key=chunk["key"],
            host=chunk["host"],
            n_words=n_words,
            word_chars=pc.utf8_length(chunk["text"]).fill_null(0).to_numpy()
            - n_whitespace,
            n_symbols=[
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            n_dup_lines=[_count_duplicate_lines(text) for text in texts],
            n_repeat_words=_count_repeated_words(word_hashes, n_words, repeat_window),
            lines=_hash_lines(chunk["text"]),
        )


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(host, line)`` pairs above the boilerplate thresholds. Exact duplicate documents count once."""
    docs = profiles.select("host", "key.content", "lines")
    host_counts = docs.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    lines = docs.select("host", "content", inline("lines"))
    line_counts = lines.groupBy("host", "line", "words").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = join_lookup(
        line_counts.where(col("documents") > rules.line_documents), host_counts, "host"
    )
    exceeds_share = col("documents") > rules.line_share * col("host_documents")
    is_frequent_long_line = (col("words") >= rules.long_line_words) & (
        col("documents") > rules.long_line_documents
    )
    return frequent_lines.where(exceeds_share | is_frequent_long_line).select(
        "host", "line"
    )


def _build_document_key(host_column: str) -> Column:
    return build_row_key("doc_id", host_column, "text").cast(
        "struct<id: bigint, content: bigint>"
    )


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, host_column: str
) -> DataFrame:
    """Return the same result as `assess`, with the row ``key`` instead of ``doc_id``."""
    keyed = docs.select(
        _build_document_key(host_column).alias("key"),
        xxhash64(host_column, col(host_column).isNull()).alias("host"),
        "text",
    )
    profiles = materialize(
        keyed.mapInArrow(
            partial(_profile_texts, repeat_window=rules.repeat_window), _PROFILE_SCHEMA
        )
    )
    boilerplate_lines = join_lookup(
        profiles.select("key", "host", inline("lines")),
        _find_boilerplate_lines(profiles, rules),
        ["host", "line"],
    )
    removals = (
        boilerplate_lines.select("key", "number", "words")
        .distinct()
        .groupBy("key")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )

    n_words = col("n_words")
    n_words_left = n_words - coalesce("removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < rules.min_words_left) | (
        100 * n_words_left < rules.min_percent_left * n_words
    )
    return profiles.join(removals, "key", "left").select(
        "key",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        n_words_left.alias("n_words_left"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def assess(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Evaluate the quality rules on ``docs``, which needs ``doc_id``, ``text`` and the given ``host_column``.

    Returns one row per input row, including duplicate rows and null ids:

    - ``doc_id``: the document id.
    - ``n_words``, ``word_chars``: number of words, and number of code points in those words.
    - ``n_symbols``: number of characters that are in `SYMBOLS`.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line in the text.
    - ``n_repeat_words``: number of words in repeated n-grams, including the first occurrence.
    - ``base_failed``: whether the original text is too short or too repetitive.
    - ``removed_lines``: 0-based line numbers of the boilerplate lines.
    - ``n_words_left``: word count after boilerplate removal.
    - ``kept``: whether the document passes the base checks and has enough words left.

    Null text has no words and fails. Documents with a null host are grouped as a single host. Other columns
    are ignored, and empty input returns an empty result.
    """
    results = _evaluate_rules(docs, rules, host_column)
    return results.select(col("key.id").alias("doc_id"), *results.columns[1:])


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return the rows that pass `assess`, with boilerplate removed from ``text`` and all columns preserved."""
    affected_docs = _evaluate_rules(docs, rules, host_column).where(
        ~col("kept") | (size("removed_lines") > 0)
    )
    changes = affected_docs.select("key", "kept", "removed_lines").distinct()
    rows = join_lookup(
        pack_rows(docs, _build_document_key(host_column).alias("key")),
        changes,
        "key",
        "left",
    ).where(coalesce("kept", lit(True)))
    rows = rows.withColumn("lines", when(col("kept"), split("row.text", "\n")))
    lines = col("lines")
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), "removed_lines"),
        lambda i: lines[i],
    )
    return unpack_rows(
        rows,
        when(col("kept"), array_join(retained_lines, "\n")).otherwise(col("row.text")),
    )
