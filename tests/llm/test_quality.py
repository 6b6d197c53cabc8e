"""Test quality rules against a pure-Python reference and on hosts with synthetic boilerplate."""

from __future__ import annotations

from collections import Counter

import pytest

from reelwise.llm import jobs, quality
from reelwise.llm.quality import QualityRules
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import read_parquet

RULES = QualityRules(line_documents=3, line_share=0.1)
FOOTER = (
    "Copyright 2001 by the made-up site, all rights reserved in every country there is"
)


def base_statistics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_on_sample_data(spark, sample):
    docs = read_parquet(f"{sample}/documents.parquet")
    rows = jobs.quality_report(spark, sample).collect()
    assert {row.doc_id: row[1:7] for row in rows} == docs.set_index("doc_id").text.map(
        base_statistics
    ).to_dict()
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) >= 0.97 * sum(
        not row.base_failed for row in rows
    )


def test_statistics_on_edge_case_rows(spark):
    repeated_phrase = " ".join(f"r{i}" for i in range(15))
    texts = [
        *ODD_TEXTS,
        "a\na\n\n\na \na\r\n<#>",
        "la " * 9,
        generate_text(1, 150_000),
        f"{repeated_phrase} {generate_text(2, 70)} {repeated_phrase}",
    ]
    records = [
        *enumerate(texts),
        (3, texts[3]),
        (None, generate_text(3, 19)),
        (None, generate_text(3, 20)),
    ]
    records.append((4, f"{repeated_phrase} {generate_text(2, 69)} {repeated_phrase}"))
    rows = quality.assess(
        with_clashing_columns(documents(spark, records, None, None), "n_words", "host")
    ).collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (i, *base_statistics(text)) for i, text in records
    )
    assert all(row.kept != row.base_failed for row in rows)


@pytest.mark.parametrize("host", ["busy", None])
def test_removes_host_boilerplate_and_drops_documents_left_too_short(spark, host):
    variants = [
        FOOTER,
        FOOTER.upper(),
        FOOTER.replace("2001", "1987"),
        f"  {FOOTER.replace(' ', chr(9))}\r",
    ]
    boilerplate_texts = {
        i: f"{generate_text(i, 30)}\n{variants[i]}\n\n{generate_text(-i - 1, 5)}"
        for i in range(4)
    }
    short_texts = {
        4: f"{FOOTER}\n{generate_text(4, 9)}",
        5: "\n".join([*variants[:3], generate_text(5, 12)]).replace(
            "in every", "in\tevery"
        ),
    }
    duplicate_texts = dict.fromkeys(range(10, 20), generate_text(10, 40))
    small_host_texts = {
        20 + i: f"{FOOTER}\n{generate_text(20 + i, 30)}" for i in range(3)
    }
    large_host_texts = {
        100 + i: f"{FOOTER if i < 4 else ''}\n{generate_text(100 + i, 30)}"
        for i in range(40)
    }
    docs = (
        documents(
            spark,
            [
                *(boilerplate_texts | short_texts | duplicate_texts).items(),
                (0, boilerplate_texts[0]),
            ],
            source=host,
        )
        .union(documents(spark, small_host_texts, source="quiet"))
        .union(documents(spark, large_host_texts, source="large"))
    )
    docs = with_clashing_columns(docs, "removed_lines").repartition(3)
    cleaned_df = quality.clean_documents(docs, RULES)
    expected = (
        {i: f"{generate_text(i, 30)}\n\n{generate_text(-i - 1, 5)}" for i in range(4)}
        | duplicate_texts
        | small_host_texts
        | large_host_texts
    )
    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(
        (row.doc_id, row.text, row.n_chars, row.kept) for row in cleaned_df.collect()
    ) == sorted(
        (i, text, len(text), "extra")
        for i, text in [*expected.items(), (0, expected[0])]
    )


def test_removes_frequent_long_line_regardless_of_host_size(spark):
    endings = (
        [f"Yes.\n{FOOTER}"] * 101
        + ["a long line just at the limit"] * 100
        + [""] * 10_000
    )
    docs = documents(
        spark,
        {i: f"{generate_text(i, 24)}\n{ending}" for i, ending in enumerate(endings)},
    )
    rows = quality.assess(docs).where("size(removed_lines) > 0").collect()
    assert {row.doc_id: row.removed_lines for row in rows} == dict.fromkeys(
        range(101), [3]
    )


def test_empty_table(spark):
    assert not quality.assess(documents(spark, {})).collect()
