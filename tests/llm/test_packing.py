"""Test tokenization against the reference tokenizer, and sequence packing against exhaustive search."""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from itertools import product
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import jobs, packing
from reelwise.llm.tables import resolve_tokenizer_path
from reelwise.llm.tokenization import Encoder, tokenize_into_pieces
from reelwise.sources.reports import create_literal_table
from tests.llm.corpus import ODD_TEXTS, documents, generate_text, with_clashing_columns
from tests.support import read_parquet

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)
FRAGMENTS = [
    *"aJIİΣß1.,!'_ \t\n\x1c\x85  \u0338\u030c\u0307😀<=",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: array(
        "I", tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="module")
def by_word(path) -> Encoder:
    return Encoder(Path(path).read_text(), by_word=True)


def expected_pieces(records, encode, max_length: int) -> Counter:
    encoded_docs = [(i, encode(text) + array("I", [0])) for i, text in records]
    pieces = [
        (i, start, token_ids[start : start + max_length])
        for i, token_ids in encoded_docs
        for start in range(0, len(token_ids), max_length)
    ]
    return Counter(
        (i, start // max_length, start, len(token_ids), token_ids.tobytes())
        for i, start, token_ids in pieces
    )


def assert_gapless(layout: pd.DataFrame, capacity: int) -> None:
    layout = layout.sort_values(["sequence_id", "offset"])
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (
        layout.offset + layout.length == end_offsets
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_by_word_encoding_matches_reference_tokenizer(by_word, encode, texts):
    assert by_word.encode([text.encode() for text in texts]) == [
        encode(text).tobytes() for text in texts
    ]


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="by_word=False"):
        Encoder(
            Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(), by_word=True
        )


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_is_optimal(histogram, capacity):
    subset = packing.solve_subset_sum(
        dict(sorted(histogram.items(), reverse=True)), capacity
    )
    sums = map(
        sum,
        product(
            *[
                range(0, length * count + 1, length)
                for length, count in histogram.items()
            ]
        ),
    )
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_plan_uses_every_piece_once_and_has_bounded_size(histogram, factor):
    histogram, used_counts = {
        length: count * factor for length, count in histogram.items()
    }, Counter()
    plan = list(packing.plan_sequences(histogram, 30))
    for combination, repeats in plan:
        assert sum(combination.elements()) <= 30
        used_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert used_counts == Counter(histogram) and len(plan) <= 4 * len(histogram)


def test_subset_sum_outperforms_greedy_packing():
    assert (
        sum(
            repeats
            for _, repeats in packing.plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)
        )
        == 2
    )


def test_sequence_layout_on_sample_data(spark, sample, encode):
    docs = read_parquet(f"{sample}/documents.parquet")
    layout = jobs.sequence_layout(spark, sample).toPandas()
    expected = expected_pieces(zip(docs.doc_id, docs.text, strict=True), encode, 2048)
    assert {row[:5] for row in layout.itertuples(index=False)} == {
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    }
    assert_gapless(layout, 2048)
    assert (
        len(layout) == len(expected)
        and layout.sequence_id.nunique() <= 1.01 * layout.length.sum() / 2048 + 1
    )


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark, path, encode):
    texts = [*ODD_TEXTS, "a " * 15, "a " * 16, generate_text(1, 5000)]
    records = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, records), "ids", "piece"),
        path,
        16,
        0,
        by_word=True,
    )
    packed_df = packing.pack(
        with_clashing_columns(pieces_df, "rank", "group", "offset"), 16
    ).cache()
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == expected_pieces(records, encode, 16)
    assert_gapless(packed_df.toPandas(), 16)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    packed_df.unpersist()


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = create_literal_table(
        spark, [(i, 0, 3 if i % 3 else 1 + i % 10) for i in range(3000)], PIECE_SCHEMA
    )
    layout, repartitioned_layout = (
        packing.pack(df, 10).toPandas() for df in (pieces_df, pieces_df.repartition(7))
    )
    assert_gapless(layout, 10)
    assert set(layout.itertuples(index=False)) == set(
        repartitioned_layout.itertuples(index=False)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="outside 1 to 10"):
        packing.pack(create_literal_table(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_empty_table(spark):
    assert not packing.pack(jobs.training_pieces(documents(spark, {})), 2048).collect()
