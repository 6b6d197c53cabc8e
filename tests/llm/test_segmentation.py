"""Test segmentation sampling against exhaustive enumeration and with exact round trips."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from reelwise.llm import jobs
from reelwise.llm.piece_lattice import Vocabulary
from reelwise.llm.segmentation import SamplingSettings, decode_ids, sample_segmentations
from reelwise.llm.tables import resolve_tokenizer_path
from reelwise.sources.reports import create_literal_table
from tests.llm.corpus import ODD_TEXTS, documents, generate_text, with_clashing_columns
from tests.support import read_parquet

TEXT, ALPHA = "the cat", 0.1


@pytest.fixture(scope="module")
def model() -> str:
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def distribution(model, library) -> dict[tuple[int, ...], float]:
    """Map every segmentation of `TEXT` to its probability."""

    def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
        splits = [
            (library.piece_to_id(text[:end]), text[end:])
            for end in range(1, len(text) + 1)
        ]
        return (
            [
                (i, *suffix_ids)
                for i, suffix in splits
                if i != library.unk_id()
                for suffix_ids in enumerate_segmentations(suffix)
            ]
            if text
            else [()]
        )

    log_probs = Vocabulary.load(model).log_probs
    weights = {
        ids: np.exp(ALPHA * log_probs[list(ids)].sum())
        for ids in enumerate_segmentations(f" {TEXT}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_segmentations_are_distinct_and_round_trip_on_sample_data(
    spark, sample, library
):
    texts = read_parquet(f"{sample}/documents.parquet").set_index("doc_id").text
    rows = jobs.sampled_segmentations(spark, sample).toArrow().to_pylist()
    assert (
        len({(row["doc_id"], *row["ids"]) for row in rows})
        == len(rows)
        > 2.9 * len(texts)
    )
    assert all(
        row["round_trip"] and library.decode(row["ids"]) == texts[row["doc_id"]]
        for row in rows
    )
    assert all(
        -np.inf < row["log_prob"] <= 0 and -np.inf < row["log_inclusion"] <= 0
        for row in rows
    )


def test_returns_each_segmentation_once_when_sample_size_exceeds_population(
    spark, model, distribution
):
    rows = sample_segmentations(
        documents(spark, {1: TEXT}), model, SamplingSettings(samples=1000, alpha=ALPHA)
    ).collect()
    assert len(rows) == len(distribution) and not any(row.log_inclusion for row in rows)
    assert {tuple(row.ids): np.exp(row.log_prob) for row in rows} == pytest.approx(
        distribution
    )


def test_samples_without_replacement_with_unbiased_weights(spark, model, distribution):
    n = 20_000
    docs = documents(spark, dict.fromkeys(range(n), TEXT))
    rows = (
        sample_segmentations(docs, model, SamplingSettings(samples=3, alpha=ALPHA))
        .toArrow()
        .to_pandas()
    )
    first_draw_probs = np.array(list(distribution.values()))
    second_draw_probs = first_draw_probs * (
        np.sum(first_draw_probs / (1 - first_draw_probs))
        - first_draw_probs / (1 - first_draw_probs)
    )
    for sample_index, probs in enumerate([first_draw_probs, second_draw_probs]):
        observed_counts = Counter(map(tuple, rows.ids[rows["sample"] == sample_index]))
        chi_squared = np.sum(
            ([observed_counts[ids] for ids in distribution] - n * probs) ** 2
            / (n * probs)
        )
        assert chi_squared < len(first_draw_probs) + 4 * np.sqrt(
            2 * len(first_draw_probs)
        )
    weights = np.exp(rows.log_prob - rows.log_inclusion)
    mean_length = sum(len(ids) * prob for ids, prob in distribution.items())
    assert (weights * rows.ids.map(len)).sum() / n == pytest.approx(
        mean_length, rel=0.02
    )


def test_edge_case_rows_round_trip_and_sampling_is_seeded_by_doc_id(spark, model):
    texts = [
        *ODD_TEXTS,
        "  two  spaces ",
        "<s></s><0x41>",
        "語𝔘" * 3000,
        " " * 5000,
        generate_text(1, 50_000),
        generate_text(2, 50),
    ]
    records = [*enumerate(texts), (None, "no id"), (13, texts[13]), (99, texts[13])]
    docs = with_clashing_columns(documents(spark, records), "ids", "sample", "seed")
    rows = (
        sample_segmentations(docs, model)
        .withColumn("back", decode_ids(spark, "ids", model))
        .collect()
    )
    assert all(
        row.round_trip and row.back == (dict(records)[row.doc_id] or "") for row in rows
    )
    assert [
        (row.doc_id, row.ids, row.log_prob) for row in rows if row.doc_id in (0, 1)
    ] == [(0, [], 0), (1, [], 0)]

    single_doc_samples = [
        row.ids
        for row in sample_segmentations(
            documents(spark, {13: texts[13]}), model
        ).collect()
    ]
    assert sorted(row[1:3] for row in rows if row.doc_id == 13) == sorted(
        2 * list(enumerate(single_doc_samples))
    )
    assert [row.ids for row in rows if row.doc_id == 99] != single_doc_samples


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, model, library):
    ids = library.encode("Hello,  wörld\n😀")
    ids_df = create_literal_table(
        spark,
        [(ids,), ([1, *ids, None, -1, 10**6, 2],), (None,), ([],), ([258],)],
        "ids array<int>",
    )
    texts = [row[0] for row in ids_df.select(decode_ids(spark, "ids", model)).collect()]
    assert texts == [library.decode(ids), library.decode(ids), None, "", "\ufffd"]


def test_empty_table_and_null_text(spark, model):
    assert not sample_segmentations(documents(spark, {}), model).collect()
    assert sample_segmentations(documents(spark, {1: None}), model).collect() == [
        (1, 0, [], 0, 0, True)
    ]
