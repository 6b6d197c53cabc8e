"""Test cross-entropy difference scoring against pure-Python n-gram models."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from reelwise.llm import jobs
from reelwise.llm.cross_entropy import NgramSettings, score_cross_entropy_difference
from reelwise.sources.reports import create_literal_table
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import read_parquet

END, UNKNOWN = " end", " unknown"


def ids(spark, values):
    return create_literal_table(spark, [(value,) for value in values], "doc_id bigint")


def mean_loss(
    tokens: list[str],
    training_docs: list[list[str]],
    scale: float,
    vocab_size: int,
    settings: NgramSettings,
) -> float:
    def extract_ngrams(doc_tokens: list[str]) -> list[tuple]:
        padded = [END] * (settings.order - 1) + doc_tokens
        return [
            tuple(padded[start : start + settings.order])
            for start in range(len(doc_tokens))
        ]

    ngrams = [
        window[start:]
        for doc_tokens in training_docs
        for window in extract_ngrams(doc_tokens)
        for start in range(settings.order)
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter(ngram[:-1] for ngram in ngrams)
    loss = 0
    for window in extract_ngrams(tokens):
        prob = 1 / vocab_size
        for length in range(1, settings.order + 1):
            prior, ngram = vocab_size if length == 1 else settings.prior, window[
                -length:
            ]
            prob = (scale * ngram_counts[ngram] + prior * prob) / (
                scale * context_counts[ngram[:-1]] + prior
            )
        loss -= math.log2(prob)
    return loss / len(tokens)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_reference(spark, order):
    settings = NgramSettings(order=order, prior=3.0, block_tokens=100)
    texts = [
        *ODD_TEXTS,
        *(
            " ".join(word[:2] for word in generate_text(i, 10 + i).split())
            for i in range(25)
        ),
        generate_text(0, 1500),
    ]
    records = [*enumerate(texts), (10, texts[10]), (None, texts[12])]
    target_ids = [0, 10, 10, 11, 12, 20, 999, None]
    docs = with_clashing_columns(documents(spark, records), "tokens", "in_target")
    rows = score_cross_entropy_difference(
        docs, ids(spark, target_ids), settings
    ).collect()

    word_counts = Counter(word for _, text in records for word in words(text))
    tokens = [
        [word if word_counts[word] > 1 else UNKNOWN for word in words(text)] + [END]
        for _, text in records
    ]
    vocab_size = sum(count > 1 for count in word_counts.values()) + 2
    target_indices = [
        index
        for index, (i, _) in enumerate(records)
        if i is not None and i in target_ids
    ]
    scale = sum(len(tokens[index]) for index in target_indices) / sum(map(len, tokens))
    assert Counter(row.doc_id for row in rows) == Counter(i for i, _ in records)
    for row in rows:
        doc_index = [i for i, _ in records].index(row.doc_id)
        target_loss = mean_loss(
            tokens[doc_index],
            [tokens[i] for i in target_indices if i != doc_index],
            1,
            vocab_size,
            settings,
        )
        background_loss = mean_loss(
            tokens[doc_index],
            tokens[:doc_index] + tokens[doc_index + 1 :],
            scale,
            vocab_size,
            settings,
        )
        assert row[1:3] == (doc_index in target_indices, len(tokens[doc_index]))
        assert row[3:] == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss)
        )


def test_word_seen_twice_stays_in_vocabulary_of_large_corpus(spark):
    texts = {1: "typical once", 2: "typical", 3: "other", 4: "other"} | dict.fromkeys(
        range(10, 40), "x " * 70_000
    )
    rows = {
        row.doc_id: row
        for row in score_cross_entropy_difference(
            documents(spark, texts), ids(spark, [1])
        ).collect()
    }
    for i in (2, 3):
        expected = mean_loss(
            [texts[i], END], [["typical", UNKNOWN, END]], 1, 5, NgramSettings()
        )
        assert rows[i].target_loss == pytest.approx(expected)
    assert rows[2].score < rows[3].score


def test_unseen_in_domain_documents_score_lowest(spark):
    docs = documents(
        spark, {i: generate_text(i, 300, ("aa", "bb")[i % 2]) for i in range(80)}
    )
    scores = (
        score_cross_entropy_difference(docs, ids(spark, range(0, 40, 2)))
        .where("NOT in_target")
        .toPandas()
    )
    assert (
        scores.score[scores.doc_id % 2 == 0].max()
        < 0
        < scores.score[scores.doc_id % 2 == 1].min()
    )


def test_high_quality_sample_documents_have_lower_mean_score(spark, sample):
    scores = jobs.target_likeness(spark, sample).toPandas()
    assert len(scores) == len(read_parquet(f"{sample}/documents.parquet"))
    means = (
        scores.merge(read_parquet(f"{sample}/labels.parquet"))
        .groupby("quality")
        .score.mean()
    )
    assert means[1] < means[0]


def test_scores_are_zero_when_target_is_empty(spark):
    rows = score_cross_entropy_difference(
        documents(spark, {1: "a a b", 2: None}), ids(spark, [])
    ).collect()
    assert [row.score for row in rows] == [0, 0]


def test_empty_table(spark):
    assert not score_cross_entropy_difference(
        documents(spark, {}), ids(spark, [1, 2])
    ).collect()
