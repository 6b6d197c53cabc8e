"""Test language identification accuracy on held-out data, and its components with plain NumPy."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reelwise.llm import jobs, language_id
from reelwise.llm.language_id import N_FEATURES, TrainingSettings
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import read_parquet


def make_labelled_documents(spark):
    aa_texts, bb_texts = (
        {i: generate_text(i, 40, lang) for i in ids}
        for lang, ids in (("aa", range(60)), ("bb", range(60, 90)))
    )
    edge_cases = [
        (None, generate_text(0, 40)),
        (1, generate_text(1, 40)),
        (90, None),
        (91, ""),
        (92, "12 34"),
    ]
    unlabelled_df = documents(spark, {93: "xyz"}, lang=None)
    return (
        documents(spark, [*aa_texts.items(), *edge_cases], "aa")
        .union(documents(spark, bb_texts, "bb"))
        .union(unlabelled_df)
    )


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(
        with_clashing_columns(make_labelled_documents(spark), "draw")
    )


def test_held_out_accuracy_on_sample_data(spark, sample):
    rows = (
        jobs.language_report(spark, sample)
        .toPandas()
        .merge(read_parquet(f"{sample}/documents.parquet"))
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.95


def test_predict_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    mostly_bb_text = (
        generate_text(1, 2000, "aa") + " " + generate_text(2, 100_000, "bb")
    )
    texts = [
        generate_text(500, 8, "aa"),
        generate_text(501, 8, "bb").upper(),
        mostly_bb_text,
        None,
        "",
        "12 ?! 😀",
    ]
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", model.predict(spark).alias("guess"))
        .collect()
    )
    predictions = [row.guess for row in sorted(rows)]
    assert [prediction.lang_pred for prediction in predictions] == [
        "aa",
        "bb",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert all(prediction.score > 0.9 for prediction in predictions[:2]) and not any(
        prediction.score for prediction in predictions[3:]
    )


def test_filter_returns_only_identified_rows_unchanged(spark, model):
    records = [
        (1, generate_text(500, 30, "aa")),
        (1, generate_text(500, 30, "aa")),
        (None, generate_text(501, 30, "bb")),
        (3, None),
        (4, "123"),
    ]
    docs = with_clashing_columns(documents(spark, records, lang=None), "lang_pred")
    assert Counter(language_id.filter_by_language(docs, model).collect()) == Counter(
        docs.collect()[:3]
    )
    assert [
        row.doc_id
        for row in language_id.filter_by_language(
            docs, model, languages=["bb"]
        ).collect()
    ] == [None]


def test_model_is_independent_of_partitioning(spark, model):
    np.testing.assert_array_equal(
        language_id.train(make_labelled_documents(spark).repartition(7)).weights,
        model.weights,
    )


def test_idf_uses_all_rows_regardless_of_sample_size(spark, model):
    small_sample_model = language_id.train(
        make_labelled_documents(spark), TrainingSettings(sample_documents=4)
    )
    np.testing.assert_array_equal(small_sample_model.idf, model.idf)
    assert (
        small_sample_model.languages == ("aa", "bb")
        and small_sample_model.temperature == 1
    )


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = language_id.train(documents(spark, {}))
    assert documents(spark, {1: "text"}).select(empty_model.predict(spark)).first()[
        0
    ] == ("und", 0)


def test_ngrams_are_counted_within_each_text():
    texts = ["Abab", "", "é😀é"]
    counts = language_id.count_ngrams(texts, 3)
    for text, text_counts in zip(
        texts, np.split(counts.values, np.cumsum(counts.sizes)[:-1]), strict=True
    ):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(text_counts) == sorted(expected.values())


def test_stronger_l1_penalty_produces_sparser_weights():
    texts = [generate_text(i, 10, ("aa", "bb")[i % 2]) for i in range(100)]
    features = language_id.tf_idf(
        language_id.count_ngrams(texts, 3), np.ones(N_FEATURES, np.float32)
    )
    fitted_weights = [
        language_id.fit_ftrl(
            features, np.arange(100) % 2, 2, replace(TrainingSettings(), l1=l1)
        )
        for l1 in (0, 0.5)
    ]
    assert (
        0
        < np.count_nonzero(fitted_weights[1])
        < np.count_nonzero(fitted_weights[0]) / 2
    )
    assert all(
        (features.times(weights).argmax(axis=1) == np.arange(100) % 2).all()
        for weights in fitted_weights
    )


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = 4 * rng.standard_normal((20_000, 3))
    labels = (logits / 2.5 + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language_id.fit_temperature(logits, labels) == pytest.approx(2.5, rel=0.05)
