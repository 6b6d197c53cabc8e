"""Test the pipeline end to end on a corpus that exercises every stage. The credential is fake."""

from __future__ import annotations

from array import array

from tokenizers import Tokenizer

import corpus_pipeline
from reelwise.llm import jobs
from reelwise.llm.tables import resolve_tokenizer_path
from reelwise.sources.folders import materialize
from tests.llm.corpus import (
    ODD_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


def test_every_stage_takes_effect_and_clean_documents_pass_unchanged(spark):
    clean_texts = {i: generate_text(i, 100) for i in range(30)} | {
        30: generate_text(30, 40_000)
    }
    body_texts = {i: generate_text(i, 60) for i in range(100, 120)}
    texts = clean_texts | {
        i: f"{text}\nAll rights reserved" for i, text in body_texts.items()
    }
    texts |= dict(enumerate(ODD_TEXTS, 200)) | {300: " ".join(map(str, range(40)))}
    texts |= {
        400: clean_texts[1],
        401: replace_random_words(clean_texts[2], 1, 1),
        500: f"{generate_text(500, 50)} password=not-a-real-one end",
    }
    docs = documents(spark, [*texts.items(), (3, clean_texts[3])]).union(
        documents(spark, {600: generate_text(600, 50)}, None, None)
    )
    docs = with_clashing_columns(docs, "ids", "offset")

    dropped_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        previous_df, docs = docs, materialize(stage(spark, docs, ""))
        dropped_ids[name] = sorted(
            row[0]
            for row in previous_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert list(dropped_ids.values()) == [
        list(range(200, 208)),
        [300],
        [3, 400, 401],
        [],
        [],
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    tokens_by_doc = {}
    for row in docs.orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(array("I", row.ids))
    expected = (
        clean_texts
        | body_texts
        | {
            500: f"{generate_text(500, 50)} password=[REDACTED] end",
            600: generate_text(600, 50),
        }
    )
    assert tokens_by_doc == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for i, text in expected.items()
    }


def test_empty_corpus_returns_no_rows(spark, output):
    documents(spark, {}).write.parquet(f"{output}/documents.parquet")
    assert not corpus_pipeline.run(spark, output).collect()
