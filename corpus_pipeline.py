"""Five-stage pipeline that turns raw documents into packed training tokens.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, including extra columns, and update ``n_chars`` when the text changes.
Empty input produces empty output. Each stage is materialized in the shared checkpoint directory before the
next one starts, so losing an executor only reruns that executor's tasks.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import (
    jobs,
    language_id,
    near_duplicates,
    packing,
    quality,
    secret_scan,
)
from reelwise.llm.tables import read_table
from reelwise.session import build_session
from reelwise.sources.folders import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines. Drop texts that are null, short, repetitive or mostly boilerplate."""
    return quality.clean_documents(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop texts that clearly match no known language.

    Documents with a null ``lang`` are classified by text like any other. If none is labeled, all are dropped.
    """
    return language_id.filter_by_language(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No document is dropped, and null text stays null."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    Null text is treated as empty. `reelwise.llm.packing.assemble_sequences` combines the chunks into one row
    per sequence.
    """
    return packing.pack(jobs.training_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the sequences, one Parquet row each"
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), args.source)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
