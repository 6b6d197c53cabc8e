"""Jobs that run each corpus operator with production settings on its full input table in a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reelwise.llm import chat, language_id, packing, quality, secret_scan, web_archive
from reelwise.llm.cross_entropy import score_cross_entropy_difference
from reelwise.llm.near_duplicates import (
    ChosenPathSettings,
    find_near_duplicate_components,
)
from reelwise.llm.pivot_search import PivotIndex, quantize
from reelwise.llm.segmentation import sample_segmentations
from reelwise.llm.tables import read_table, resolve_tokenizer_path
from reelwise.llm.tokenization import tokenize_into_pieces
from reelwise.sources.folders import resolve_new_output, new_scratch_path

SEQUENCE_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
PIECE_MODEL = "piece_bpe_32k.model"


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the secrets detected in each document.

    ``spans`` lists every match as ``kind:start:end``. Each span covers the full match, so an assignment starts at
    its keyword. Spans of the three pattern-based kinds are also counted and hashed, so that two runs can be
    compared without exposing secret locations.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.scan_secrets(
        read_table(spark, source, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(serialize_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents into pieces no longer than one sequence, each with its token ``ids`` and their checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def sequence_layout(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = training_pieces(read_table(spark, source, "documents"), tokenizers)
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's text statistics, boilerplate lines to remove, and whether it passes the filter."""
    assessments = quality.assess(read_table(spark, source, "documents"))
    return assessments.withColumn(
        "removed_lines", array_join(col("removed_lines").cast("array<string>"), ",")
    )


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, source, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.train(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict(spark).alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate component, at 85% Jaccard similarity of three-word shingles."""
    return find_near_duplicate_components(
        read_table(spark, source, "documents"),
        ChosenPathSettings(shingle_words=3, percent=85),
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as training examples using the standard chat template, with the span of each turn."""
    return chat.format_conversations(read_table(spark, source, "conversations"))


def chat_report(turns: DataFrame) -> DataFrame:
    """Format each conversation, then compute digests of its turns and of the text selected by the loss mask."""
    return chat.digest_conversations(chat.format_conversations(turns))


def target_likeness(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's similarity to the documents labelled high-quality and non-toxic."""
    target_labels = read_table(spark, source, "labels").where(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    return score_cross_entropy_difference(
        read_table(spark, source, "documents"), target_labels
    )


def archive_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages and read back the record inventory. The archive is temporary unless ``output`` is set."""
    archive_path = (
        resolve_new_output(spark, output, "archive_report")
        if output
        else new_scratch_path(spark)
    )
    web_archive.archive_pages(read_table(spark, source, "pages"), archive_path)
    return web_archive.read_archive_inventory(spark, archive_path)


def sampled_segmentations(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, validating each by decoding it."""
    return sample_segmentations(
        read_table(spark, source, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizers),
    )


def best_matches(
    spark: SparkSession, source: str, k: int = 5, query_period: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_period``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.where(col("vec_id") % query_period == 0), k
    )
