"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two word n-gram models are built, one on the target documents and one on the whole corpus. They share the
same vocabulary, order and smoothing, and the background counts are scaled to the target's total so that
the prior has equal weight in both. A document resembles the target if it has lower cross-entropy under
the target model than under the background model.

The vocabulary and the counts grow with the corpus, so they are never collected or broadcast. Documents are
hash-partitioned into blocks. Each block shuffles its distinct n-grams, as 64-bit hashes with partial counts,
to their shards and receives the global totals, so a frequent n-gram is shuffled once per block rather than
once per occurrence. Unigrams are aggregated first, because their totals determine which words are out of
vocabulary in all other n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from reelwise.functions.arrays import (
    to_list_array,
    flatten_lists,
    lengths,
    concat_ranges,
    to_record_batch,
    sum_runs,
    table_to_batch,
    get_run_offsets,
)
from reelwise.functions.randomness import hash_bucket
from reelwise.limits import get_parallelism, pieces
from reelwise.llm.text import GOLDEN_GAMMA, encode_utf8, iter_chunks, mix64, hash_words

# Reserved token ids that sort before the word hashes. The empty n-gram is 0.
BOUNDARY, UNKNOWN = np.uint64(1), np.uint64(2)
_MAX_TASKS = 100_000

_TOKENS_SCHEMA = "block bigint, doc_id bigint, tokens array<bigint>"
_BLOCK_COUNTS_SCHEMA = "block bigint, shard bigint, size bigint, ngrams binary, target binary, background binary"
_TOTAL_COUNTS_SCHEMA = "asker bigint, shard bigint, size bigint, target binary, background binary, n_frequent bigint"
_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Attributes:
        order: Maximum n-gram length in words, from 1 to 3.
        min_count: Minimum corpus frequency for a word to be in the vocabulary, regardless of corpus size.
            Rarer words map to a single unknown token.
        prior: Weight of the lower-order estimate, as a pseudo-count of tokens (Dirichlet smoothing).
        block_tokens: Number of tokens a task holds in memory at a time. Does not affect the result.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 200.0
    block_tokens: int = 1_500_000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 3:
            raise ValueError("order must be from 1 to 3")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (
        len(hash_words(encode_utf8(chunk["text"]))[0]) + len(chunk)
        for chunk in iter_chunks(batches)
    )
    yield to_record_batch(tokens=[sum(counts)])


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each document's ``text`` with ``tokens``: its word hashes followed by a boundary token."""
    for chunk in iter_chunks(batches):
        words, n_words = hash_words(encode_utf8(chunk["text"]))
        tokens = to_list_array(
            np.insert(words, np.cumsum(n_words), BOUNDARY).view(np.int64), n_words + 1
        )
        yield to_record_batch(
            block=chunk["block"], doc_id=chunk["doc_id"], tokens=tokens
        )


def _compress_runs(
    values: np.ndarray, sizes: np.ndarray, as_steps: bool = False
) -> pa.Array:
    """Compress each run of 64-bit integers with zstd.

    Bytes are grouped by significance (byte shuffling), so the high bytes of small values compress very well.
    ``as_steps`` enables delta encoding, which is more compact for mostly ascending runs.
    """
    codec, compressed_runs = pa.Codec("zstd"), []
    for run in np.split(values.view(np.int64), np.cumsum(sizes)[:-1]):
        encoded = np.diff(run, prepend=0) if as_steps else run
        compressed_runs.append(
            codec.compress(
                encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), asbytes=True
            )
        )
    return pa.array(compressed_runs, pa.binary())


def _decompress_runs(rows: pa.Table, column: str, as_steps: bool = False) -> np.ndarray:
    """Decompress and concatenate a column written by `_compress_runs`. The ``size`` column holds the run lengths."""
    codec, runs = pa.Codec("zstd"), []
    for compressed, size in zip(
        rows[column].to_pylist(), rows["size"].to_pylist(), strict=True
    ):
        shuffled_bytes = np.frombuffer(codec.decompress(compressed, 8 * size), np.uint8)
        encoded = shuffled_bytes.reshape(8, size).T.flatten().view(np.int64)
        runs.append(np.cumsum(encoded) if as_steps else encoded)
    return np.concatenate(runs)


def _partition_by_shard(
    ngrams: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the n-grams by shard, and the number of n-grams per shard."""
    shard = (mix64(ngrams) % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    return np.argsort(shard, kind="stable"), np.bincount(shard, minlength=n_shards)


def _merge_shard_totals(ngrams: np.ndarray, shard_totals: pa.Table) -> np.ndarray:
    """Merge every shard's target and background totals, restoring the order of the block's ``ngrams``."""
    shard_totals = shard_totals.sort_by("shard")
    totals = np.zeros((2, len(ngrams)))
    shard_order, _ = _partition_by_shard(ngrams, len(shard_totals))
    totals[0, shard_order], totals[1, shard_order] = _decompress_runs(
        shard_totals, "target"
    ), _decompress_runs(shard_totals, "background")
    return totals


class _Block:
    """The tokenized documents of one block. A row without tokens only marks its id as a target document."""

    def __init__(self, rows: pa.Table):
        rows = table_to_batch(rows)
        is_document = lengths(rows["tokens"]) > 0
        documents = rows.filter(is_document)
        self.number = rows["block"][0].as_py()
        self.doc_ids = documents["doc_id"]
        self.tokens = flatten_lists(documents["tokens"]).view(np.uint64)
        self.sizes = lengths(documents["tokens"])
        in_target = pc.is_in(
            self.doc_ids, rows["doc_id"].filter(~is_document), skip_nulls=True
        )
        self.in_target = in_target.to_numpy(zero_copy_only=False)

    def mark_unknown(self, word_shard_totals: pa.Table, min_count: int) -> np.ndarray:
        """Replace out-of-vocabulary words with `UNKNOWN` and return the remaining words' totals, sorted by hash."""
        is_word = _is_unigram(self.tokens, 1)
        words, inverse = np.unique(self.tokens[is_word], return_inverse=True)
        totals = _merge_shard_totals(words, word_shard_totals)
        is_unknown = np.zeros(len(self.tokens), bool)
        in_vocab = totals[1] >= min_count
        is_unknown[is_word] = ~in_vocab[inverse]
        self.tokens = np.where(is_unknown, UNKNOWN, self.tokens)
        return totals[:, in_vocab]

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for each length from 0 to ``order``."""
        hashes = self.tokens
        positions = concat_ranges(0, self.sizes)
        yield np.zeros_like(hashes)
        yield hashes
        for lag in range(1, order):
            hashes = mix64(hashes) * GOLDEN_GAMMA + np.where(
                positions < lag, BOUNDARY, np.roll(self.tokens, lag)
            )
            yield hashes

    def report(
        self, selections: Iterable[tuple[np.ndarray, np.ndarray]], n_shards: int
    ) -> pa.Table:
        """Return the block's distinct n-grams and partial counts as one row per shard, including empty shards.

        ``selections`` holds pairs of per-token n-gram hashes and a boolean mask of those to count.
        """
        is_target_token = np.repeat(self.in_target, self.sizes)
        partial_counts = []
        for ngrams, mask in selections:
            unique_ngrams, counts = np.unique(ngrams[mask], return_counts=True)
            target_indices = np.searchsorted(
                unique_ngrams, np.sort(ngrams[mask & is_target_token])
            )
            partial_counts.append(
                (
                    unique_ngrams,
                    counts,
                    np.bincount(target_indices, minlength=len(unique_ngrams)),
                )
            )
        ngrams, background, target = map(
            np.concatenate, zip(*partial_counts, strict=True)
        )
        shard_order, sizes = _partition_by_shard(ngrams, n_shards)
        return pa.table(
            {
                "block": np.full(n_shards, self.number),
                "shard": np.arange(n_shards),
                "size": sizes,
                "ngrams": _compress_runs(ngrams[shard_order], sizes, as_steps=True),
                "target": _compress_runs(target[shard_order], sizes),
                "background": _compress_runs(background[shard_order], sizes),
            }
        )


def _is_unigram(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the n-grams that are single words, excluding reserved tokens."""
    return (ngrams > UNKNOWN) & (length == 1)


def _count_block_words(rows: pa.Table, n_shards: int) -> pa.Table:
    """Compute the partial word counts for one block."""
    block = _Block(rows)
    return block.report([(block.tokens, _is_unigram(block.tokens, 1))], n_shards)


def _count_block_ngrams(
    rows: pa.Table, word_shard_totals: pa.Table, settings: NgramSettings, n_shards: int
) -> pa.Table:
    """Compute a block's partial n-gram counts, skipping in-vocabulary unigrams, which are already aggregated."""
    block = _Block(rows)
    block.mark_unknown(word_shard_totals, settings.min_count)
    selections = (
        (ngrams, ~_is_unigram(ngrams, length))
        for length, ngrams in enumerate(block.ngrams(settings.order))
    )
    return block.report(selections, n_shards)


def _aggregate_counts(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum a shard's partial counts and return the corpus totals of each block's n-grams, in input order.

    ``n_frequent`` is the number of the shard's n-grams that occur at least ``min_count`` times. For words, this
    is the shard's contribution to the vocabulary size.
    """
    ngram_ids, _ = pd.factorize(
        _decompress_runs(partial_counts, "ngrams", as_steps=True)
    )
    sums = {
        model: np.bincount(ngram_ids, _decompress_runs(partial_counts, model)).astype(
            np.int64
        )
        for model in ("target", "background")
    }
    totals = {
        model: _compress_runs(counts[ngram_ids], partial_counts["size"].to_numpy())
        for model, counts in sums.items()
    }
    totals["n_frequent"] = np.full(
        len(partial_counts), np.count_nonzero(sums["background"] >= min_count)
    )
    return pa.table(
        {
            "asker": partial_counts["block"],
            "shard": partial_counts["shard"],
            "size": partial_counts["size"],
            **totals,
        }
    )


def _compute_losses(
    rows: pa.Table, shard_totals: pa.Table, settings: NgramSettings
) -> pa.Table:
    """Compute each document's leave-one-out cross-entropy, in bits per token, under both models."""
    block = _Block(rows)
    word_shard_totals = shard_totals.filter(shard_totals["of_words"])
    word_totals = block.mark_unknown(word_shard_totals, settings.min_count)
    vocab_size = pc.sum(word_shard_totals["n_frequent"]).as_py() + len(
        (BOUNDARY, UNKNOWN)
    )
    doc_indices = np.repeat(np.arange(len(block.sizes)), block.sizes)
    doc_offsets = get_run_offsets(block.sizes)

    ngrams_by_length = []
    indices_by_length = []
    doc_counts_by_length = []
    for ngrams in block.ngrams(settings.order):
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        doc_ngram_ids, _ = pd.factorize(doc_indices * len(unique_ngrams) + inverse)
        doc_counts_by_length.append(
            np.bincount(doc_ngram_ids).astype(np.int32)[doc_ngram_ids]
        )
        indices_by_length.append(
            (inverse + sum(map(len, ngrams_by_length))).astype(np.int32)
        )
        ngrams_by_length.append(unique_ngrams)
    is_word = np.concatenate(
        [
            _is_unigram(unique_ngrams, length)
            for length, unique_ngrams in enumerate(ngrams_by_length)
        ]
    )
    word_indices = np.flatnonzero(is_word)
    other_indices = np.flatnonzero(~is_word)
    target, background = np.zeros((2, max(len(is_word), 2)))
    target[word_indices], background[word_indices] = word_totals
    target[other_indices], background[other_indices] = _merge_shard_totals(
        np.concatenate(ngrams_by_length)[other_indices],
        shard_totals.filter(pc.invert(shard_totals["of_words"])),
    )

    def compute_mean_loss(
        totals: np.ndarray, in_training_set: np.ndarray
    ) -> np.ndarray:
        # Index 0 is the empty n-gram (the token count); index 1 is the boundary token (the document count).
        scale = target[0] / max(totals[0], 1)
        probability = 1 / vocab_size
        adjusted_counts = (
            scale * (totals[indices] - doc_counts * in_training_set)
            for indices, doc_counts in zip(
                indices_by_length, doc_counts_by_length, strict=True
            )
        )
        context_counts = next(adjusted_counts)
        for length, ngram_counts in enumerate(adjusted_counts, 1):
            prior = vocab_size if length == 1 else settings.prior
            probability = (ngram_counts + prior * probability) / (
                context_counts + prior
            )
            context_counts = np.roll(ngram_counts, 1)
            context_counts[doc_offsets] = scale * (
                totals[1] - in_training_set[doc_offsets]
            )
        return sum_runs(-np.log2(probability), block.sizes) / block.sizes

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_target": block.in_target,
            "n_tokens": block.sizes,
            "target_loss": compute_mean_loss(target, block.in_target[doc_indices]),
            "background_loss": compute_mean_loss(
                background, np.ones(len(doc_indices), bool)
            ),
        }
    )


def score_cross_entropy_difference(
    docs: DataFrame, target: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) by similarity to those whose ``doc_id`` is in ``target``.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (the words plus a boundary token), ``target_loss`` and
    ``background_loss`` in bits per token, and their difference, ``score``: lower is closer to the target. Each
    document is excluded from the counts used to score it, so target documents have no advantage.

    Null or empty text is scored on its boundary token alone. Duplicate rows are each counted and scored. A row
    with a null id is never in the target. If the target is empty, both models are uniform and every score is 0.
    Other columns are ignored, and empty input produces an empty result.
    """
    n_tokens = (
        docs.select("text")
        .mapInArrow(_count_tokens, "tokens bigint")
        .agg(F.sum("tokens"))
        .first()[0]
        or 0
    )
    n_blocks = max(
        get_parallelism(docs.sparkSession), pieces(n_tokens, settings.block_tokens)
    )

    def repartition_and_group(rows: DataFrame, group_key: str) -> GroupedData:
        """Assign groups to partitions round-robin; hash partitioning would give some several and leave others empty."""
        n_tasks = min(n_blocks, _MAX_TASKS)
        assigned_df = rows.withColumn("task", (col(group_key) % n_tasks).cast("int"))
        return assigned_df.repartitionById(n_tasks, "task").groupBy("task", group_key)

    def aggregate_by_shard(partial_counts: DataFrame, is_word_pass: bool) -> DataFrame:
        shard_totals = repartition_and_group(partial_counts, "shard").applyInArrow(
            lambda counts: _aggregate_counts(counts, settings.min_count),
            _TOTAL_COUNTS_SCHEMA,
        )
        return shard_totals.withColumn("of_words", lit(is_word_pass))

    doc_id = col("doc_id").cast("bigint")
    block = hash_bucket(n_blocks, coalesce(doc_id, xxhash64("text"))).alias("block")
    empty_tokens = array().cast("array<bigint>")
    target_markers = target.where(doc_id.isNotNull()).select(
        hash_bucket(n_blocks, doc_id), doc_id, empty_tokens
    )
    tokenized_docs = docs.select(block, doc_id, "text").mapInArrow(
        _tokenize, _TOKENS_SCHEMA
    )
    blocks = repartition_and_group(tokenized_docs.union(target_markers), "block")

    word_totals = aggregate_by_shard(
        blocks.applyInArrow(
            lambda rows: _count_block_words(rows, n_blocks), _BLOCK_COUNTS_SCHEMA
        ),
        is_word_pass=True,
    )
    ngram_counts = blocks.cogroup(
        repartition_and_group(word_totals, "asker")
    ).applyInArrow(
        lambda rows, totals: _count_block_ngrams(rows, totals, settings, n_blocks),
        _BLOCK_COUNTS_SCHEMA,
    )
    totals_by_block = repartition_and_group(
        word_totals.union(aggregate_by_shard(ngram_counts, is_word_pass=False)), "asker"
    )
    losses = blocks.cogroup(totals_by_block).applyInArrow(
        lambda rows, totals: _compute_losses(rows, totals, settings), _SCORES_SCHEMA
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))
