"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelwise.functions.arrays import (
    to_list_array,
    concat_ranges,
    to_record_batch,
    get_run_offsets,
)
from reelwise.llm.text import encode_utf8, iter_chunks, split_at_offsets

ID_BYTES = 4

_CHUNK_BYTES = 1 << 22
# Size limit and per-entry overhead of each worker's word-to-ids cache. The cache is cleared when full.
_CACHE_BYTES = 160 << 20
_CACHE_ENTRY_BYTES = 110
_PROBE_TEXT = b"It's  A\ttest,\r\nof CASE-folding... and(punctuation)x1_y; d\xc3\x89j\xc3\xa0 vu. "


class Encoder:
    """Encode texts to token ids, packed as little-endian unsigned 32-bit integers.

    If the tokenizer folds case, drops whitespace and splits punctuation from letters, a word's ids do
    not depend on its context. In that case ``by_word`` encodes each distinct word once and caches it, which
    gives the same ids several times faster.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._reserved = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        if by_word and self._word_by_word([_PROBE_TEXT]) != self._whole([_PROBE_TEXT]):
            raise ValueError(
                "this tokenizer's ids depend on case, spacing or punctuation; use by_word=False"
            )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return self._whole(texts)
        encoded = self._word_by_word(texts)
        # Added tokens are matched verbatim, before case folding or splitting, so fall back to full-text encoding.
        for i, text in enumerate(texts):
            if any(map(text.lower().__contains__, self._reserved)):
                (encoded[i],) = self._whole([text])
        return encoded

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _word_by_word(self, texts: list[bytes]) -> list[bytes]:
        data = b" ".join([b"", *texts])
        original = np.frombuffer(data, np.uint8)
        normalized = np.frombuffer(data.lower(), np.uint8).copy()
        # An uppercase letter before a combining mark may compose differently from its lowercase form.
        before_non_ascii = np.flatnonzero(original >= 0x80) - 1
        is_word_end = (normalized[:-1] - np.uint8(97) < 26) & (normalized[1:] < 65)
        normalized[before_non_ascii] = original[before_non_ascii]
        normalized[normalized - np.uint8(9) < 5] = 32
        starts = np.flatnonzero((normalized == 32) | np.r_[False, is_word_end])

        words = split_at_offsets(normalized, starts).dictionary_encode()
        ids = self._recall(words.dictionary.to_pylist()).take(words.indices)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        ids_by_text = to_list_array(
            ids, np.diff(np.searchsorted(starts, text_ends), prepend=0)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _recall(self, words: list[bytes]) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = list(map(self._known.get, words))
        tokenize = self._tokenizer.model.tokenize
        misses = {words[i]: i for i, word_ids in enumerate(ids) if word_ids is None}
        # Words of lowercase ASCII letters can skip normalization and pre-tokenization, which dominate tokenizer time.
        alpha_words = [word for word in misses if word.lstrip().isalpha()]
        other_words = [word for word in misses if not word.lstrip().isalpha()]
        encoded = [
            array(
                "I", [token.id for token in tokenize(word.lstrip().decode())]
            ).tobytes()
            for word in alpha_words
        ]
        encoded += self._whole(other_words)
        for word, word_ids in zip(alpha_words + other_words, encoded, strict=True):
            ids[misses[word]] = self._known[word] = word_ids
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(misses)
            + sum(map(len, misses))
            + sum(map(len, encoded))
        )
        return pa.array(ids, pa.binary())


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each ``text``, append ``eos_id``, and split the ids into pieces of ``max_tokens``.

    ``tokenizer_path`` points to a Hugging Face tokenizers file; see `Encoder` for ``by_word``.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids``. Only a document's last piece may be shorter. A null or empty text yields one piece containing only
    ``eos_id``, duplicate rows yield duplicate pieces, and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in (worker_state := tokenizer_broadcast.value):
            worker_state["encoder"] = Encoder(worker_state["definition"], by_word)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            encoded = worker_state["encoder"].encode(encode_utf8(chunk["text"]))
            n_tokens = np.array(
                [len(packed_ids) // ID_BYTES + 1 for packed_ids in encoded]
            )
            n_pieces = -(-n_tokens // max_tokens)
            doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            starts = piece_indices * max_tokens
            token_buffer = np.frombuffer(eos_bytes.join([*encoded, b""]), np.uint8)
            yield to_record_batch(
                doc_id=chunk["doc_id"].take(doc_indices),
                piece=piece_indices.astype(np.int32),
                start=starts,
                length=np.minimum(n_tokens[doc_indices] - starts, max_tokens),
                ids=split_at_offsets(
                    token_buffer,
                    ID_BYTES * (get_run_offsets(n_tokens)[doc_indices] + starts),
                ).cast(pa.binary()),
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
