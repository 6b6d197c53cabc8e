"""Executor-side helpers for splitting text into words and hashing them.

Words are delimited by ASCII whitespace. Words and word n-grams are compared by 64-bit hashes, which are
deterministic across machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.functions.arrays import concat_ranges, sum_runs, get_run_offsets

# Bytes of text processed per chunk. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 64

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks with about ``size`` bytes of ``text``."""
    for batch in batches:
        row_sizes = get_byte_lengths(batch["text"]) + ROW_BYTES
        _, starts, counts = np.unique(
            get_run_offsets(row_sizes) // size, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


def get_byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte array at the given start offsets without copying the data."""
    offsets = np.r_[starts, len(data)].astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in the texts, in order, and the word count per text."""
    data = b" ".join([b"", *texts, b" " * 8])
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte blocks; most fit in a single block.
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_indices = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
    )
    hashes[long_indices] += sum_runs(
        mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA), n_tail_blocks
    )

    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_word_windows(
    word_hashes: np.ndarray, n_words: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, start indices and per-text counts of all ``window_size``-word windows within each text."""
    n_windows = np.maximum(n_words - window_size + 1, 0)
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + len(hashes)]
    window_starts = concat_ranges(get_run_offsets(n_words), n_windows)
    return mix64(hashes[window_starts]), window_starts, n_windows
