"""Executor-side helpers for shingle sets, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from reelwise.functions.arrays import sum_runs, get_run_offsets
from reelwise.llm.text import (
    GOLDEN_GAMMA,
    encode_utf8,
    mix64,
    hash_word_windows,
    hash_words,
)

N_HASHES = 128

# Maximum number of cells of the document-by-shingle matrix to multiply per batch.
_MAX_BATCH_CELLS = 1 << 22


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingle hashes, concatenated, and the count per text.

    Only ASCII letters are lowercased. A text with fewer words forms one shingle; a text with no words has none.
    """
    lowercased = [text.lower() for text in encode_utf8(texts)]
    word_hashes, n_words = hash_words(lowercased)
    hashes, _, sizes = hash_word_windows(word_hashes, n_words, shingle_size)
    short_indices = np.flatnonzero((n_words > 0) & (sizes == 0))
    short_hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(b" ".join(lowercased[i].split()))
            for i in short_indices
        ],
        np.uint64,
    )
    hashes = np.insert(hashes, get_run_offsets(sizes)[short_indices], short_hashes)
    sizes[short_indices] = 1

    starts = get_run_offsets(sizes)
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        hashes[start : start + size].sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[starts[sizes > 0]] = True
    return hashes[is_distinct], sum_runs(is_distinct, sizes)


def compute_minhashes(shingles: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Compute each set's MinHash signature: one 64-bit value for each of `N_HASHES` random permutations.

    Two signatures match in a column with probability equal to the sets' Jaccard similarity.
    """
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 32, N_HASHES, np.uint32) | 1
    )
    minhashes = np.zeros((N_HASHES, len(sizes)), np.uint64)
    starts = get_run_offsets(sizes)[non_empty]
    for row, multiplier in zip(minhashes, multipliers, strict=True):
        row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
    return mix64(np.ascontiguousarray(minhashes.T) + GOLDEN_GAMMA)


def find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``i < j`` of non-empty sets with Jaccard similarity of at least ``threshold_pct`` percent."""
    columns, _ = pd.factorize(shingles)
    is_shared = np.bincount(columns) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = is_shared.sum()
    batch_width = max(1, _MAX_BATCH_CELLS // len(sizes))
    for start in range(0, n_columns, batch_width):
        in_batch = (columns >= start) & (columns < start + batch_width)
        incidence = np.zeros(
            (len(sizes), min(batch_width, n_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        np.add(overlap, incidence @ incidence.T, out=overlap, casting="unsafe")
    # Rearrange the Jaccard threshold check using union = size_i + size_j - intersection.
    overlap *= 100 + threshold_pct
    overlap -= threshold_pct * sizes[:, None]
    return np.nonzero(np.triu((overlap >= threshold_pct * sizes) & (sizes > 0), 1))
