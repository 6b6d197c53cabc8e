"""Test word hashing, shingling and MinHash signatures against pure-Python references."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.shingles import (
    compute_minhashes,
    build_shingle_sets,
    find_similar_pairs,
)
from reelwise.llm.text import iter_chunks, hash_words
from tests.llm import corpus

FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "é", "\x00", "longerword", " ", "  ", "\n", "\x0b", "\x1c", " "]
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words([text.encode() for text in texts])
    words = [word for text in texts for word in corpus.words(text)]
    assert counts.tolist() == [len(corpus.words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4), st.sampled_from([50, 85, 100]))
def test_similar_pairs_match_exact_jaccard(texts, width, percent):
    shingle_sets = [corpus.shingles(text, width) for text in texts]
    shingles, sizes = build_shingle_sets(pa.array(texts), width)
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    assert sizes.tolist() == list(map(len, shingle_sets))
    assert (
        list(zip(*find_similar_pairs(shingles, sizes, percent), strict=True))
        == expected
    )


def test_minhash_agreement_estimates_jaccard_with_binomial_variance():
    word_lists = [[f"w{pair}x{i}" for i in range(100)] for pair in range(400)]
    texts = [
        " ".join(subset) for words in word_lists for subset in (words[:90], words[10:])
    ]
    signatures = compute_minhashes(*build_shingle_sets(pa.array(texts), 1), seed=1)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(agreement.mean() - 0.8) < 0.01
    assert agreement.std() < 1.15 * np.sqrt(0.8 * 0.2 / signatures.shape[1])


def test_chunks_preserve_all_rows_and_are_never_empty():
    texts = ["x" * 5000, None, "", *["y" * 100] * 50]
    batch = pa.record_batch({"text": texts})
    chunks = list(iter_chunks([batch.slice(0, 0), batch], size=1000))
    assert all(len(chunk) for chunk in chunks) and len(chunks) > 5
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
