"""Sample distinct SentencePiece segmentations of whole documents, and decode them.

Uses the Gumbel-top-k trick: adding Gumbel noise to the log-probability of every segmentation and taking the
top k samples k of them without replacement (Kool et al., ICML 2019). An A* search finds the top k without
enumerating the rest: the maximum perturbed score over all segmentations with a given prefix is itself
Gumbel-distributed around that prefix's log-probability, which the lattice gives exactly (Maddison et al.,
NeurIPS 2014).

All noise is a deterministic function of the row's key and the position in the text, so task retries,
repartitioning and a larger corpus do not change the samples. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from reelwise.functions.arrays import (
    to_list_array,
    iter_padded_runs,
    concat_ranges,
    to_record_batch,
    find_k_smallest_per_row,
    get_run_offsets,
)
from reelwise.functions.randomness import DEFAULT_SEED
from reelwise.llm.piece_lattice import Lattice, Vocabulary
from reelwise.llm.text import (
    GOLDEN_GAMMA,
    encode_utf8,
    iter_chunks,
    split_at_offsets,
    mix64,
)

_CHUNK_BYTES = 1 << 20
# Upper bound on a Gumbel draw generated from 52 random bits.
_MAX_NOISE = 37.0

# A hypothesis shares a prefix with an earlier sample and branches onto a different edge at a byte offset. Its cost
# is the negated maximum perturbed score over all segmentations that start with that prefix and edge.
_HYPOTHESIS_DTYPE = np.dtype(
    [("cost", float), ("parent", int), ("place", int), ("edge", int)]
)


@dataclass(frozen=True)
class SamplingSettings:
    """Configuration for segmentation sampling.

    Attributes:
        samples: Number of distinct segmentations per document. A document with fewer returns all of them.
        alpha: Exponent applied to the probabilities. Values below 1 give more varied and longer segmentations.
        word_bytes: Interval in bytes at which a piece boundary is forced in text without spaces, which bounds
            the lattice depth. No text is lost.
        seed: Combined with a row's key to determine its samples. Change it for each epoch.
    """

    samples: int = 3
    alpha: float = 1.0
    word_bytes: int = 1024
    seed: int = DEFAULT_SEED


def _draw_uniform(seeds: np.ndarray | np.uint64, counters: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform draw from the open interval (0, 1) for each counter."""
    return (
        (mix64(counters.view(np.uint64) * GOLDEN_GAMMA + seeds) >> 12).view(np.int64)
        + 0.5
    ) * 2.0**-52


def _word_starts(
    data: np.ndarray, text_starts: np.ndarray, word_bytes: int
) -> np.ndarray:
    """Return the start offset of each word. A word includes its leading spaces."""
    is_start = np.r_[False, (data[1:] == 32) & (data[:-1] != 32), False]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start[: len(data)])
    n_splits = (np.diff(starts, append=len(data)) - 1) // word_bytes
    splits = np.repeat(starts, n_splits) + word_bytes * concat_ranges(1, n_splits)
    while (is_continuation_byte := data[splits] >> 6 == 2).any():
        splits -= is_continuation_byte
    return np.union1d(starts, splits) if len(splits) else starts


class _Paths:
    """One segmentation per text, concatenated. ``chosen_edges`` holds the edge starting at each byte, or -1."""

    def __init__(
        self, lattice: Lattice, chosen_edges: np.ndarray, text_starts: np.ndarray
    ):
        self.places = np.flatnonzero(chosen_edges >= 0)
        self.edges = chosen_edges[self.places].astype(np.intp)
        self.surprise = np.r_[0, -np.cumsum(lattice.log_chance[self.edges])]
        self.firsts = np.searchsorted(self.places, text_starts)
        self.ends = np.r_[self.firsts[1:], len(self.places)]
        self.log_probs = self.surprise[self.firsts] - self.surprise[self.ends]
        self.ids = to_list_array(lattice.id[self.edges], self.ends - self.firsts)


class _PerturbedSearch:
    """Gumbel-perturbed A* search, vectorized over a batch of texts that share one lattice.

    The best child of a hypothesis inherits its score, so A* follows best children to the end of the text
    before expanding anything else, and that descent is an ordinary random walk. The siblings skipped along
    the way are added to the text's priority queue.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        texts: list[bytes],
        seeds: np.ndarray,
        settings: SamplingSettings,
    ):
        prefixed_texts = [text and b" " + text for text in texts]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        self._samples = settings.samples
        self._starts = get_run_offsets(np.array([len(text) for text in prefixed_texts]))
        # Each text gets one random stream per descent, one per expansion, and one for the root.
        self._seeds = mix64(
            seeds.view(np.uint64)
            + np.arange(2 * self._samples + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )

        self._word_starts = _word_starts(data, self._starts, settings.word_bytes)
        words = split_at_offsets(data, self._word_starts).dictionary_encode()
        self._lattice = Lattice(vocabulary, words.dictionary, settings.alpha)
        self._word_nodes = self._lattice.word_nodes[words.indices.to_numpy()]
        self._n_words = np.diff(
            np.searchsorted(self._word_starts, self._starts), append=len(words)
        )
        self._taken = np.full((self._samples, len(data)), -1, np.int32)

    def _walk(
        self,
        chosen_edges: np.ndarray,
        nodes: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
    ) -> None:
        """Record in ``chosen_edges`` a random walk from each node, at its byte offset, to the end of its word."""
        while len(active := np.flatnonzero(nodes)):
            offsets, seeds = offsets[active], seeds[active]
            chosen_edges[offsets] = edges = self._lattice.choose(
                nodes[active], _draw_uniform(seeds, offsets)
            )
            nodes = self._lattice.target[edges]
            offsets = offsets + self._lattice.length[edges]

    def _descend(
        self, sample_idx: int, text_indices: np.ndarray, hypotheses: np.ndarray
    ) -> _Paths:
        """Return the best segmentation under each given text's hypothesis. The first sample is unconstrained."""
        lattice, chosen_edges, (offsets, edges) = (
            self._lattice,
            self._taken[sample_idx],
            (hypotheses["place"], hypotheses["edge"]),
        )
        # Subtract the text's start offset from the seed so draws depend on the position in the text, not the batch.
        seeds = self._seeds[sample_idx] - self._starts.astype(np.uint64) * GOLDEN_GAMMA
        self._walk(
            chosen_edges,
            self._word_nodes,
            self._word_starts,
            np.repeat(seeds, self._n_words),
        )
        if sample_idx:
            prefix_lengths = offsets - self._starts[text_indices]
            prefix_offsets = concat_ranges(self._starts[text_indices], prefix_lengths)
            chosen_edges[prefix_offsets] = self._taken[
                np.repeat(hypotheses["parent"], prefix_lengths), prefix_offsets
            ]
            chosen_edges[
                concat_ranges(offsets, lattice.bytes_left[lattice.source[edges]])
            ] = -1
            chosen_edges[offsets] = edges
            self._walk(
                chosen_edges,
                lattice.target[edges],
                offsets + lattice.length[edges],
                seeds[text_indices],
            )
        return _Paths(lattice, chosen_edges, self._starts)

    def _departures(
        self,
        sample_idx: int,
        paths: _Paths,
        text_indices: np.ndarray,
        min_steps: np.ndarray,
        max_drop: float = _MAX_NOISE + 6,
    ) -> np.ndarray:
        """Return each given text's lowest-cost hypotheses that branch off its path at or after ``min_steps``.

        A path is scanned until its log-probability has dropped by ``max_drop``. The scan is extended only where
        a later branch could still be among the lowest-cost ones.
        """
        lattice = self._lattice
        top_k = self._samples - sample_idx
        horizon = np.minimum(
            np.searchsorted(paths.surprise, paths.surprise[min_steps] + max_drop),
            paths.ends[text_indices],
        )
        steps = concat_ranges(min_steps, horizon - min_steps)
        text_rows = np.repeat(np.arange(len(text_indices)), horizon - min_steps)
        nodes = lattice.source[paths.edges[steps]]
        n_siblings = lattice.n_edges[nodes] - 1
        edges = concat_ranges(lattice.first_edge[nodes], n_siblings)
        steps = steps.repeat(n_siblings)
        text_rows = text_rows.repeat(n_siblings)
        edges += edges >= paths.edges[steps]
        counts = np.bincount(text_rows, minlength=len(text_indices))
        start_costs = paths.surprise[paths.firsts[text_indices]]
        noise = np.log(
            -np.log(
                _draw_uniform(
                    self._seeds[self._samples + sample_idx, text_indices][text_rows],
                    concat_ranges(0, counts),
                )
            )
        )
        costs = (
            paths.surprise[steps]
            - start_costs[text_rows]
            - lattice.log_chance[edges]
            + noise
        )

        best = np.full(
            (len(text_indices), top_k),
            np.array((np.inf, sample_idx, 0, 0), _HYPOTHESIS_DTYPE),
        )
        for run_indices, positions, is_valid in iter_padded_runs(
            get_run_offsets(counts), counts
        ):
            rows, columns = find_k_smallest_per_row(
                np.where(is_valid, costs[positions], np.inf), top_k
            )
            slots = (run_indices[rows], concat_ranges(0, np.bincount(rows)))
            selected = positions[rows, columns]
            for field, values in (
                ("cost", costs[selected]),
                ("place", paths.places[steps[selected]]),
                ("edge", edges[selected]),
            ):
                best[field][slots] = values
        min_unscanned_cost = paths.surprise[horizon] - start_costs - _MAX_NOISE
        if (
            needs_rescan := (horizon < paths.ends[text_indices])
            & (best["cost"][:, -1] > min_unscanned_cost)
        ).any():
            best[needs_rescan] = self._departures(
                sample_idx,
                paths,
                text_indices[needs_rescan],
                min_steps[needs_rescan],
                4 * max_drop,
            )
        return best

    def samples(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
        """Yield per sample: the indices of texts that have it, token ids, log-probabilities and log inclusion probabilities."""
        text_indices = np.arange(len(self._starts))
        results = []
        queue = np.zeros((len(text_indices), 1), _HYPOTHESIS_DTYPE)
        queue["cost"][:, 0] = np.log(
            -np.log(_draw_uniform(self._seeds[-1], np.zeros_like(text_indices)))
        )
        queue["place"][:, 0] = self._starts - 1
        while len(text_indices) and (sample_idx := len(results)) < self._samples:
            paths = self._descend(sample_idx, text_indices, queue[:, 0])
            ids = (
                paths.ids
                if len(text_indices) == len(self._starts)
                else paths.ids.take(text_indices)
            )
            results.append((text_indices, ids, paths.log_probs[text_indices]))
            branches = self._departures(
                sample_idx,
                paths,
                text_indices,
                np.searchsorted(paths.places, queue["place"][:, 0], "right"),
            )
            # Truncate the branches' Gumbel scores at the current sample's score, which is their upper bound.
            branches["cost"] = np.logaddexp(branches["cost"], queue["cost"][:, :1])
            queue = np.hstack([queue[:, 1:], branches])
            queue = np.take_along_axis(
                queue,
                np.argsort(queue["cost"], kind="stable")[:, : branches.shape[1]],
                axis=1,
            )
            text_indices = text_indices[queue["cost"][:, 0] < np.inf]
            queue = queue[queue["cost"][:, 0] < np.inf]

        # A sample is included if its perturbed score exceeds the highest excluded score.
        next_cost = np.full(len(self._starts), np.inf)
        next_cost[text_indices] = queue["cost"][:, 0]
        for rows, ids, log_probs in results:
            margin = log_probs + next_cost[rows]
            yield rows, ids, log_probs, np.where(
                margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
            )


def sample_segmentations(
    docs: DataFrame, model_path: str, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Sample distinct segmentations of each ``text`` using the SentencePiece model at ``model_path``.

    Returns one row per sample:

    - ``doc_id``, which also seeds the samples, and the zero-based ``sample`` index. Sample 0 is an exact draw
      from the distribution, and later samples are drawn without replacement.
    - ``ids`` and ``log_prob``, the segmentation's log-probability given its text.
    - ``log_inclusion``, its log inclusion probability. Weighting each sample by
      ``exp(log_prob - log_inclusion)`` gives unbiased estimates of expectations.
    - ``round_trip``, whether the ids decode to exactly the original text. Out-of-vocabulary characters use byte
      fallback, as does a literal U+2581, which would otherwise decode to a space.

    A null or empty text yields one sample with no ids. A null ``doc_id`` is treated like any other key, and
    duplicate rows get identical samples. Other columns are ignored, and empty input gives an empty result.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.load(model_path))
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(**vocabulary_broadcast.value)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            texts = encode_utf8(chunk["text"])
            search = _PerturbedSearch(
                vocabulary, texts, chunk["seed"].to_numpy(), settings
            )
            for sample_idx, (rows, ids, log_probs, log_inclusions) in enumerate(
                search.samples()
            ):
                yield to_record_batch(
                    doc_id=chunk["doc_id"].take(rows),
                    sample=np.full(len(rows), sample_idx, np.int32),
                    ids=ids,
                    log_prob=log_probs,
                    log_inclusion=log_inclusions,
                    round_trip=[
                        text == texts[row]
                        for row, text in zip(rows, vocabulary.decode(ids), strict=True)
                    ],
                )

    doc_id = col("doc_id").cast("bigint")
    seeded_docs = docs.select(
        doc_id, xxhash64(lit(settings.seed), doc_id).alias("seed"), "text"
    )
    output_schema = "doc_id bigint, sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
    return seeded_docs.mapInArrow(sample_partition, output_schema)


def decode_ids(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. Nulls are preserved, and invalid UTF-8 bytes become U+FFFD."""
    vocabulary_broadcast = spark.sparkContext.broadcast(
        vars(Vocabulary.load(model_path))
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = Vocabulary(**vocabulary_broadcast.value).decode(id_lists)
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in texts],
            pa.string(),
        )

    return arrow_udf(decode, "string")(ids)
