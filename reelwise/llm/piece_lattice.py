"""SentencePiece vocabulary and the segmentation lattice it defines over a set of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reelwise.functions.arrays import to_list_array, lengths, get_run_offsets
from reelwise.llm.text import get_byte_lengths

SPACE_MARK = "▁"
_END_NODE = 0
_LOG_UNIT = 2.0**-30


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their probabilities for a SentencePiece model with byte fallback.

    Attributes:
        surfaces: Surface bytes of each token id; empty for control ids.
        log_probs: Log-probability of each token id.
        byte_ids: Fallback token id for each byte value.
        steps: Transitions of the piece trie. Entry ``i`` is ``256 * state + byte`` and leads to state ``i + 1``.
        step_ids: Id of the piece that each transition completes, or -1 if none.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    steps: pd.Index
    step_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load the vocabulary from a model file. The model must not normalize text.

        Unigram scores are already log-probabilities. BPE scores are only ranks, so probabilities are
        assigned using Zipf's law. Byte fallback tokens are less likely than any regular piece.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        regular_ids = [
            i
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        ]
        surfaces = {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in regular_ids
        }
        if not model.is_byte(int(byte_ids[0])) or any(
            b" " in piece.lstrip(b" ") for piece in surfaces.values()
        ):
            raise ValueError(
                "the model needs byte fallback, and pieces that stay within a word"
            )

        scores = np.array([model.get_score(i) for i in regular_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.arange(len(regular_ids)) + 2.7)
        log_probs = np.full(len(ids), scores.min() - 1)
        log_probs[regular_ids] = scores

        transitions, piece_id_by_state = {}, {}
        for i, surface in surfaces.items():
            state = 0
            for value in surface:
                state = transitions.setdefault(
                    256 * state + value, len(transitions) + 1
                )
            piece_id_by_state[state] = i
        surfaces |= {i: bytes([value]) for value, i in enumerate(byte_ids.tolist())}
        return cls(
            pa.array([surfaces.get(i, b"") for i in ids]),
            log_probs - np.logaddexp.reduce(log_probs),
            byte_ids,
            pd.Index(list(transitions)),
            np.array(
                [piece_id_by_state.get(state, -1) for state in transitions.values()],
                np.int32,
            ),
        )

    def decode(self, ids: pa.Array) -> list[bytes | None]:
        """Decode each list of ids to UTF-8 bytes, removing the leading space added by encoding.

        A null list decodes to None. Null, control and out-of-vocabulary ids are skipped.
        """
        clipped_ids = (
            ids.flatten()
            .fill_null(-1)
            .to_numpy()
            .astype(np.uint64)
            .clip(max=len(self.surfaces))
        )
        surfaces = pa.concat_arrays([self.surfaces, pa.array([b""])]).take(clipped_ids)
        texts = pc.binary_join(
            to_list_array(surfaces, lengths(ids.fill_null([]))), b""
        ).to_pylist()
        null_mask = ids.is_null().to_pylist()
        return [
            None if is_null else text.removeprefix(b" ")
            for text, is_null in zip(texts, null_mask, strict=True)
        ]


def _index_suffixes(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign a node id to each distinct suffix in order of length, starting with the empty suffix.

    Returns each word's node id and, for every suffix, its first byte, the node id of its tail and its length.
    """
    joined = pc.binary_join(to_list_array(words.cast(pa.binary()), [len(words)]), b"")[
        0
    ]
    data = np.frombuffer(joined.as_py(), np.uint8)
    sizes = get_byte_lengths(words)
    ends = np.cumsum(sizes)
    active = np.arange(len(words))
    node_ids = np.full(len(words), _END_NODE)
    levels, n_nodes = [np.zeros(1, np.int64)], 1
    while len(active := active[sizes[active] >= len(levels)]):
        codes, distinct = pd.factorize(
            256 * node_ids[active] + data[ends[active] - len(levels)]
        )
        node_ids[active] = n_nodes + codes
        n_nodes += len(distinct)
        levels.append(distinct)
    tail_node, first_byte = np.divmod(np.concatenate(levels), 256)
    return (
        node_ids,
        first_byte,
        tail_node,
        np.repeat(np.arange(len(levels)), [len(level) for level in levels]),
    )


def _build_edges(
    vocabulary: Vocabulary, first_byte: np.ndarray, tail_node: np.ndarray
) -> list[np.ndarray]:
    """Build an edge for every piece that matches the start of a suffix.

    Returns source, target, id and length arrays, sorted by source and then by descending length.
    """
    char_bytes = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], first_byte, side="right")
    needs_fallback = np.arange(len(tail_node)) != _END_NODE
    source = cursor = np.flatnonzero(needs_fallback)
    state, edges = np.zeros(len(source), np.int64), []
    while len(source):
        step = vocabulary.steps.get_indexer(256 * state + first_byte[cursor])
        valid = np.flatnonzero(step >= 0)
        source = source[valid]
        cursor = tail_node[cursor[valid]]
        step = step[valid]
        matches = np.flatnonzero(vocabulary.step_ids[step] >= 0)
        length = len(edges) + 1
        matched_nodes = source[matches]
        edges.append(
            (
                matched_nodes,
                cursor[matches],
                vocabulary.step_ids[step[matches]],
                np.full(len(matches), length),
            )
        )
        needs_fallback[matched_nodes[char_bytes[matched_nodes] == length]] = False
        active = np.flatnonzero(cursor != _END_NODE)
        source = source[active]
        state = step[active] + 1
        cursor = cursor[active]
    fallback = np.flatnonzero(needs_fallback)
    edges.insert(
        0,
        (
            fallback,
            tail_node[fallback],
            vocabulary.byte_ids[first_byte[fallback]],
            np.ones(len(fallback), np.int64),
        ),
    )
    columns = [np.concatenate(arrays) for arrays in zip(*reversed(edges), strict=True)]
    sort_order = np.argsort(columns[0], kind="stable")
    return [column[sort_order] for column in columns]


class Lattice:
    """All segmentations of a set of words. Each node is a suffix, so words with a common suffix share nodes.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``.
    Each edge has a ``source``, a ``target``, an ``id``, a ``length`` in bytes, and ``log_chance``, its
    log-probability given its source. Each node has ``n_edges`` outgoing edges starting at ``first_edge``,
    and a suffix length of ``bytes_left``.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, alpha: float):
        self.word_nodes, first_byte, tail_node, self.bytes_left = _index_suffixes(words)
        self.source, self.target, self.id, self.length = _build_edges(
            vocabulary, first_byte, tail_node
        )
        self.n_edges = np.bincount(self.source, minlength=len(tail_node))
        self.first_edge = get_run_offsets(self.n_edges)

        # Backward pass: edges lead to shorter suffixes, so each level depends only on totals already computed.
        log_weight = alpha * vocabulary.log_probs[self.id]
        log_total = np.zeros(len(tail_node))
        level_ends = np.cumsum(np.bincount(self.bytes_left))
        edge_starts = np.r_[self.first_edge, len(log_weight)]
        for start, end in zip(level_ends[:-1], level_ends[1:], strict=True):
            edges = slice(edge_starts[start], edge_starts[end])
            log_weight[edges] += log_total[self.target[edges]]
            log_total[start:end] = np.logaddexp.reduceat(
                log_weight[edges], edge_starts[start:end] - edges.start
            )
        # Quantize so that sums are exact and a text's results do not depend on the other texts in its batch.
        self.log_chance = (
            np.rint((log_weight - log_total[self.source]) / _LOG_UNIT) * _LOG_UNIT
        )
        self._chance = np.exp(self.log_chance)
        self._chance[edge_starts[2:] - 1] = np.inf

    def choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node using the given uniform random draws."""
        edges = self.first_edge[nodes]
        residual = draws - self._chance[edges]
        pending = np.flatnonzero(residual > 0)
        while len(pending):
            edges[pending] += 1
            residual[pending] -= self._chance[edges[pending]]
            pending = pending[residual[pending] > 0]
        return edges
