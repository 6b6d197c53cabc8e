"""Aggregate per-movie partial sums from the shards and solve for updated vectors.

Spark has no element-wise sum aggregate for arrays, and exploding them would multiply the row count by
hundreds. Instead, the sums for a block of ids are serialized into one binary row that Spark shuffles as
opaque bytes. If a movie's ratings in a shard take less space than its sums, the raw ratings are sent
instead, along with the corresponding user vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwise.functions import arrays
from reelwise.limits import Limits, pieces
from reelwise.operators.movie_vectors import BroadcastVectors
from reelwise.operators.partitioning import apply_to_groups, merge_shards
from reelwise.operators.shard import (
    UpdateInputs,
    UpdateRule,
    GroupedRatings,
    get_rule_slices,
)

# The leading ``ids`` have one row each in ``sums``. The trailing ones have raw rows in ``ratings``,
# with the row count per id in ``sizes``.
PARTIAL_SCHEMA = "group bigint, ids binary, sums binary, sizes binary, ratings binary"
SOLVED_SCHEMA = "rule bigint, id bigint, vector array<double>"
_SOLVED_BLOCK_SCHEMA = "rule bigint, ids binary, vectors binary"

# 2^64 divided by the golden ratio, for multiplicative hashing.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _build_partial_row(
    group: int,
    ids: np.ndarray,
    sums: np.ndarray,
    sizes: bytes = b"",
    ratings: bytes = b"",
) -> pa.RecordBatch:
    fields = {
        "group": group,
        "ids": ids.tobytes(),
        "sums": sums.tobytes(),
        "sizes": sizes,
        "ratings": ratings,
    }
    return pa.RecordBatch.from_pylist([fields])


def sum_partials(
    rule: UpdateRule, partials: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate one rule's partial rows, returning the sorted distinct ids and the total for each."""

    def decode_column(name: str, dtype: type) -> list[np.ndarray]:
        return [np.frombuffer(value.as_buffer(), dtype) for value in partials[name]]

    ids, positions = arrays.factorize(
        np.concatenate(id_arrays := decode_column("ids", np.int64))
    )
    positions, sizes = np.split(
        positions, np.cumsum([len(row_ids) for row_ids in id_arrays])[:-1]
    ), decode_column("sizes", np.int64)
    group_indices = np.concatenate(
        [
            np.repeat(pos[len(pos) - len(counts) :], counts)
            for pos, counts in zip(positions, sizes, strict=True)
        ]
    )
    ratings = np.concatenate(decode_column("ratings", float)).reshape(
        -1, rule.width + 1
    )
    total = rule.sums(
        GroupedRatings(
            group_indices, len(ids), np.arange(len(group_indices)), ratings[:, -1]
        ),
        ratings[:, :-1],
    )
    for pos, counts, sums in zip(
        positions, sizes, decode_column("sums", float), strict=True
    ):
        total[pos[: len(pos) - len(counts)]] += sums.reshape(-1, rule.sum_width)
    return ids, total


@dataclass(frozen=True)
class VectorSums:
    """Aggregates sums for several rules, with ids hashed into ``n_blocks``. A *key* identifies a rule and a block."""

    rules: Sequence[UpdateRule]
    n_blocks: int
    limits: Limits

    @property
    def n_keys(self) -> int:
        """Total number of (rule, block) keys."""
        return len(self.rules) * self.n_blocks

    def _total(
        self, group: int, partials: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        return sum_partials(self.rules[group % self.n_keys // self.n_blocks], partials)

    def _blocks(
        self, shard: int, rule_index: int, ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty block's group id for this shard and rule, and its positions in ``ids``."""
        blocks = (ids.astype(np.uint64) * _GOLDEN >> np.uint64(32)).astype(
            np.int64
        ) % self.n_blocks
        for block, positions in enumerate(
            np.split(np.argsort(blocks, kind="stable"), np.cumsum(np.bincount(blocks)))
        ):
            if len(positions):
                yield shard * self.n_keys + rule_index * self.n_blocks + block, positions

    def partial(
        self, shard: int, rule_index: int, inputs: UpdateInputs
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partial sums for one shard and rule as `PARTIAL_SCHEMA` rows."""
        (ids, grouped_ratings, input_vectors), rule = inputs, self.rules[rule_index]
        break_even = pieces(rule.sum_width, rule.width + 1)
        sums = rule.sums(grouped_ratings.from_size(break_even), input_vectors)
        send_raw = grouped_ratings.sizes < break_even
        for group, positions in self._blocks(shard, rule_index, ids):
            summed_pos = positions[~send_raw[positions]]
            raw_pos = positions[send_raw[positions]]
            raw_fields = (
                grouped_ratings.sizes[raw_pos].tobytes(),
                grouped_ratings.listed(raw_pos, input_vectors).tobytes(),
            )
            yield _build_partial_row(
                group,
                np.r_[ids[summed_pos], ids[raw_pos]],
                sums[summed_pos],
                *raw_fields,
            )

    def combine(
        self, found: Iterable[tuple[int, int, UpdateInputs]]
    ) -> Iterator[pa.RecordBatch]:
        """Combine a stream of `partial` arguments map-side, keeping one running total per stack and rule."""
        accumulators: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for stack, rule_index, (ids, grouped_ratings, input_vectors) in found:
            rule = self.rules[rule_index]
            seen_ids, total = accumulators.get(
                (stack, rule_index),
                (np.empty(0, np.int64), np.empty((0, rule.sum_width))),
            )
            if len(new_ids := ids[arrays.find_indices(seen_ids, ids) < 0]):
                seen_ids, total = accumulators[stack, rule_index] = np.r_[
                    seen_ids, new_ids
                ], np.pad(total, ((0, len(new_ids)), (0, 0)))
            total[arrays.find_indices(seen_ids, ids)] += rule.sums(
                grouped_ratings, input_vectors
            )
        for (stack, rule_index), (ids, total) in accumulators.items():
            for group, positions in self._blocks(stack, rule_index, ids):
                yield _build_partial_row(group, ids[positions], total[positions])

    def solved(self, rule: int, ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        """Solve for vectors from one rule's fully aggregated sums and return `SOLVED_SCHEMA` rows."""
        return arrays.to_record_batch(
            rule=np.full(len(ids), rule), id=ids, vector=self.rules[rule].solve(sums)
        )

    def reduce(self, partials: DataFrame, n_shards: int, n_tasks: int) -> DataFrame:
        """Aggregate the partial rows from all shards and return the solved vectors as `SOLVED_SCHEMA` rows."""
        return self._reduce(partials, n_shards, n_tasks, self.solved, SOLVED_SCHEMA)

    def reduce_to_matrix(
        self, partials: DataFrame, n_shards: int, n_tasks: int
    ) -> BroadcastVectors:
        """Like `reduce`, but collect vectors within the broadcast limit, using one row per block instead of per id."""
        rules = self.rules

        def solve_block(rule: int, ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            return arrays.to_record_batch(
                rule=[rule],
                ids=[ids.tobytes()],
                vectors=[rules[rule].solve(sums).tobytes()],
            )

        blocks = self._reduce(
            partials, n_shards, n_tasks, solve_block, _SOLVED_BLOCK_SCHEMA
        ).toArrow()
        id_arrays = [
            np.frombuffer(value.as_buffer(), np.int64) for value in blocks["ids"]
        ]
        rule_slices = get_rule_slices(rules)
        ids = arrays.factorize(np.concatenate(id_arrays))[0]
        matrix = np.zeros((len(ids), rule_slices[-1].stop))
        for rule, block_ids, vectors in zip(
            blocks["rule"].to_pylist(), id_arrays, blocks["vectors"], strict=True
        ):
            matrix[np.searchsorted(ids, block_ids), rule_slices[rule]] = np.frombuffer(
                vectors.as_buffer()
            ).reshape(len(block_ids), -1)
        return BroadcastVectors(ids, matrix)

    def _reduce(
        self,
        partials: DataFrame,
        n_shards: int,
        n_tasks: int,
        finalize: Callable,
        schema: str,
    ) -> DataFrame:
        """Tree-reduce the partial rows from all shards, applying ``finalize`` to each key's total in the last stage."""

        def merge(group: int, partials: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield _build_partial_row(group, *self._total(group, partials))

        def solve(key: int, partials: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield finalize(key // self.n_blocks, *self._total(key, partials))

        merged = merge_shards(
            partials,
            merge,
            PARTIAL_SCHEMA,
            self.n_keys,
            n_shards,
            down_to=self.limits.fan_in,
        )
        by_key = merged.withColumn("group", col("group") % self.n_keys)
        return apply_to_groups(
            solve, schema, min(self.n_keys, n_tasks), partials=by_key
        )
