"""Pack token pieces into as few sequences as possible, using minimum bin slack (Gupta and Ho, 1999).

Each sequence takes the longest remaining piece plus the combination that best fills the remaining capacity,
found with a bitset subset-sum solver. Pieces of equal length are interchangeable, so the search only needs
the length histogram, whose size is bounded by the capacity, and each combination is repeated as often as
the histogram allows. This produces a single plan for the whole corpus. Spark then ranks the pieces within
each length and joins them to their slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from reelwise.functions.randomness import hash_bucket
from reelwise.limits import pieces as parts
from reelwise.sources.folders import materialize

# Target group size and minimum group count for ranking pieces of the same length.
_PIECES_PER_GROUP = 100_000
_MIN_GROUPS = 16

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def solve_subset_sum(available: dict[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that maximize the total length without exceeding ``capacity``.

    ``available`` must be ordered by descending length. Bit ``s`` of ``sums`` is set if the sum ``s`` is reachable.
    The search stops at the first exact fit, which saves short pieces for the sequences that need them.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        # Binary splitting: batches of 1, 2, 4, ... pieces can represent any count.
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((length, batch_size, sums))
            sums |= (sums << length * batch_size) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if sums >> capacity:
            break

    selected = Counter()
    target_sum = sums.bit_length() - 1
    for length, batch_size, previous_sums in reversed(steps):
        if not previous_sums >> target_sum & 1:
            selected[length] += batch_size
            target_sum -= length * batch_size
    return selected


def plan_sequences(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of lengths, each with the number of sequences that use it, until all pieces are assigned."""
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        combination = Counter([longest]) + solve_subset_sum(
            available, capacity - longest
        )
        available[longest] += 1
        repeats = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= repeats * count
            if not available[length]:
                del available[length]
        yield combination, repeats


def _build_slot_table(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Build a lookup table that maps the rank ranges of each length to sequences and offsets."""
    next_rank, first_sequence, runs = Counter(), 0, []
    for combination, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * count,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += repeats * count
            offset += length * count
        first_sequence += repeats
    return pa.table(
        {
            name: pa.array([run[i] for run in runs], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )


def _rank_within_length(pieces: DataFrame, n_groups: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting into groups to avoid skew from frequent lengths."""
    salted = pieces.withColumn("group", hash_bucket(n_groups, "doc_id", "piece"))
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", group_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    )
    joined = salted.join(offsets.hint("shuffle_hash"), ["length", "group"])
    return joined.withColumn("rank", col("before") + row_number - 1)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Every row gets its own slot, including duplicates and rows with a null id. The result does not depend on
    row order or partitioning, and empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length outside 1 to {capacity}"
        )

    n_groups = max(
        _MIN_GROUPS, parts(max(histogram.values(), default=0), _PIECES_PER_GROUP)
    )
    ranked = _rank_within_length(
        materialized.select(struct("*").alias("row"), "doc_id", "piece", "length"),
        n_groups,
    )
    # Safe to broadcast: each combination uses over half the remaining pieces of some length, so the plan's
    # size depends only on the capacity.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    )
    assigned = ranked.join(slots, "length").where(
        expr("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``length``, ``ids``, ``doc_ids`` and ``offsets``. The last two tell a trainer where
    to reset attention. Each aggregation group holds at most one sequence's tokens.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
