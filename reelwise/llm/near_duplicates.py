"""Near-duplicate detection by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

1. Compute a MinHash signature for each document in one scan, and deduplicate identical shingle sets.
2. Route the remaining documents through independent random trees. Each node samples its own MinHash
   positions and partitions documents by their value at each one. Small nodes compare all member pairs
   using compact sketches; large nodes split again. Only ids and sketches are shuffled.
3. Group the candidates into cells, so each text is shuffled about once regardless of its candidate count,
   and verify them on full shingle sets. Each cell returns a spanning forest rather than all matching pairs.
4. Assign dense nodes (near duplicates that no MinHash would separate) and nodes still large at the maximum
   depth directly to a cell. Split large cells into blocks that share a few anchor documents. Cross-block
   comparison is only needed for members left outside the cell's largest component, so a very large group
   of near duplicates takes linear work.
5. If the unmatched members exceed one block, count the shingles unique to each member. This bounds its
   similarity to all other members, so a very large group that shares a template also takes linear work.

There are no false positives. A true match is missed only if every tree separates the two documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelwise.functions.arrays import to_record_batch, sum_runs, find_component_roots
from reelwise.functions.randomness import DEFAULT_SEED, hash_bucket, uniform
from reelwise.llm.rows import pack_rows, build_row_key, unpack_rows
from reelwise.llm.shingles import (
    N_HASHES,
    compute_minhashes,
    build_shingle_sets,
    find_similar_pairs,
)
from reelwise.llm.text import iter_chunks, mix64
from reelwise.operators.components import compute_component_roots
from reelwise.operators.partitioning import join_lookup, top_k_per_group
from reelwise.sources.folders import materialize, release

# The sketch stores two bits of each MinHash value: two columns of low bits, then two of high bits.
_SKETCH = ["low_0", "low_1", "high_0", "high_1"]
_FINGERPRINT = ["sum_0", "sum_1"]
_SIGNED = ", ".join(
    f"{name} bigint" for name in ["doc_id", "n_shingles", *_FINGERPRINT, *_SKETCH]
)

# Per-document overhead added to the text size, which caps the number of documents in a block.
_MEMBER_BYTES = 4096
_ANCHORS = 8
# Each level multiplies a member's path count by roughly overlap / threshold. If the overlap is within this
# margin of the threshold, the remaining levels would not separate the members, so the node is not split.
_DENSE_MARGIN = 0.1


@dataclass(frozen=True)
class ChosenPathSettings:
    """Similarity threshold and tree parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for a match, as a percentage from 50 to 100.
        recall: Minimum probability of finding a match in the worst case: a pair exactly at the threshold
            that stays in large nodes down to the maximum depth. Determines the number of trees. Most
            matches are resolved after the first round, with a miss rate roughly a hundred times lower.
        small_node: Maximum node size for all-pairs comparison.
        levels_per_round: Number of tree levels traversed before node sizes are counted again.
        rounds: Maximum number of rounds.
        block_bytes: Bytes of text one task compares on full shingle sets; doubled for cross-block comparisons.
        seed: Random seed for the hash functions and the trees.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    small_node: int = 32
    levels_per_round: int = 4
    rounds: int = 3
    block_bytes: int = 4 << 20
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or not 0 < self.recall < 1:
            raise ValueError(
                "percent must be from 50 to 100, and recall between 0 and 1"
            )

    @property
    def second_token_chance(self) -> float:
        """Probability that a node samples a second MinHash position.

        Nodes sample 1/threshold positions on average, so a pair at the threshold shares one child on average.
        """
        return 100 / self.percent - 1

    def _differences(self) -> np.ndarray:
        """Return the binomial distribution of the MinHash mismatch count for a pair at the threshold."""
        threshold, n = self.percent / 100, N_HASHES
        return np.array(
            [
                math.comb(n, d) * (1 - threshold) ** d * threshold ** (n - d)
                for d in range(n + 1)
            ]
        )

    @property
    def max_differences(self) -> int:
        """Maximum MinHash mismatches for a candidate pair. This cutoff uses 0.1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._differences()), 1 - 0.001 * (1 - self.recall)
            )
        )

    @property
    def trees(self) -> int:
        """Minimum number of trees needed to reach the target recall."""
        match_rate = 1 - np.arange(N_HASHES + 1) / N_HASHES
        p_collision = np.ones_like(match_rate)
        for _ in range(self.levels_per_round * self.rounds):
            p_collision = 1 - (1 - match_rate * p_collision) * (
                1 - self.second_token_chance * match_rate * p_collision
            )
        mismatch_pmf = self._differences()
        return next(
            n
            for n in itertools.count(1)
            if mismatch_pmf @ (1 - p_collision) ** n <= 0.999 * (1 - self.recall)
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: ChosenPathSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit fingerprint, sketch and MinHash signature of each document's shingle set."""
    for chunk in iter_chunks(batches):
        shingles, sizes = build_shingle_sets(chunk["text"], settings.shingle_words)
        minhashes = compute_minhashes(shingles, sizes, settings.seed)
        fingerprint = [
            sum_runs(hashes, sizes).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        sketch = np.packbits(
            np.hstack([minhashes & 1, minhashes & 2]) > 0, axis=1
        ).view(np.int64)
        yield to_record_batch(
            doc_id=chunk["doc_id"],
            n_shingles=sizes,
            **dict(zip(_FINGERPRINT + _SKETCH, [*fingerprint, *sketch.T], strict=True)),
            signature=(minhashes >> 48).astype(np.int16),
        )


def _descend(frontier: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return ``(doc_id, node)`` for the nodes each document reaches one round of levels below its ``nodes``."""
    node = col("node")

    def hash_child(branch: int) -> Column:
        position = hash_bucket(N_HASHES, node, lit(branch)).cast("int")
        return xxhash64(node, lit(branch), col("signature")[position])

    has_second_branch = uniform(settings.seed, node) < settings.second_token_chance
    children = explode(
        when(has_second_branch, array(hash_child(0), hash_child(1))).otherwise(
            array(hash_child(0))
        )
    )
    paths = frontier.select("doc_id", "signature", explode("nodes").alias("node"))
    for _ in range(settings.levels_per_round):
        paths = paths.select("doc_id", "signature", children.alias("node"))
    return paths.drop("signature")


def _find_candidate_pairs(
    members: DataFrame, hashed_docs: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Return the ``(first, doc_id)`` pairs within small nodes that pass the size and sketch filters."""
    sketches = members.select("doc_id", "node").join(
        hashed_docs.select("doc_id", "n_shingles", *_SKETCH), "doc_id"
    )
    differences = " + ".join(
        f"bit_count((a.low_{i} ^ b.low_{i}) | (a.high_{i} ^ b.high_{i}))"
        for i in range(2)
    )
    join_condition = f"""
        a.node = b.node AND a.doc_id < b.doc_id AND {differences} <= {settings.max_differences}
        AND 100 * least(a.n_shingles, b.n_shingles) >= {settings.percent} * greatest(a.n_shingles, b.n_shingles)
    """
    pairs = sketches.alias("a").join(sketches.alias("b"), expr(join_condition))
    return pairs.select(col("a.doc_id").alias("first"), "b.doc_id")


def _estimate_node_overlaps(members: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Estimate the mean fraction of shingles shared by two members of each node, without generating pairs.

    If a fraction ``p`` of the members have a sketch bit set, ``(2p - 1)^2`` estimates their mean Jaccard
    similarity. Returns materialized ``(node, overlap)`` rows.
    """
    bits = members.select("node", "doc_id").join(
        hashed_docs.select("doc_id", "low_0"), "doc_id"
    )
    squares = " + ".join(
        f"pow(2 * sum(getbit(low_0, {bit})) / count(*) - 1, 2)" for bit in range(64)
    )
    nodes = bits.groupBy("node").agg(expr(f"({squares}) / 64").alias("jaccard"))
    return materialize(
        nodes.selectExpr("node", "2 * jaccard / (1 + jaccard) AS overlap")
    )


def _find_candidate_groups(
    hashed_docs: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Return candidate groups as materialized ``(first, doc_id)`` rows, where ``first`` is the group's minimum id."""
    roots = array(
        *[xxhash64(lit(settings.seed), lit(tree)) for tree in range(settings.trees)]
    )
    signatures = hashed_docs.select("doc_id", "signature")
    is_small = col("size") <= settings.small_node
    is_dense = col("overlap") >= settings.percent / 100 - _DENSE_MARGIN
    frontier = signatures.withColumn("nodes", roots)
    levels = []
    dense_nodes = []
    while True:
        paths = _descend(frontier, settings)
        nodes = paths.groupBy("node").agg(
            count("*").alias("size"), F.min("doc_id").alias("first")
        )
        levels.append(
            materialize(join_lookup(paths, nodes.where(col("size") > 1), "node"))
        )
        dense_nodes.append(large_nodes := levels[-1].where(~is_small))
        if len(levels) == settings.rounds or large_nodes.isEmpty():
            break
        overlaps = _estimate_node_overlaps(large_nodes, hashed_docs)
        if overlaps.where(~is_dense).isEmpty():
            break
        dense_nodes[-1], sparse_nodes = (
            large_nodes.join(overlaps, "node").where(cond)
            for cond in (is_dense, ~is_dense)
        )
        frontier = (
            sparse_nodes.groupBy("doc_id")
            .agg(collect_set("node").alias("nodes"))
            .join(signatures, "doc_id")
        )

    pairs = _find_candidate_pairs(
        reduce(DataFrame.union, levels).where(is_small), hashed_docs, settings
    )
    groups = materialize(
        reduce(
            DataFrame.union, [df.select("first", "doc_id") for df in dense_nodes], pairs
        ).distinct()
    )
    release(*levels)
    return groups


def _assign_cells(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each candidate group to one cell, co-locating most overlapping groups.

    A document is assigned to the cell of its ``lead``, the minimum id across its groups. A group's cell is the
    minimum lead among its members, so only members with a different lead need to be replicated there.
    Returns materialized ``(cell, doc_id, text, weight)`` rows.
    """
    members = groups.union(groups.select("first", "first").distinct())
    with_lead = materialize(
        members.withColumn("lead", F.min("first").over(Window.partitionBy("doc_id")))
    )
    group_cells = with_lead.groupBy("first").agg(F.min("lead").alias("cell"))
    replicas = (
        join_lookup(with_lead, group_cells, "first")
        .where(col("cell") != col("lead"))
        .select("doc_id", "cell")
    )
    members = (
        replicas.union(with_lead.select("doc_id", "lead"))
        .groupBy("doc_id")
        .agg(collect_set("cell").alias("cells"))
    )
    with_text = texts.join(members.hint("shuffle_hash"), "doc_id")
    weight = octet_length("text") + _MEMBER_BYTES
    return materialize(
        with_text.select(
            explode("cells").alias("cell"), "doc_id", "text", weight.alias("weight")
        )
    )


def _confirmed_links(blocks: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return a spanning forest of the verified matches within each ``(cell, block)``."""

    def verify_block(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        shingles, sizes = build_shingle_sets(block["text"], settings.shingle_words)
        roots = ids[
            find_component_roots(
                len(ids), *find_similar_pairs(shingles, sizes, settings.percent)
            )
        ]
        return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})

    # Repartition explicitly: after a join on cell, Spark would skip the shuffle and run a cell's blocks in one task.
    repartitioned = blocks.select("cell", "block", "doc_id", "text").repartition(
        "cell", "block"
    )
    return repartitioned.groupBy("cell", "block").applyInArrow(
        verify_block, "a bigint, b bigint"
    )


def _count_blocks(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return the block and member counts of each cell as ``(cell, n_blocks, size)``."""
    n_blocks = ceil(F.sum("weight") / settings.block_bytes)
    return members.groupBy("cell").agg(
        n_blocks.alias("n_blocks"), count("*").alias("size")
    )


def _build_anchored_blocks(cells: DataFrame, split: DataFrame) -> DataFrame:
    """Hash each member to a ``block`` of its cell, replicating a few anchors to every block of a split cell."""
    n_blocks = coalesce("n_blocks", lit(1))
    is_anchor = hash_bucket(col("size"), "doc_id", "cell") < _ANCHORS
    blocks = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(hash_bucket(n_blocks, "doc_id"))
    )
    return cells.join(split, "cell", "left").withColumn("block", explode(blocks))


def _find_unmatched_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members outside the largest connected component of their cell."""
    with_root = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_root = with_root.withColumn("root", coalesce("root", "doc_id"))
    component_sizes = with_root.groupBy("cell", "root").count()
    largest = component_sizes.groupBy("cell").agg(
        max_by("root", struct("count", "root")).alias("main")
    )
    return (
        join_lookup(with_root, largest, "cell")
        .where(col("root") != col("main"))
        .select(*members.columns)
    )


def _cross_join_blocks(
    rows: DataFrame, columns: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Pair every block of ``rows`` with every block of ``columns`` within each cell."""
    row_counts, column_counts = (
        _count_blocks(df, settings).drop("size") for df in (rows, columns)
    )
    counts = materialize(
        row_counts.toDF("cell", "n_rows").join(
            column_counts.toDF("cell", "n_columns"), "cell"
        )
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    row_start = hash_bucket(n_rows, "doc_id") * n_columns
    column = hash_bucket(n_columns, "doc_id")
    row_blocks = explode(sequence(row_start, row_start + n_columns - 1))
    column_blocks = explode(sequence(column, n_rows * n_columns - 1, n_columns))
    rows, columns = rows.join(counts, "cell"), columns.join(counts, "cell")
    return rows.withColumn("block", row_blocks).unionByName(
        columns.withColumn("block", column_blocks)
    )


def _emit_shingle_owners(
    batches: Iterator[pa.RecordBatch], settings: ChosenPathSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's distinct shingles per chunk, with the owning ``member`` or null if several share it."""
    for chunk in iter_chunks(batches):
        shingles, sizes = build_shingle_sets(chunk["text"], settings.shingle_words)
        owners = np.repeat(np.arange(len(sizes)), sizes)
        cell_shingles = (
            shingles + mix64(chunk["cell"].to_numpy().view(np.uint64))[owners]
        )
        distinct, first_indices, counts = np.unique(
            cell_shingles, return_index=True, return_counts=True
        )
        member = pa.array(
            chunk["member"].to_numpy()[owners[first_indices]], mask=counts > 1
        )
        yield to_record_batch(
            shingle=distinct.view(np.int64),
            member=member,
            n_shingles=sizes[owners[first_indices]],
        )


def _count_shared_shingles(
    members: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Return materialized ``(member, n_shingles, n_shared)`` rows for members with a shingle unique in their cell."""
    schema = "shingle bigint, member bigint, n_shingles bigint"
    owners = members.select("cell", "member", "text").mapInArrow(
        partial(_emit_shingle_owners, settings=settings), schema
    )
    counts = owners.groupBy("shingle").agg(
        count("*").alias("n"), *[F.max(c).alias(c) for c in owners.columns[1:]]
    )
    unique_counts = (
        counts.where("n = 1 AND member IS NOT NULL")
        .groupBy("member", "n_shingles")
        .count()
    )
    return materialize(
        unique_counts.selectExpr(
            "member", "n_shingles", "n_shingles - count AS n_shared"
        )
    )


def _build_unmatched_blocks(
    members: DataFrame, unmatched: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Build blocks that pair each unmatched member with every possible match in its cell.

    The intersection of two sets is bounded by what either shares with the rest of its cell. For threshold ``t``,
    both documents must share at least a fraction ``t`` of their shingles, and the smaller at least ``2t / (1 + t)``.
    """
    oversized_cells = materialize(
        _count_blocks(unmatched, settings).where(col("n_blocks") > 1)
    )
    if oversized_cells.isEmpty():
        return _cross_join_blocks(unmatched, members, settings)
    members, unmatched = (
        df.withColumn("member", xxhash64("cell", "doc_id", "text"))
        for df in (members, unmatched)
    )
    shared_counts = _count_shared_shingles(
        members.join(oversized_cells, "cell", "left_semi"), settings
    )

    def shares_at_least(numerator: int, denominator: int) -> Column:
        return col("n_shared").isNull() | (
            denominator * col("n_shared") >= numerator * col("n_shingles")
        )

    may_match = shares_at_least(settings.percent, 100)
    may_be_smaller = shares_at_least(2 * settings.percent, 100 + settings.percent)
    members, unmatched = (
        df.join(shared_counts, "member", "left").where(may_match)
        for df in (members, unmatched)
    )
    any_size_blocks = _cross_join_blocks(
        unmatched.where(may_be_smaller), members, settings
    )
    larger_only_blocks = _cross_join_blocks(
        unmatched.where(~may_be_smaller), members.where(may_be_smaller), settings
    )
    return any_size_blocks.unionByName(
        larger_only_blocks.withColumn("block", -1 - col("block"))
    )


def _cluster_documents(
    docs: DataFrame, settings: ChosenPathSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, n_shingles)`` for every row and ``(doc_id, root)`` for every matched document."""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    hashed_docs = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, settings=settings),
            f"{_SIGNED}, signature array<smallint>",
        )
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    fingerprints = (
        hashed_docs.where(is_eligible)
        .groupBy(*_FINGERPRINT)
        .agg(F.min("doc_id").alias("original"), count("*").alias("n"))
    )
    duplicates = join_lookup(
        hashed_docs.select("doc_id", *_FINGERPRINT),
        fingerprints.where(col("n") > 1),
        _FINGERPRINT,
    )
    duplicates = materialize(
        duplicates.where(col("doc_id") != col("original")).select("doc_id", "original")
    )
    unique_docs = materialize(
        hashed_docs.where(is_eligible)
        .drop(*_FINGERPRINT)
        .join(duplicates, "doc_id", "left_anti")
    )

    groups = _find_candidate_groups(unique_docs, settings)
    release(unique_docs)
    cells = _assign_cells(groups, texts.where(col("text").isNotNull()))
    split_cells = materialize(_count_blocks(cells, settings).where(col("n_blocks") > 1))
    roots = compute_component_roots(
        _confirmed_links(_build_anchored_blocks(cells, split_cells), settings).union(
            duplicates
        )
    )
    if not split_cells.isEmpty():
        members = materialize(cells.join(split_cells, "cell"))
        unmatched = materialize(_find_unmatched_members(members, roots))
        if not unmatched.isEmpty():
            roots = compute_component_roots(
                _confirmed_links(
                    _build_unmatched_blocks(members, unmatched, settings), settings
                ).union(roots)
            )
        release(members, unmatched)
    release(groups, cells, duplicates)
    return hashed_docs.select("doc_id", "n_shingles"), roots.toDF("doc_id", "root")


def find_near_duplicate_components(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Group ``docs``, which must have ``doc_id`` and ``text``, into connected components of near duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    component) and ``kept`` (whether the document has that minimum id).

    A null text or a text without words has no shingles and matches nothing. Rows that share an id are
    treated as one document, with the matches of all their texts. A row with a null id matches nothing, has
    a null component and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    sizes, roots = _cluster_documents(docs, settings)
    component_id = coalesce("root", "doc_id")
    is_representative = component_id.eqNullSafe(col("doc_id"))
    with_root = sizes.join(roots, "doc_id", "left")
    return with_root.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_components` keeps, with all columns. Repeated rows appear once."""
    sizes, roots = _cluster_documents(docs, settings)
    duplicates = roots.where(col("doc_id") != col("root")).hint("shuffle_hash")
    deduplicated = pack_rows(
        docs, "doc_id", build_row_key("doc_id", "text").alias("key")
    ).join(duplicates, "doc_id", "left_anti")
    if not sizes.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        deduplicated = top_k_per_group(
            deduplicated, ["key"], [xxhash64(to_json("row"))], 1
        )
    return unpack_rows(deduplicated)
