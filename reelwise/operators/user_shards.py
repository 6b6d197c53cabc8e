"""Cached, user-partitioned ratings for iterative solvers.

Ratings are shuffled once into shards by user and then cached. Each pass sends the movie vectors to the
shards, computes the user vectors locally, and returns one partial sum per task and movie, so popular
movies cause no skew. A user with too many ratings for one shard is split across all shards, and their
partial sums are aggregated like a movie's before each pass. Vectors are broadcast if they fit. Otherwise
each vector is shuffled to the shards that need it, without reshuffling the shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reelwise.functions import arrays
from reelwise.functions.randomness import hash_bucket
from reelwise.limits import Limits, get_parallelism, get_max_tasks, pieces
from reelwise.operators.matrix import RatingMatrix
from reelwise.operators.movie_vectors import (
    BYTES_PER_NUMBER,
    DistributedVectors,
    MovieVectors,
    BroadcastVectors,
)
from reelwise.operators.partitioning import apply_to_groups, replicate
from reelwise.operators.shard import (
    PACKED_SCHEMA,
    UpdateInputs,
    UpdateRule,
    Shard,
    ShardContext,
    get_rule_slices,
    pack,
)
from reelwise.operators.vector_sums import PARTIAL_SCHEMA, VectorSums, sum_partials
from reelwise.sources.folders import materialize, release

# Partial sums are aggregated on the driver, skipping the shuffle, if their total size is at most this
# fraction of the broadcast limit.
_DIRECT_SUM_SHARE = 0.25

# A task combines its shards map-side if the running totals fit within this multiple of the broadcast limit.
_COMBINE_HEADROOM = 3

_MIN_STACKS = 2
_SHARDS_PER_STACK = 64
_RULES_PER_LANE = 16

Batches = Iterable[pa.RecordBatch]


class UserShards:
    """Context manager that caches a rating matrix as shards partitioned by user.

    Shards are small, and each task processes its set of shards (a *stack*) sequentially, so task memory
    does not grow with the number of ratings.

    A pass can apply several update rules, such as one per model in a grid search. When there are fewer
    shards than cores, each shard is replicated and the rules are divided among the replicas (*lanes*).
    Large grids always use lanes, because a task holds and shuffles the sums for each of its rules.

    Args:
        matrix: The rating matrix to shard.
        part: A small integer per rating, such as its fold, that rules can use to hold ratings out.
        n_rules: Number of rules in a typical pass.
    """

    def __init__(
        self, matrix: RatingMatrix, part: Column | None = None, n_rules: int = 1
    ):
        self._matrix = matrix
        self._limits = Limits.of(matrix.spark)
        min_shards = pieces(matrix.n_ratings, self._limits.ratings_per_piece)
        n_cores = get_parallelism(matrix.spark)
        stacks_per_wave = max(
            min(min_shards, n_cores // pieces(n_rules, _RULES_PER_LANE)),
            n_cores // n_rules,
            _MIN_STACKS,
        )
        self._n_lanes = min(n_rules, max(1, n_cores // stacks_per_wave))
        n_waves = min(
            pieces(min_shards, stacks_per_wave * _SHARDS_PER_STACK),
            get_max_tasks(matrix.spark) // (stacks_per_wave * self._n_lanes),
        )
        self._n_stacks = stacks_per_wave * n_waves
        self._n_shards = self._n_stacks * pieces(min_shards, self._n_stacks)
        self._n_tasks = self._n_stacks * self._n_lanes

        ratings, is_split = matrix.ratings, lit(False)
        if matrix.n_oversized_users:
            ratings = ratings.join(matrix.oversized_users, "user_id", "left")
            is_split = col("n_ratings").isNotNull()
        self._ratings = ratings.select(
            hash_bucket(
                self._n_shards, "user_id", when(is_split, col("movie_id"))
            ).alias("group"),
            *matrix.ratings.columns,
            is_split.alias("is_split"),
            (lit(0) if part is None else part).alias("part"),
        )
        packed = apply_to_groups(
            pack, PACKED_SCHEMA, self._n_shards, ratings=self._ratings
        )
        self._shards = self._placed(self._in_every_lane(packed))

    def __enter__(self) -> UserShards:
        # If an executor is lost, its cached shards are recomputed from the materialized ratings. Spark shares
        # one cache entry among identical plans, so the tag stops two fits from unpersisting each other's shards.
        self._shards = self._shards.withColumn("tag", lit(uuid.uuid4().hex)).persist()
        return self

    def __exit__(self, *_) -> None:
        self._shards.unpersist()
        if "_routes" in vars(self):
            release(self._routes)

    def step(self, movies: MovieVectors, rules: Sequence[UpdateRule]) -> MovieVectors:
        """Run one iteration and return the updated movie vectors.

        Each rule computes user vectors from its columns of ``movies``, then movie vectors from the user vectors.
        Call ``settled`` on the result, or on vectors derived from it, before leaving the ``with`` block.
        """
        split_users = self._split_users(movies, rules)
        return self._solve(
            movies,
            split_users,
            rules,
            ShardContext.movie_evidence,
            self._matrix.n_movies,
        )

    def user_vectors(self, movies: MovieVectors, rule: UpdateRule) -> DataFrame:
        """Apply ``rule`` to the movie vectors and return materialized ``(user_id, vector)`` rows."""

        def compute_unsplit_vectors(context: ShardContext) -> Batches:
            unsplit = np.delete(
                np.arange(len(context.shard.user_ids)), context.shard.split_users
            )
            yield arrays.to_record_batch(
                user_id=context.shard.user_ids[unsplit],
                vector=context.user_vectors()[unsplit],
            )

        split_users = self._split_users(movies, [rule])
        with self._visit(
            movies,
            split_users,
            [rule],
            compute_unsplit_vectors,
            "user_id bigint, vector array<double>",
        ) as users:
            return materialize(
                users.union(split_users.table(self._matrix.spark))
                if split_users
                else users
            )

    def measure(
        self,
        movies: MovieVectors,
        rules: Sequence[UpdateRule],
        shard_fn: Callable[[ShardContext], Batches],
        schema: str,
    ) -> DataFrame:
        """Run ``shard_fn`` for every shard and rule, and return the materialized output."""
        with self._visit(
            movies, self._split_users(movies, rules), rules, shard_fn, schema
        ) as result_df:
            return materialize(result_df)

    def _in_every_lane(self, df: DataFrame) -> DataFrame:
        """Replicate rows keyed by shard to every lane, setting ``group`` to ``shard * n_lanes + lane``."""
        group = col("group") * self._n_lanes + col("lane")
        return (
            replicate(df, self._n_lanes, "lane").withColumn("group", group).drop("lane")
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Repartition by group so that shards are co-partitioned with the vectors routed to them."""
        task = (col("group") % self._n_tasks).cast("int")
        return df.withColumn("task", task).repartitionById(self._n_tasks, "task")

    @cached_property
    def _routes(self) -> DataFrame:
        """Routing table of ``(group, is_user, id)`` for every movie and split user whose vector a group needs."""
        movies = self._ratings.select(
            "group", lit(False).alias("is_user"), col("movie_id").alias("id")
        )
        users = self._ratings.where("is_split").select("group", lit(True), "user_id")
        return materialize(self._in_every_lane(movies.union(users).distinct()))

    def _routed(self, vectors: MovieVectors, of_users: bool) -> DataFrame:
        return self._routes.where(col("is_user") == of_users).join(
            vectors.table(self._matrix.spark), "id"
        )

    @contextmanager
    def _visit(
        self,
        movies: MovieVectors,
        split_users: MovieVectors | None,
        rules: Sequence[UpdateRule],
        shard_fn: Callable[[ShardContext], Iterable],
        schema: str,
        combine: Callable[[Iterable], Batches] = iter,
    ) -> Iterator[DataFrame]:
        """Send vectors to the shards by broadcast or join, and run ``shard_fn`` for every shard and rule.

        The result must be consumed inside the ``with`` block, because any broadcast is destroyed on exit.
        When broadcasting, ``combine`` turns everything ``shard_fn`` yields in a task into that task's output rows.
        """
        n_lanes = self._n_lanes
        rule_slices = get_rule_slices(rules)

        def process_shard(
            group: int,
            row: pa.RecordBatch,
            movies: BroadcastVectors,
            users: BroadcastVectors | None = None,
        ) -> Batches:
            shard = Shard(group // n_lanes, row)
            for rule_index in np.array_split(np.arange(len(rules)), n_lanes)[
                group % n_lanes
            ].tolist():
                user_factors = (
                    users.select(
                        shard.user_ids[shard.split_users], rule_slices[rule_index]
                    )
                    if users
                    else None
                )
                movie_factors = movies.select(shard.movie_ids, rule_slices[rule_index])
                yield from shard_fn(
                    ShardContext(
                        shard,
                        rule_index,
                        rules[rule_index],
                        movie_factors,
                        user_factors,
                    )
                )

        def process_cogroup(shard: pa.Table, routed_vectors: pa.Table) -> pa.Table:
            is_user = routed_vectors["is_user"].to_numpy()
            vector_batches = [
                arrays.table_to_batch(routed_vectors.filter(mask))
                for mask in (~is_user, is_user)
                if mask.any()
            ]
            vectors = map(BroadcastVectors.from_batch, vector_batches)
            output_batches = list(
                process_shard(
                    shard["group"][0].as_py(), arrays.table_to_batch(shard), *vectors
                )
            )
            return (
                pa.Table.from_batches(output_batches)
                if output_batches
                else pa.table({})
            )

        vector_sets = [movies, split_users] if split_users else [movies]
        if any(isinstance(vectors, DistributedVectors) for vectors in vector_sets):
            routed_dfs = [
                self._routed(vectors, of_users=vectors is split_users)
                for vectors in vector_sets
            ]
            grouped_vectors = self._placed(reduce(DataFrame.union, routed_dfs)).groupBy(
                "task", "group"
            )
            yield self._shards.groupBy("task", "group").cogroup(
                grouped_vectors
            ).applyInArrow(process_cogroup, schema)
            return

        broadcast = self._matrix.spark.sparkContext.broadcast(
            [(vectors.ids, vectors.matrix) for vectors in vector_sets]
        )

        def process_partition(batches: Batches) -> Batches:
            for batch in batches:
                for i, group in enumerate(batch["group"].to_pylist()):
                    yield from process_shard(
                        group,
                        batch.slice(i, 1),
                        *(BroadcastVectors(*fields) for fields in broadcast.value),
                    )

        try:
            yield self._shards.mapInArrow(
                lambda batches: combine(process_partition(batches)), schema
            )
        finally:
            broadcast.destroy()

    def _split_users(
        self, movies: MovieVectors, rules: Sequence[UpdateRule]
    ) -> MovieVectors | None:
        """Compute the vectors of users split across shards, or return None if there are no such users."""
        n_users = self._matrix.n_oversized_users
        return (
            self._solve(movies, None, rules, ShardContext.split_user_evidence, n_users)
            if n_users
            else None
        )

    def _solve(
        self,
        movies: MovieVectors,
        split_users: MovieVectors | None,
        rules: Sequence[UpdateRule],
        get_inputs: Callable[[ShardContext], UpdateInputs],
        n_ids: int,
    ) -> MovieVectors:
        """Aggregate the update inputs from all shards and solve for the vectors of ``n_ids`` ids."""
        limits, n_stacks = self._limits, self._n_stacks
        rule_cells = n_ids * max(rule.sum_width for rule in rules)
        rule_bytes = rule_cells * BYTES_PER_NUMBER
        fits_in_memory = (
            rule_bytes * pieces(len(rules), self._n_lanes)
            <= _COMBINE_HEADROOM * limits.broadcast_bytes
        )
        use_join = isinstance(movies, DistributedVectors) or isinstance(
            split_users, DistributedVectors
        )
        use_combiner = self._n_shards > n_stacks and fits_in_memory and not use_join
        shard_cells = min(
            rule_cells, limits.ratings_per_piece * max(rule.width + 1 for rule in rules)
        )
        n_partials, partial_cells = (
            (n_stacks, rule_cells) if use_combiner else (self._n_shards, shard_cells)
        )

        can_broadcast = (
            isinstance(movies, BroadcastVectors) and n_ids <= self._matrix.n_movies
        )
        is_single_tile = len(rules) == 1 and rule_cells <= limits.tile_cells
        sum_on_driver = (
            can_broadcast
            and is_single_tile
            and n_partials * rule_bytes <= _DIRECT_SUM_SHARE * limits.broadcast_bytes
        )
        # A merge holds all of a block's partial sums in memory, so a higher fan-in means fewer ids per block.
        merged_cells = max(rule_cells, min(n_partials, limits.fan_in) * partial_cells)
        sums = VectorSums(
            rules,
            1 if sum_on_driver else pieces(merged_cells, limits.tile_cells),
            limits,
        )

        def compute_partials(context: ShardContext) -> Batches:
            return sums.partial(
                context.shard.number, context.index, get_inputs(context)
            )

        def key_by_stack(
            context: ShardContext,
        ) -> Iterator[tuple[int, int, UpdateInputs]]:
            yield context.shard.number % n_stacks, context.index, get_inputs(context)

        shard_fn, combine = (
            (key_by_stack, sums.combine) if use_combiner else (compute_partials, iter)
        )
        with self._visit(
            movies, split_users, rules, shard_fn, PARTIAL_SCHEMA, combine
        ) as partials:
            if sum_on_driver:
                totals = sum_partials(
                    rules[0], arrays.table_to_batch(partials.toArrow())
                )
                return BroadcastVectors.from_batch(sums.solved(0, *totals))
            if can_broadcast:
                return sums.reduce_to_matrix(partials, n_partials, self._n_tasks)
            solved_df = sums.reduce(partials, n_partials, self._n_tasks)
            distributed_vectors = DistributedVectors.side_by_side(
                solved_df, [rule.width for rule in rules]
            )
            return (
                distributed_vectors
                if isinstance(movies, DistributedVectors)
                else distributed_vectors.settled()
            )
