"""Per-movie vectors that hold the state of a matrix factorisation between iterations.

If the catalogue fits within ``Limits.broadcast_bytes``, the state is a broadcast matrix. Otherwise
it is a DataFrame that is joined. Both representations share an interface, so a solver works with either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat, flatten, sort_array, struct

from reelwise.functions import arrays
from reelwise.limits import Limits
from reelwise.operators.partitioning import merge_shards
from reelwise.sources.folders import materialize, release

VECTOR_SCHEMA = "id bigint, vector array<double>"
BYTES_PER_NUMBER = 8

RowFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BroadcastVectors:
    """Vectors small enough to broadcast, stored as matrix rows sorted by movie id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> BroadcastVectors:
        """Build from a batch of ``(id, vector)`` rows in any order."""
        ids = batch["id"].to_numpy()
        order = np.argsort(ids)
        return cls(ids[order], arrays.lists_to_matrix(batch["vector"])[order])

    @property
    def width(self) -> int:
        """Dimension of each vector."""
        return self.matrix.shape[1]

    def select(self, ids: np.ndarray, columns: slice) -> np.ndarray:
        """Return a column slice of the vectors for the given movie ids."""
        return self.matrix[np.searchsorted(self.ids, ids), columns]

    def map(self, func: RowFunction) -> BroadcastVectors:
        """Transform the vectors with ``func``, which takes a matrix and must treat each row independently."""
        return BroadcastVectors(self.ids, func(self.matrix))

    def beside(self, other: BroadcastVectors) -> BroadcastVectors:
        """Concatenate each movie's vector with its vector in ``other``."""
        return BroadcastVectors(self.ids, np.hstack([self.matrix, other.matrix]))

    def inner(self, other: BroadcastVectors) -> np.ndarray:
        """Compute the inner products of these columns with those of ``other``, summed over movies."""
        return self.matrix.T @ other.matrix

    def settled(self, *superseded: MovieVectors) -> BroadcastVectors:
        """Return ``self``, since the vectors are already computed and no longer depend on their inputs."""
        return self

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vectors as an ``(id, vector)`` DataFrame."""
        batch = arrays.to_record_batch(id=self.ids, vector=self.matrix)
        return spark.createDataFrame(pa.table(batch), VECTOR_SCHEMA)


@dataclass(frozen=True)
class DistributedVectors:
    """Vectors too large to broadcast, held as a ``view`` over a DataFrame. Operations match `BroadcastVectors`.

    Transformations are lazy and only compose functions and query plans. Nothing is written until `settled` is
    called, and views of the same DataFrame are combined without a join.
    """

    rows: DataFrame
    row_width: int
    view: RowFunction = np.asarray

    @classmethod
    def side_by_side(cls, df: DataFrame, widths: list[int]) -> DistributedVectors:
        """Build from ``(rule, id, vector)`` rows, concatenating each id's vectors in ``rule`` order."""
        concatenated = flatten(
            sort_array(collect_list(struct("rule", "vector")))["vector"]
        ).alias("vector")
        return cls(
            df.groupBy("id").agg(concatenated) if len(widths) > 1 else df.drop("rule"),
            sum(widths),
        )

    @property
    def width(self) -> int:
        """Dimension of each vector."""
        return self.view(np.ones((1, self.row_width))).shape[1]

    def map(self, func: RowFunction) -> DistributedVectors:
        """Transform the vectors with ``func``, which takes a matrix and must treat each row independently."""
        view = self.view
        return DistributedVectors(
            self.rows, self.row_width, lambda rows: func(view(rows))
        )

    def beside(self, other: DistributedVectors) -> DistributedVectors:
        """Concatenate each movie's vector with its vector in ``other``."""
        left = self.view
        right = other.view
        left_width = self.row_width
        if other.rows is self.rows:
            return DistributedVectors(
                self.rows, left_width, lambda rows: np.hstack([left(rows), right(rows)])
            )
        joined = self.rows.join(other.rows.toDF("id", "other"), "id")
        joined = joined.select("id", concat("vector", "other").alias("vector"))
        width = left_width + other.row_width
        return DistributedVectors(
            joined,
            width,
            lambda rows: np.hstack(
                [left(rows[:, :left_width]), right(rows[:, left_width:])]
            ),
        )

    def inner(self, other: DistributedVectors) -> np.ndarray:
        """Compute the inner products of these columns with those of ``other``, summed over movies."""
        combined = self.beside(other)
        shape = (self.width, other.width)
        view = combined.view
        schema = "group bigint, products array<double>"

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            operands = (
                np.split(
                    view(arrays.lists_to_matrix(batch["vector"])), shape[:1], axis=1
                )
                for batch in batches
            )
            total = sum((left.T @ right for left, right in operands), np.zeros(shape))
            yield arrays.to_record_batch(
                group=[TaskContext.get().partitionId()], products=total.reshape(1, -1)
            )

        def sum_partials(
            group: int, partials: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            yield arrays.to_record_batch(
                group=[group],
                products=arrays.lists_to_matrix(partials["products"]).sum(axis=0)[None],
            )

        n_partitions = combined.rows.rdd.getNumPartitions()
        fan_in = Limits.of(self.rows.sparkSession).fan_in
        merged = merge_shards(
            combined.rows.mapInArrow(multiply_partition, schema),
            sum_partials,
            schema,
            1,
            n_partitions,
            down_to=fan_in,
        ).toArrow()
        return (
            arrays.lists_to_matrix(arrays.table_to_batch(merged)["products"])
            .sum(axis=0)
            .reshape(shape)
        )

    def settled(self, *superseded: MovieVectors) -> DistributedVectors:
        """Materialise the vectors as one table and release the tables backing the ``superseded`` vectors."""
        materialized = DistributedVectors(
            materialize(self.table(self.rows.sparkSession)), self.width
        )
        release(*(vectors.rows for vectors in superseded))
        return materialized

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vectors as an ``(id, vector)`` DataFrame."""
        view = self.view

        def apply_view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield arrays.to_record_batch(
                    id=batch["id"], vector=view(arrays.lists_to_matrix(batch["vector"]))
                )

        return (
            self.rows
            if view is np.asarray
            else self.rows.mapInArrow(apply_view, VECTOR_SCHEMA)
        )


MovieVectors = BroadcastVectors | DistributedVectors


def movie_vectors(
    df: DataFrame, n_movies: int, width: int, max_width: int
) -> MovieVectors:
    """Load ``(id, vector)`` rows as broadcast vectors if they fit at ``max_width``, else as distributed vectors."""
    df = df.toDF("id", "vector")
    if (
        n_movies * (max_width + 1) * BYTES_PER_NUMBER
        <= Limits.of(df.sparkSession).broadcast_bytes
    ):
        return BroadcastVectors.from_batch(arrays.table_to_batch(df.toArrow()))
    return DistributedVectors(materialize(df), width)
