"""Conversion of the utility matrix to MLlib sparse vectors, whose indices must be consecutive 32-bit integers."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from reelwise.operators.matrix import VECTOR_BLOCK
from reelwise.operators.partitioning import cluster_by_keys
from reelwise.sources.folders import materialize, new_scratch_path
from reelwise.sources.reports import create_literal_table

# monotonically_increasing_id stores the per-partition row number in this many low bits, and the partition id above.
_ROW_BITS = 33
_SPARSE_VECTOR_TYPE = 0


def assign_positions(ids: DataFrame) -> DataFrame:
    """Assign consecutive zero-based positions to distinct ids in ascending order, returning ``(id, position)``.

    Each range partition is numbered in its own task, and only the partition sizes are collected to the driver.
    """
    numbered = materialize(
        cluster_by_keys(ids.toDF("id"), "id").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    numbered = numbered.withColumn("range", shiftright("number", _ROW_BITS))
    partition_sizes = sorted(numbered.groupBy("range").count().collect())
    *offsets, n_ids = accumulate((size for _, size in partition_sizes), initial=0)
    if n_ids >= 2**31:
        raise OverflowError(f"{n_ids} ids are more than a vector can index")
    partition_offsets = zip(
        (partition_id for partition_id, _ in partition_sizes), offsets, strict=True
    )
    position = (
        (col("first") + col("number") % 2**_ROW_BITS).cast("int").alias("position")
    )
    offset_lookup = create_literal_table(
        ids.sparkSession, partition_offsets, "range bigint, first bigint"
    )
    return numbered.join(offset_lookup, "range").select("id", position)


def build_sparse_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Build ``(id, position, features)`` vectors from one ``(id, position, index, label)`` row per stored entry.

    A long vector's blocks are sorted in parallel, so only the final concatenation runs in a single task.
    """
    entry = struct("index", col("label").cast("double").alias("label"))
    block = floor(col("index") / VECTOR_BLOCK).alias("block")
    blocks = df.groupBy("id", "position", block).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    entries = flatten(
        sort_array(collect_list(struct("block", "entries")))["entries"]
    ).alias("entries")
    fields = (
        lit(_SPARSE_VECTOR_TYPE),
        lit(dimension),
        col("entries.index"),
        col("entries.label"),
    )
    vector_struct = (
        struct(*fields).cast(VectorUDT.sqlType().simpleString()).alias("features")
    )
    vectors = (
        blocks.groupBy("id", "position")
        .agg(entries)
        .select("id", "position", vector_struct)
    )

    # No built-in function creates a sparse vector, so write the underlying struct and read it back as VectorUDT.
    vectors.write.parquet(path := new_scratch_path(df.sparkSession))
    schema = StructType(
        [
            vectors.schema["id"],
            vectors.schema["position"],
            StructField("features", VectorUDT()),
        ]
    )
    return df.sparkSession.read.schema(schema).parquet(path)


def unpack_sparse_vectors(vectors: DataFrame) -> DataFrame:
    """Unpack the ``features`` column from `build_sparse_vectors` into ``dimension``, ``indices`` and ``labels``."""
    aliases = {"size": "dimension", "indices": "indices", "values": "labels"}
    return vectors.select(
        "id",
        "position",
        *[unwrap_udt("features")[field].alias(name) for field, name in aliases.items()],
    )
