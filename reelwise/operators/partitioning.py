"""Partitioning utilities that keep skewed keys from overloading a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from reelwise.functions.arrays import lengths, table_to_batch, split_batch_by
from reelwise.limits import Limits, get_parallelism, get_max_tasks, pieces
from reelwise.sources.folders import materialize

GroupFunction = Callable[..., Iterable[pa.RecordBatch]]

# A scan with no more tasks than this leaves most cores idle.
NARROW_SCAN_TASKS = 2

# Maximum number of keys to list in a pushdown predicate.
_MAX_PUSHDOWN_KEYS = 256


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of one or two file splits across all cores; return larger scans unchanged."""
    if df.rdd.getNumPartitions() > NARROW_SCAN_TASKS:
        return df
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to reduce idle time, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def join_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with hot keys to a computed lookup table with few rows per key.

    The lookup is materialized first, so Spark knows its actual size. A small one is then broadcast and
    the fact table is not shuffled. A large one is shuffled in a form whose skewed partitions adaptive
    query execution can split, which it cannot do directly above an aggregation.
    """
    return facts_df.join(materialize(lookup_df), on, how)


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys``, so that each key spans few Parquet pages when written."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a table written with `cluster_by_keys` to the integer ``key`` values in ``keys_df``, if there are few.

    A small key set is pushed down as a predicate, so Parquet skips pages without a match. With more
    keys the table is returned unfiltered; either way the caller still has to join.
    """
    values = [
        row[0]
        for row in keys_df.select(key).dropna().distinct().head(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_KEYS:
        return df
    # Use OR because Parquet's page index would use only the min and max of a long IN list.
    return df.where(
        " OR ".join([f"{key} = {int(value)}" for value in values] or ["false"])
    )


def top_k_per_group(
    df: DataFrame, group_by: list[str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def replicate(
    df: DataFrame, n_copies: int, index_column: str, at_most: Column | None = None
) -> DataFrame:
    """Replicate each row ``n_copies`` times, capped per row by ``at_most``, with a 0-based ``index_column``.

    Large fan-outs are done in stages separated by shuffles, so the few tasks that hold the original
    rows do not have to write every copy.
    """
    fan_out = Limits.of(df.sparkSession).fan_in
    df = df.withColumn(index_column, lit(0).cast("bigint"))
    n_created = 1
    while n_created < n_copies:
        if n_created > 1:
            df = df.repartition(get_max_tasks(df.sparkSession))
        end = lit(min(n_copies, n_created * fan_out))
        end = end if at_most is None else least(end, at_most)
        df = df.withColumn(
            index_column, explode(sequence(col(index_column), end - 1, lit(n_created)))
        )
        n_created *= fan_out
    return df


def _union_inputs(inputs: list[DataFrame]) -> tuple[DataFrame, list[dict[str, str]]]:
    """Return the union of the inputs, tagged by an ``input`` index, and each input's column-to-slot mapping.

    Missing array columns are filled with empty arrays, because Spark takes quadratic time to convert
    a long run of null arrays to Arrow.
    """
    fields_by_input = [
        [field for field in df.dtypes if field[0] != "group"] for df in inputs
    ]
    slots = {
        field: f"slot_{i}"
        for i, field in enumerate(dict.fromkeys(chain(*fields_by_input)))
    }

    def build_column_expr(field: tuple[str, str], is_present: bool) -> str:
        name, data_type = field
        default = "array()" if data_type.startswith("array") else "NULL"
        return f"`{name}`" if is_present else f"CAST({default} AS {data_type})"

    aligned_dfs = [
        df.selectExpr(
            "CAST(`group` AS bigint) AS `group`",
            f"{input_idx} AS input",
            *[
                f"{build_column_expr(field, field in fields)} AS {slot}"
                for field, slot in slots.items()
            ],
        )
        for input_idx, (df, fields) in enumerate(
            zip(inputs, fields_by_input, strict=True)
        )
    ]
    return reduce(lambda left, right: left.union(right), aligned_dfs), [
        {f[0]: slots[f] for f in fields} for fields in fields_by_input
    ]


def _extract_input(
    table: pa.Table, column_maps: list[dict[str, str]], input_idx: int
) -> pa.RecordBatch:
    """Extract one input's rows from a table built by `_union_inputs`, restoring the original column names."""
    projected = table.select(list(column_maps[input_idx].values())).rename_columns(
        list(column_maps[input_idx])
    )
    return table_to_batch(
        projected.filter(table["input"].to_numpy() == input_idx)
        if len(column_maps) > 1
        else projected
    )


def _partition_by_task(df: DataFrame, n_groups: int) -> DataFrame:
    """Assign groups to partitions round-robin, recording the partition id in ``task``."""
    n_tasks = min(n_groups, get_max_tasks(df.sparkSession))
    return df.withColumn(
        "task", expr(f"CAST(`group` % {n_tasks} AS int)")
    ).repartitionById(n_tasks, "task")


def stream_groups(
    func: GroupFunction, schema: str, n_groups: int, df: DataFrame
) -> DataFrame:
    """Apply ``func`` to each ``group`` (an integer below ``n_groups``) without loading the whole group into memory.

    ``func(group, batches)`` receives an iterator of Arrow batches and yields batches. Groups are
    assigned to tasks round-robin: they are small but compute-heavy, so hash partitioning or
    coalescing by size would leave cores idle.
    """

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from func(key[1].as_py(), batches)

    return (
        _partition_by_task(df, n_groups)
        .groupBy("task", "group")
        .applyInArrow(process_group, schema)
    )


def in_pieces(
    batches: Iterable[pa.RecordBatch], list_columns: list[str], n_elements: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows within a task so that each batch has about ``n_elements`` elements across ``list_columns``."""
    buffered, n_seen = [], 0
    for batch in batches:
        end_offsets = n_seen + np.cumsum(
            sum(lengths(batch[name]) for name in list_columns)
        )
        start = 0
        for stop in (
            np.flatnonzero(
                np.diff(end_offsets // n_elements, prepend=n_seen // n_elements)
            )
            + 1
        ):
            yield table_to_batch(
                pa.Table.from_batches([*buffered, batch.slice(start, stop - start)])
            )
            buffered, start = [], stop
        if start < batch.num_rows:
            buffered.append(batch.slice(start))
        n_seen = end_offsets.max(initial=n_seen)
    if buffered:
        yield table_to_batch(pa.Table.from_batches(buffered))


def apply_to_groups(
    func: GroupFunction, schema: str, n_groups: int, **inputs: DataFrame
) -> DataFrame:
    """Cogroup any number of inputs on their ``group`` column, assigning groups to tasks as in `stream_groups`.

    ``func(group, **batches)`` receives one Arrow batch per input and yields batches.
    """
    (union_df, column_maps), names = _union_inputs(list(inputs.values())), list(inputs)

    def process_group(
        group: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        yield from func(
            group,
            **{
                name: _extract_input(table, column_maps, i)
                for i, name in enumerate(names)
            },
        )

    return stream_groups(process_group, schema, n_groups, union_df)


def stream_cogroups(
    func: GroupFunction,
    schema: str,
    n_groups: int,
    streamed: DataFrame,
    **held: DataFrame,
) -> DataFrame:
    """Cogroup like `apply_to_groups`, with an extra input whose groups are never fully loaded into memory.

    ``func(group, batches, **held)`` receives an iterator over the ``streamed`` batches and one batch for each other
    input. It is not called for groups with no streamed rows.
    """
    (union_df, column_maps), names = _union_inputs([*held.values(), streamed]), list(
        held
    )

    def process_group(
        group: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterable[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if batch["input"][-1].as_py() == len(names):
                table = pa.Table.from_batches(buffered)
                held_batches = {
                    name: _extract_input(table, column_maps, i)
                    for i, name in enumerate(names)
                }
                streamed_batches = (
                    _extract_input(pa.Table.from_batches([b]), column_maps, len(names))
                    for b in chain([batch], batches)
                )
                return func(group, streamed_batches, **held_batches)
        return ()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in split_batch_by(batch, "group")
        )
        for group, group_batches in groupby(
            chunks, key=lambda chunk: chunk["group"][0].as_py()
        ):
            yield from process_group(group, group_batches)

    return (
        _partition_by_task(union_df, n_groups)
        .sortWithinPartitions("group", "input")
        .mapInArrow(process_partition, schema)
    )


def merge_shards(
    partials_df: DataFrame,
    merge_func: GroupFunction,
    schema: str,
    n_keys: int,
    n_shards: int,
    down_to: int = 1,
    streamed: bool = False,
) -> DataFrame:
    """Tree-reduce per-shard partial results until at most ``down_to`` remain for each key.

    Rows carry ``group = shard * n_keys + key``. ``merge_func(group, partials)`` receives the results of
    at most ``fan_in`` shards, as one batch or, if ``streamed``, as an iterator of batches. It yields
    rows with the same schema for that group.
    """
    fan_in = Limits.of(partials_df.sparkSession).fan_in
    while n_shards > down_to:
        n_shards = pieces(n_shards, fan_in)
        regrouped_df = partials_df.withColumn(
            "group", col("group") % (n_shards * n_keys)
        )
        if streamed:
            partials_df = stream_groups(
                merge_func, schema, n_shards * n_keys, regrouped_df
            )
        else:
            partials_df = apply_to_groups(
                merge_func, schema, n_shards * n_keys, partials=regrouped_df
            )
    return partials_df
