"""Format conversations with any chat template and locate each turn's span in the output.

The template is treated as a black-box function from turns to text. It is applied to each successive prefix of
a conversation, and the text appended at each step is that turn's span. If an output does not start with the
previous one, the template rewrites history, for example by stripping earlier reasoning or moving the system
prompt. Such examples are flagged because a model trained on them never sees the earlier turns as it
generated them. Their text spans are located in the final output instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.llm import chat_template
from reelwise.llm.chat_template import Turn
from reelwise.operators.partitioning import join_lookup
from reelwise.sources.folders import materialize

Template = Callable[[Sequence[Turn]], str]

_ROWS_PER_BATCH = 256
_EXAMPLE_SCHEMA = """
    conv_id bigint, section bigint, part int, text string, rewrites_history boolean,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>
"""
_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_examples bigint, rewrites_history boolean
"""


def _find_text_span(
    template: Template, turns: list[Turn], index: int, rendered: str
) -> tuple[int | None, int | None]:
    """Find the span of one turn's text in ``rendered`` by re-rendering with a sentinel in its place.

    Returns ``(None, None)`` if the template drops or repeats that text, or if the surrounding output depends on it.
    """
    sentinel = next(
        candidate
        for candidate in (f"\ue000{i}\ue001" for i in count())
        if candidate not in rendered
    )
    parts = template(
        [*turns[:index], (turns[index][0], sentinel), *turns[index + 1 :]]
    ).split(sentinel)
    start = len(parts[0])
    end = len(rendered) - len(parts[-1])
    if (
        len(parts) == 2
        and start <= end
        and rendered.startswith(parts[0])
        and rendered.endswith(parts[1])
    ):
        return start, end
    return None, None


def _render_appended_turns(
    template: Template, turns: list[Turn], start: int
) -> tuple[str, list[tuple]] | None:
    """Return the text appended by ``turns[start:]`` and their spans in it, or None if history is rewritten."""
    previous = template(turns[:start]) if start else ""
    spans = []
    context_length = len(previous)
    for index in range(start, len(turns)):
        prefix = turns[: index + 1]
        current = template(prefix)
        if not current.startswith(previous):
            return None
        span = (
            len(previous),
            len(current),
            *_find_text_span(template, prefix, index, current),
        )
        spans.append(
            tuple(
                None if offset is None else max(offset - context_length, 0)
                for offset in span
            )
        )
        previous = current
    return previous[context_length:], spans


def locate_turns(
    template: Template, turns: list[Turn]
) -> tuple[str, bool, list[tuple]]:
    """Return the rendered text, whether history was rewritten, and each turn's ``(start, end, text_start, text_end)``.

    If history was rewritten, each turn's span equals its text span.
    """
    if appended := _render_appended_turns(template, turns, 0):
        return appended[0], False, appended[1]
    rendered = template(turns)
    return (
        rendered,
        True,
        [
            2 * _find_text_span(template, turns, index, rendered)
            for index in range(len(turns))
        ],
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through ``func``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = iter(func(row for chunk in chunks for row in chunk.to_pylist()))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def _split_into_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn of a long conversation to a ``section`` and replicate it to later ones with ``is_context`` set.

    A section is a range of turn numbers containing ``max_turns`` turns on average.
    """
    turn = col("turn").cast("double")
    stats = turns.groupBy("key").agg(
        F.count("*").alias("n"), F.min(turn).alias("low"), F.max(turn).alias("high")
    )
    joined = join_lookup(turns, stats.where(col("n") > max_turns), "key")
    position = least(
        (turn - col("low")) * col("n") / (col("high") - col("low") + 1), col("n")
    )
    turn_section = floor(position / max_turns)
    last_section = floor(col("n") / max_turns)
    sections = joined.withColumn(
        "section", explode(sequence(turn_section, last_section))
    )
    return sections.withColumn("is_context", col("section") > turn_section)


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 64,
) -> DataFrame:
    """Render the rows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as training examples.

    A conversation of up to ``max_turns`` rows produces one example. Longer ones are split into several, which
    separate tasks render with all earlier turns as context. Each contains only the text it appends, so
    concatenating them in ``section`` and ``part`` order gives the full rendering. That does not hold when the
    template rewrites history, so such a conversation produces one example regardless of length. Every prefix
    is rendered, so the cost is quadratic in conversation length.

    Each example has ``text``, ``rewrites_history`` and ``turns``. Each turn has a ``role``, a span
    (``start``, ``end``), a text span (``text_start``, ``text_end``) and a ``loss`` flag indicating whether
    its text is included in the loss mask. Spans are end-exclusive and measured in code points.

    Rows are ordered by ``turn`` (nulls last), then by role and text, and are not deduplicated. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """

    def annotate_turns(messages: list[Turn], spans: list[tuple]) -> list[tuple]:
        return [
            (role, *span, role in loss_roles and span[2] is not None)
            for (role, _), span in zip(messages, spans, strict=True)
        ]

    def render_parts(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            group = list(group)
            messages = [(row["role"], row["text"]) for row in group]
            n_context = sum(row["is_context"] for row in group)
            for part, start in enumerate(range(n_context, len(messages), max_turns)):
                prefix = messages[: start + max_turns]
                if appended := _render_appended_turns(template, prefix, start):
                    yield conv_id, section, part, appended[0], False, annotate_turns(
                        prefix[start:], appended[1]
                    )
                else:
                    yield conv_id, section, part, None, True, []

    def render_full(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            messages = [(row["role"], row["text"]) for row in group]
            text, rewrites_history, spans = locate_turns(template, messages)
            yield conv_id, 0, 0, text, rewrites_history, annotate_turns(messages, spans)

    def partition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(*keys).sortWithinPartitions(
            *keys, asc_nulls_last("turn"), "role", "text"
        )

    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    keyed = turns.select(
        col("conv_id").cast("bigint"), "turn", *filled_cols
    ).withColumn("key", struct("conv_id"))
    sections = partition_and_sort(
        _split_into_sections(keyed, max_turns), "conv_id", "section"
    )
    parts = _map_partitions(
        sections.select("conv_id", "section", "is_context", "role", "text"),
        render_parts,
        _EXAMPLE_SCHEMA,
    )
    parts = materialize(parts).withColumn("key", struct("conv_id"))
    rewrite_flags = parts.groupBy("key").agg(
        bool_or("rewrites_history").alias("rewritten")
    )
    split_keys = materialize(rewrite_flags.where(~col("rewritten")).select("key"))
    unsplit = partition_and_sort(
        keyed.join(split_keys, "key", "left_anti"), "conv_id"
    ).select("conv_id", "role", "text")
    return _map_partitions(unsplit, render_full, _EXAMPLE_SCHEMA).unionByName(
        parts.join(split_keys, "key", "left_semi").drop("key")
    )


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Parse examples rendered with the default template and hash each conversation for comparison with its source.

    ``turns_sha256`` covers the role and text of every parsed turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover all text in the loss mask, after unescaping. SHA-256 is sequential,
    so one task streams all examples of a conversation, holding only a few in memory at a time.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = n_examples = n_rewritten = 0
            for example in group:
                for role, text in chat_template.parse(example["text"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for turn in filter(itemgetter("loss"), example["turns"]):
                    loss_text = chat_template.unescape(
                        example["text"][turn["text_start"] : turn["text_end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
                n_chars += len(example["text"])
                n_examples += 1
                n_rewritten += example["rewrites_history"]
            digest_fields = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
            )
            yield conv_id, *digest_fields, n_chars, n_examples, n_rewritten > 0

    sorted_examples = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_partitions(sorted_examples, compute_digests, _DIGEST_SCHEMA)
