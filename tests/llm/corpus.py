"""Synthetic documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.llm.tables import SCHEMAS
from reelwise.sources.reports import create_literal_table

# Syllables of two synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta to mi mo na nu ra".split(),
    "bb": "sch ber ung ver lich keit pf ö ü ß".split(),
}

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "two Words",
    "no break here",
    "😀 é É \x00 ▁",
]


def generate_text(
    seed: int, n_words: int, lang: str = "aa", words_per_line: int = 12
) -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    texts: dict | list,
    lang: str | None = "aa",
    source: str | None = "s",
) -> DataFrame:
    """Create a documents DataFrame from ``{doc_id: text}`` or a list of ``(doc_id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return create_literal_table(
        spark,
        [(i, text, lang, source, len(text or "")) for i, text in pairs],
        SCHEMAS["documents"],
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    default_names = [
        "row",
        "key",
        "kept",
        "count",
        "block",
        "score",
        "place",
        "new_text",
        "a.b",
    ]
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in dict.fromkeys([*default_names, *extra_names])
        ],
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def find_connected_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component, using all-pairs Jaccard similarity."""
    sets = {i: shingles(text, shingle_size) for i, text in texts.items()}
    groups = {i: {i} for i in texts}
    for a, b in combinations(texts, 2):
        if (
            groups[a] is not groups[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {i: min(group) for i, group in groups.items()}


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``source``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{Path(source) / table}.parquet'"
        )
    return pa.table(connection.sql(sql))
