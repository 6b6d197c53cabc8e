"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, when, xxhash64


def pack_rows(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, and select ``extra_columns`` alongside it."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_rows(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the columns packed by `pack_rows`.

    If given, ``text`` replaces the original text, and ``n_chars`` is recomputed where the text changed.
    """
    if text is None:
        return df.select("row.*")
    row, new_text = col("row"), col("new_text")
    n_chars = when(new_text.eqNullSafe(row["text"]), row["n_chars"]).otherwise(
        length(new_text)
    )
    replacements = {"text": new_text, "n_chars": n_chars}
    column_names = df.schema["row"].dataType.names
    return df.select(row, text.alias("new_text")).select(
        [replacements.get(c, row[c]).alias(c) for c in column_names]
    )


def build_row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    hash_inputs = [
        expr for name in content_columns for expr in (col(name), col(name).isNull())
    ]
    return struct(col(id_column).alias("id"), xxhash64(*hash_inputs).alias("content"))
