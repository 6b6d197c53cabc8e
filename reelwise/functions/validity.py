"""Data integrity rules for ratings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

RATING_COLUMNS = ("user_id", "movie_id", "label", "rated_at")

# Labels are star ratings; 0 is a valid rating.
LABELS = range(0, 6)


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def has_null() -> Column:
    """Check whether any rating column is null. Null values violate only this rule."""
    return reduce(operator.or_, [col(name).isNull() for name in RATING_COLUMNS])


def bad_label() -> Column:
    """Check whether the label is out of range."""
    return _null_as_false(~col("label").between(LABELS[0], LABELS[-1]))


def bad_time() -> Column:
    """Check whether the rating timestamp is before 1970."""
    return _null_as_false(col("rated_at") < 0)


def bad_id() -> Column:
    """Check whether either id is below 1. Such rows have no matrix index, but do not mark the table as corrupt."""
    return _null_as_false((col("user_id") < 1) | (col("movie_id") < 1))


def is_corrupt() -> Column:
    """Check whether the row fails the integrity check."""
    return has_null() | bad_label() | bad_time()


def is_valid() -> Column:
    """Check whether the row passes all rules. Uses plain comparisons to allow Parquet predicate pushdown."""
    return (
        (col("user_id") >= 1)
        & (col("movie_id") >= 1)
        & col("label").between(LABELS[0], LABELS[-1])
        & (col("rated_at") >= 0)
    )


def fault() -> Column:
    """Return the name of the first rule a row violates, or null for a valid row."""
    return (
        when(has_null(), "null_field")
        .when(bad_label(), "bad_label")
        .when(bad_time(), "bad_time")
        .when(bad_id(), "bad_id")
    )
