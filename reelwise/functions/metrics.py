"""Error metrics and arithmetic on factor vectors."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, rint, sqrt, when

Candidate = TypeVar("Candidate")

# Compare scores at this many decimal places so that floating-point noise does not affect ordering.
DECIMALS = 9


def squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the squared difference between ``label`` and a prediction."""
    error = col("label") - (
        col(prediction) if isinstance(prediction, str) else prediction
    )
    return error * error


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error; null for empty input."""
    return sqrt(avg(squared_error(prediction)))


def compute_rmse(squared_error_sum: float, count: int) -> float | None:
    """Compute the RMSE from a sum of squared errors, or return None if ``count`` is 0."""
    return math.sqrt(max(squared_error_sum, 0.0) / count) if count else None


def select_best_candidate(errors: Mapping[Candidate, float | None]) -> Candidate:
    """Return the candidate with the lowest error. None ranks last, and ties go to the later candidate."""
    return min(
        reversed(list(errors)),
        key=lambda name: math.inf if errors[name] is None else errors[name],
    )


def floor_power_of_two(count_col: str) -> Column:
    """Round a positive count down to the nearest power of two."""
    return expr(f"shiftleft(1L, length(bin({count_col})) - 1)")


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to stay within whole-stage codegen."""
    return expr(
        " + ".join(["0D", *[f"{left}[{i}] * {right}[{i}]" for i in range(length)]])
    )


def round_score(score: Column) -> Column:
    """Scale and round a score into a sort key with `DECIMALS` decimal places of precision."""
    return rint(score * 10.0**DECIMALS)


def zero_if_negligible(value: Column, tolerance: float = 10.0**-DECIMALS) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to remove rounding noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
