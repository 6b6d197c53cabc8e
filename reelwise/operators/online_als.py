"""Incremental updates to a latent-factor model, at a cost proportional to the rating changes.

A movie's factors solve normal equations that are sums over its raters. Storing those sums allows a
user's old ratings and factors to be replaced without reading any other user's data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from reelwise.functions import arrays
from reelwise.operators.als import MOVIE_FACTOR_SCHEMA, AlsSettings, Ridge

EQUATION_SCHEMA = "movie_id bigint, term int, total double"


def equations(
    ratings_df: DataFrame, user_factors_df: DataFrame, rank: int
) -> DataFrame:
    """Compute each movie's normal equations from the given ratings, one row per movie and ``term``.

    Terms are numbered in the order that `Ridge` expects.
    """
    term_exprs = [
        *[
            f"sum(factors[{i}] * factors[{j}])"
            for i, j in combinations_with_replacement(range(rank), 2)
        ],
        *[f"sum(factors[{i}] * label)" for i in range(rank)],
        "double(count(*))",
    ]
    sums_df = (
        ratings_df.join(user_factors_df, "user_id")
        .groupBy("movie_id")
        .agg(expr(f"array({', '.join(term_exprs)}) AS sums"))
    )
    return sums_df.select("movie_id", posexplode("sums").alias("term", "total"))


def compute_equation_deltas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the deltas (``new_df`` minus ``old_df``) to add to the stored `equations`."""
    signed_terms_df = new_df.unionByName(old_df.withColumn("total", -col("total")))
    return signed_terms_df.groupBy("movie_id", "term").agg(
        F.sum("total").alias("total")
    )


def solve(terms_df: DataFrame, settings: AlsSettings) -> DataFrame:
    """Solve fully aggregated `equations` for the movie factors."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solutions = Ridge(settings.rank, settings.regularization).solve(
                arrays.lists_to_matrix(batch["sums"])
            )
            n_ratings = solutions[:, -1].astype(np.int64)
            yield arrays.to_record_batch(
                movie_id=batch["movie_id"],
                n_ratings=n_ratings,
                factors=solutions[:, :-1],
            )

    sorted_terms = sort_array(collect_list(struct("term", "total")))
    return (
        terms_df.groupBy("movie_id")
        .agg(sorted_terms["total"].alias("sums"))
        .mapInArrow(solve_batches, MOVIE_FACTOR_SCHEMA)
    )
