"""Assign ratings and users to train, validation and test splits.

A row's split depends only on its ids, so it is deterministic and needs no shuffle. Without a
``seed``, it uses a fixed formula that any SQL engine can reproduce. Each seed gives an
independent random split with the same proportions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, when

from reelwise.functions.randomness import uniform

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Fixed formula: (5761 * user_id + 503 * movie_id) mod 10000, with split boundaries at 64% and 80%.
MULTIPLIERS = {"user_id": 5761, "movie_id": 503}
N_BUCKETS = 10_000
VALIDATION_START_BUCKET = 6_400
TEST_START_BUCKET = 8_000


def _assign_bucket(
    seed: int | None, id_cols: tuple[str, ...] = ("user_id", "movie_id")
) -> Column:
    if seed is not None:
        return floor(uniform(seed, lit("split"), *id_cols) * N_BUCKETS)
    # Apply the modulus to each id before multiplying to avoid overflow.
    terms = " + ".join(
        f"{MULTIPLIERS[name]} * pmod({name}, {N_BUCKETS})" for name in id_cols
    )
    return expr(f"({terms}) % {N_BUCKETS}")


def _bucket_to_split(bucket: Column) -> Column:
    return (
        when(bucket < VALIDATION_START_BUCKET, TRAIN)
        .when(bucket < TEST_START_BUCKET, VALIDATION)
        .otherwise(TEST)
    )


def assign_rating_split(seed: int | None = None) -> Column:
    """Split individual ratings 64/16/20: an 80/20 split, with the larger side split 80/20 again."""
    return _bucket_to_split(_assign_bucket(seed))


def by_user(seed: int | None = None) -> Column:
    """Split users 64/16/20, keeping all of a user's ratings in the same split."""
    return _bucket_to_split(_assign_bucket(seed, ("user_id",)))


def assign_train_test_split(seed: int | None = None) -> Column:
    """Split individual ratings 80/20. Equivalent to `assign_rating_split` with validation merged into train."""
    return when(_assign_bucket(seed) < TEST_START_BUCKET, TRAIN).otherwise(TEST)


def fold(n_folds: int, seed: int | None = None) -> Column:
    """Assign a cross-validation fold to each training rating in the 80/20 split; null for test ratings."""
    bucket = _assign_bucket(seed)
    return when(bucket < TEST_START_BUCKET, bucket % n_folds).cast("int")
