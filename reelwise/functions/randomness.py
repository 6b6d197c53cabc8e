"""Deterministic pseudorandom numbers derived by hashing a row's keys.

Unlike ``rand()``, they do not depend on partitioning or row order, so values are reproducible across
task retries, reruns and cluster sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

# Used by every job when no seed is specified.
DEFAULT_SEED = 2014554


def hash_bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a bucket number in ``[0, n_buckets)``."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *keys), 12)
    return (bits + 0.5) / float(2**52)


def gaussian(seed: int, *keys: Column | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, lit(0), *keys)))
    return radius * cos(2.0 * math.pi * uniform(seed, lit(1), *keys))


def gaussian_vector(seed: int, length: int, key: Column | str) -> Column:
    """Return an array of standard normal samples. Increasing ``length`` leaves earlier elements unchanged."""
    return transform(
        sequence(lit(1), lit(length)), lambda position: gaussian(seed, position, key)
    )
