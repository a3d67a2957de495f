"""The lake layout's 16-way hash bucket transform as a native Spark expression.

The table format buckets a value by the 32-bit Murmur3 hash (x86 variant,
seed 0) of the value as an 8-byte little-endian long, masked to a
non-negative int, modulo the bucket count.  Spark's ``hash`` is the same
Murmur3 but seeded with 42, and it feeds each argument's hash in as the seed
of the next.  Hashing the integer below first yields a running seed of 0, so
``hash(SEED_ZERO_PREFIX, CAST(v AS BIGINT))`` is the seed-0 hash of ``v``
without any Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An int whose seed-42 Murmur3 hash is 0 (checked in the tests).
SEED_ZERO_PREFIX = -1693959553
INT_MASK = 2147483647
BUCKET = "bucket"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def murmur3_long(value) -> Column:
    """Seed-0 Murmur3 hash of a value taken as a 64-bit integer."""
    return F.hash(F.lit(SEED_ZERO_PREFIX), _col(value).cast("bigint"))


def bucket(value, num_buckets: int = 16) -> Column:
    """Bucket number in ``0..num_buckets-1``; NULL for a NULL value."""
    v = _col(value)
    h = murmur3_long(v).bitwiseAND(F.lit(INT_MASK)) % F.lit(num_buckets)
    return F.when(v.isNull(), F.lit(None)).otherwise(h).cast("int")
