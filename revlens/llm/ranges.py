"""Range buckets that any number of queries over a table can share.

Bounds are taken from a sample of the sort keys, chosen by hash.  They only
balance the buckets, so results never depend on them, and a bucket number is a
plain column expression: no shuffle is needed to learn it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_BUCKET = 16
MOST_BUCKETS = 4096


def range_bounds(rows: DataFrame, key: Column, buckets: int) -> list:
    """At most ``buckets - 1`` increasing keys that split ``rows`` about evenly."""
    buckets = min(buckets, MOST_BUCKETS)
    keyed = rows.select(key.alias("key")).where(F.col("key").isNotNull())
    sample = keyed.orderBy(F.xxhash64("key", F.lit("bounds"))).limit(buckets * SAMPLES_PER_BUCKET)
    keys = sorted(r[0] for r in sample.collect()) if buckets > 1 else []
    return sorted({keys[i * len(keys) // buckets] for i in range(1, buckets)}) if keys else []


def range_bucket(key: Column, bounds: list) -> Column:
    """How many of ``bounds`` are not above ``key``, by halving; 0 for null."""
    if not bounds:
        return F.lit(0)
    array = F.array(*[F.lit(b) for b in bounds]) if len(bounds) < 2 else F.lit(bounds)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])

    def halve(found: Column, step: Column) -> Column:
        at = found + step
        return F.when((at <= len(bounds)) & (F.get(array, at - 1) <= key), at).otherwise(found)

    return F.aggregate(steps, F.lit(0), halve)
