"""Deterministic choices by hash, for training samples and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """``crc32`` of the key's text modulo ``folds``; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_by_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class (all of a smaller one), chosen by
    the hash of ``key``, so that a rerun takes the same rows.  One number for each
    class is broadcast, so that no text is shuffled for rows that are not taken; the
    classes are those of a model that is broadcast itself."""
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    share = F.pmod(F.xxhash64(F.col(key), F.lit("training sample")), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(sizes), label).where(share * F.col("_size") < per_class).drop("_size")
