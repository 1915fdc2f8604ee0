"""Distributed global numbering: seeded shuffles and dense positions.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task.  Instead rows are split into buckets by a value that is monotone in the
sort key, numbered inside their bucket, and shifted by the row count of all
earlier buckets.  The offsets table has one row per bucket, a number chosen
here, so broadcasting it is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import storage

_TWO_32 = float(2**32)


def number_in_order(
    df: DataFrame,
    order: list[Column],
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` = 1..N following ``order``.

    ``bucket`` must be non-decreasing along ``order``; every bucket is
    numbered in its own task and shifted by the sizes of earlier buckets.
    """
    staged = df.withColumn("__bucket", bucket)
    sizes = staged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__bucket",
        F.coalesce(
            F.sum("__size").over(
                Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    in_bucket = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order))
    numbered = staged.withColumn("__rn", in_bucket)
    return (
        numbered.join(F.broadcast(offsets), "__bucket")
        .withColumn(out_col, (F.col("__offset") + F.col("__rn")).cast("bigint"))
        .drop("__bucket", "__rn", "__offset")
    )


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, 8 * parts)


def shuffle_and_number(
    df: DataFrame,
    seed: int = 42,
    key: str = "src_pos",
    out_col: str = "new_id",
    n_buckets: int | None = None,
) -> DataFrame:
    """Seeded pseudo-random permutation of the rows, numbered 1..N.

    The order is ``md5('{seed}:{key}')`` (hex), then ``key``; it depends only
    on the seed and the rows' own key, never on partitioning or input order.
    Buckets are the leading 32 bits of the hash, scaled to ``n_buckets``, so
    they are uniform and non-decreasing along the order.
    """
    nb = n_buckets or default_buckets(df)
    h = shuffle_hash(F.col(key), seed)
    prefix = F.conv(F.substring(h, 1, 8), 16, 10).cast("double")
    bucket = F.least(F.floor(prefix * F.lit(float(nb)) / F.lit(_TWO_32)), F.lit(nb - 1))
    return number_in_order(df, [h, F.col(key)], bucket, out_col)


def shuffle_hash(key: Column, seed: int) -> Column:
    """Hex md5 of ``'{seed}:{key}'``: the sort key of the seeded shuffle."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def dense_positions(
    df: DataFrame,
    order_col: str,
    out_col: str = "position",
    bucket_width: int | None = None,
) -> DataFrame:
    """1..N in ascending ``order_col`` (a non-negative integer key with gaps).

    By default the keys up to the greatest one are split evenly over the buckets."""
    if bucket_width is None:
        top = df.agg(F.max(order_col)).head()[0] or 0
        bucket_width = -(-(top + 1) // default_buckets(df))
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    return number_in_order(df, [F.col(order_col)], bucket, out_col)


def running_sums(df: DataFrame, order: list[Column], sums: dict[str, str], within: list[str] | None = None) -> DataFrame:
    """Add running sums in ``order``: ``sums`` maps each new column to the one it sums.

    With ``within``, which must lead the order, each group is summed on its own.
    Rows are cut into ranges of the order, summed range by range, and shifted by the
    totals of the ranges before, so a group of any size is spread over all tasks.
    ``order`` must be unique, or the sums of equal rows depend on chance.
    """
    groups = within or []
    # Written, so that every row stays in the range it was counted in.
    ranges = storage.write_fresh(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "running_sums")
    totals = ranges.groupBy("__range", *groups).agg(*[F.sum(c).alias(f"__{out}") for out, c in sums.items()])
    before = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.withColumns({f"__{out}": F.coalesce(F.sum(f"__{out}").over(before), F.lit(0)) for out in sums})
    inside = Window.partitionBy("__range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumns({out: F.sum(c).over(inside) for out, c in sums.items()}).join(earlier, ["__range", *groups])
    shifted = summed.withColumns({out: F.col(out) + F.col(f"__{out}") for out in sums})
    return shifted.select(*df.columns, *sums)
