"""Inspection operators: null profile, value counts, seeded samples, codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column (table order from 1): row count and null count.

    All counts come from a single aggregation pass; the result is unpivoted
    into rows afterwards.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"__n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").cast("bigint").alias("null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    rows = wide.select(F.col("__rows").cast("bigint").alias("row_count"), F.explode(entries).alias("e"))
    return rows.select("e.position", "e.column_name", "row_count", "e.null_count")


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Frequency of each value of ``col``, null kept as a value of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42, key: str = "src_pos") -> DataFrame:
    """A seeded sample of ``min(n, rows)`` distinct rows.

    Rows are ordered by ``md5('{seed}:{key}')`` and the first ``n`` kept: a
    top-n, so every task keeps only its own ``n`` best before one small merge.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(h, F.col(key)).limit(n)


def first_rows(df: DataFrame, n: int = 5, order: str = "src_pos") -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, merged from per-task tops)."""
    return df.orderBy(F.col(order)).limit(n)


def category_codes(df: DataFrame, col: str = "category", code_col: str = "code") -> DataFrame:
    """Zero-based codes of the distinct non-null values in code-point order;
    null gets -1.  The code table has one row per distinct value and is sent
    to the rows, so that no task gets all rows of a frequent value."""
    distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
    codes = distinct.select(col, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int").alias(code_col))
    out = df.join(F.broadcast(codes), col, "left")
    return out.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(-1)).cast("int"))
