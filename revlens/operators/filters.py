"""Row filters of the review preparation and ranking steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.values import coerce_int

FLAG_COLUMNS = ["rating", "do_recommend", "did_purchase", "num_helpful"]


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = ("text", "title", "rating")) -> DataFrame:
    """Drop rows with a null text, title or rating (blank text stays)."""
    return df.dropna(subset=list(required))


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop rows whose product name is null (missing tokens are already null)."""
    return df.filter(F.col("name").isNotNull())


def coerce_flags(df: DataFrame, columns: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Flags, counts and ratings from text to never-null ints."""
    return df.withColumns({c: coerce_int(c) for c in columns})


def drop_empty_text(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose (already stripped) ``col`` has at least one character."""
    return df.filter(F.char_length(F.col(col)) > 0)


def min_support(rollup: DataFrame, n: int = 5, count_col: str = "count_new_id") -> DataFrame:
    """Keep products with at least ``n`` reviews."""
    return rollup.filter(F.col(count_col) >= n)
