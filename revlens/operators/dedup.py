"""Set operations and deduplication of review records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A review is identified by its product, file dates, text, title and reviewer.
REVIEW_KEY = ["id", "date_added", "date_updated", "text", "title", "username"]
RECORD_ORDER = ["src_file", "src_pos"]


def key_digest(keys: Sequence[str] = REVIEW_KEY) -> Column:
    """A 256-bit digest of ``keys`` in 32 bytes; null and empty text differ."""
    return F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns absent from a frame are null."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = RECORD_ORDER,
    count_col: str | None = None,
) -> DataFrame:
    """One row per ``keys`` (null equal to null): the row first in ``order``.

    Written as a grouped ``min`` over a struct that leads with the order
    columns, so the map side already keeps only the first copy of each key it
    sees: a key with a third of all rows is combined before the shuffle
    instead of landing in one task.  Optionally counts the copies.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    aggs = [F.min(packed).alias("__first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"__first.{c}").alias(c) for c in order + rest]
    extra = [F.col(count_col)] if count_col else []
    out = grouped.select(*[F.col(k) for k in keys], *cols, *extra)
    return out.select(*df.columns, *extra)


def dedup_reviews(
    df: DataFrame,
    keys: Sequence[str] = REVIEW_KEY,
    order: Sequence[str] = RECORD_ORDER,
    count_col: str = "copies",
) -> DataFrame:
    """Keep the first record of each review key and count its copies.

    Nulls are equal; other fields (rating, helpful votes) come from the kept
    record only.  ``order`` names a record's place and must be unique.

    Only places and digests of the keys are sorted and grouped.  Whole records are
    then looked up by place in a hash table of the kept places, so they are moved
    once and never sorted, which for long texts would not fit into memory.
    """
    places = df.select(*order, key_digest(keys).alias("__key"))
    firsts = keep_first(places, ["__key"], order, count_col).drop("__key")
    return df.join(firsts.hint("shuffle_hash"), list(order)).select(*df.columns, count_col)


def dedup_by_text(
    df: DataFrame, col: str, order: Sequence[str], dropped_col: str = "dropped"
) -> DataFrame:
    """Keep the first row per exact value of ``col``; ``dropped`` counts the
    other rows with that value."""
    out = keep_first(df.select(col, *order), [col], order, "__n")
    return out.withColumn(dropped_col, F.col("__n") - 1).drop("__n")


def with_first_copy(copies: DataFrame, firsts: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """``copies`` with the columns of the first row of their key (null equal to null).

    ``firsts`` has one row per key and its number of copies.  Keys with over a
    thousandth of all rows, of which there can be at most a thousand, are sent to the
    copies, so that no task gets all copies of one.
    """
    known = firsts.select(*[F.col(k).alias(f"__{k}") for k in keys], *[c for c in firsts.columns if c not in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    often = F.col(count_col) > (firsts.agg(F.sum(count_col)).head()[0] or 0) / 1000
    tried = copies.join(F.broadcast(known.where(often)), same, "left")
    added = [c for c in known.columns if not c.startswith("__")]
    rest = tried.where(F.col(count_col).isNull()).select(*copies.columns).join(known.where(~often), same)
    columns = [*copies.columns, *[c for c in added if c != count_col]]
    return tried.where(F.col(count_col).isNotNull()).select(*columns).union(rest.select(*columns))


def rejected_records(records: DataFrame, firsts: DataFrame, keys: Sequence[str] = REVIEW_KEY) -> DataFrame:
    """What cleaning drops of ``records``: ``src_pos``, the ``reason``, the first record
    with the same key, and whether that was dropped too, so that the review is lost.

    ``firsts`` are the deduplicated records with their number of ``copies``.
    """
    incomplete = F.col("text").isNull() | F.col("title").isNull() | F.col("rating").isNull()
    fate = F.when(incomplete, "incomplete").when(F.col("name").isNull(), "unnamed")
    judged = firsts.select(*keys, F.col("src_pos").alias("first_src_pos"), fate.alias("fate"), "copies")
    dropped = judged.where("fate is not null").select(
        F.col("first_src_pos").alias("src_pos"), F.col("fate").alias("reason"), "first_src_pos", F.lit(True).alias("lost")
    )
    later = records.select("src_pos", *keys).join(firsts.select("src_pos"), "src_pos", "left_anti")
    copies = with_first_copy(later, judged.where("copies > 1"), keys)
    return dropped.union(copies.select("src_pos", F.lit("duplicate"), "first_src_pos", F.col("fate").isNotNull()))
