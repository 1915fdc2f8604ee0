"""How the ranking of products developed, month by month.

Nothing is computed once per month.  A record counts from the month of its arrival
until an earlier copy of the same review arrives, so it adds to its product's sums in
one month and is taken back in another.  Running sums of these changes give every
product's figures for all months at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.dedup import RECORD_ORDER, REVIEW_KEY, keep_first
from revlens.operators.ranking import CAT

SENTIMENTS = ("positive", "negative", "neutral")


def month_of(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def known_spans(records: DataFrame, keys: Sequence[str] = REVIEW_KEY, order: Sequence[str] = RECORD_ORDER, arrived: str = "arrived_at") -> DataFrame:
    """The records that were ever the first known copy of their review, with the month
    ``since`` which they were, and the month ``until`` which (null: to this day).

    Copies that arrive in one month are combined per task, so the window of a review
    holds one row per month at most, however many copies it has.
    """
    monthly = keep_first(records.where(F.col(arrived).isNotNull()).withColumn("since", month_of(arrived)), [*keys, "since"], order)
    place = F.struct(*order)
    by_month = Window.partitionBy(*keys).orderBy("since")
    earlier = F.min(place).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    firsts = monthly.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (place < F.col("_earlier"))).drop("_earlier")
    return firsts.withColumn("until", F.lead("since").over(by_month))


def monthly_products(spans: DataFrame, months: Sequence[date]) -> DataFrame:
    """Every product's review figures at the end of each of the increasing ``months``.

    ``spans`` are clean reviews with ``sentiment``, their own category, ``since`` and
    ``until``.  A product is in the category that most of its reviews of that time have
    (ties to the smallest name); without any it has no row.  ``month_no`` counts the
    months from 0.
    """
    changes = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("by")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("by")))
    changed = spans.where(F.col("id").isNotNull()).withColumn("_change", F.explode(changes)).where(F.col("_change.month").isNotNull())
    by = F.col("_change.by")
    figures = {
        "count_new_id": by,
        **{f"count_{s}": F.when(F.col("sentiment") == s, by).otherwise(0) for s in SENTIMENTS},
        "count_doRecommend": by * F.col("do_recommend"),
        "_rating": by * F.col("rating"),
    }
    sums = changed.groupBy("id", CAT, F.col("_change.month").alias("_from")).agg(*[F.sum(value).alias(name) for name, value in figures.items()])

    # One row per month of change; it holds until the next one.
    in_order = Window.partitionBy("id", CAT).orderBy("_from")
    running = sums.select("id", CAT, "_from", F.lead("_from").over(in_order).alias("_to"), *[F.sum(f).over(in_order).alias(f) for f in figures])
    numbered = F.array(*[F.struct(F.lit(n).alias("month_no"), F.lit(m).alias("month")) for n, m in enumerate(months)])
    holds = F.filter(numbered, lambda m: (m["month"] >= F.col("_from")) & (F.col("_to").isNull() | (m["month"] < F.col("_to"))))
    listed = running.where("count_new_id > 0").select("*", F.inline(holds))

    vote = F.min(F.when(F.col(CAT).isNotNull(), F.struct(-F.col("count_new_id"), F.col(CAT).alias("category"))))
    products = listed.groupBy("month_no", "month", "id").agg(vote["category"].alias("_category"), *[F.sum(f).alias(f) for f in figures])
    mean = (F.col("_rating").cast("double") / F.col("count_new_id")).alias("sum_rating")
    kept = [f for f in figures if f != "_rating"]
    return products.where(F.col("_category").isNotNull()).select("month_no", "month", F.col("_category").alias(CAT), "id", *kept, mean)


def rank_changes(ranked: DataFrame, rank: str = "best_rank_in_category") -> DataFrame:
    """``ranked`` with ``rank_change``: how many ranks a product rose since the month
    before; null if it was not ranked then, or in another category."""
    before = F.lag(F.struct("month_no", CAT, rank)).over(Window.partitionBy("id").orderBy("month_no"))
    same = (F.col("_before.month_no") == F.col("month_no") - 1) & (F.col(f"_before.{CAT}") == F.col(CAT))
    return ranked.withColumn("_before", before).withColumn("rank_change", F.when(same, F.col(f"_before.{rank}") - F.col(rank))).drop("_before")
