"""Product rollup, scores and dense ranks inside each category.

Everything after the rollup works on product rows (one per category and
product), not on reviews.  Category totals come from a grouped sum over the
categories, whose number is bounded by the category list, and are broadcast
back.  Dense ranks use a bucketed global numbering of distinct scores, so no
task holds a whole category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import category_id
from revlens.operators.filters import min_support
from revlens.operators.numbering import number_in_order, running_sums

CAT = "predicted_product_category"
GROUP = [CAT, "id"]

# Weights of the two total scores: sentiment, rating, frequency, recommendation.
TOTAL_SCORE_1_WEIGHTS = (0.35, 0.35, 0.15, 0.15)
TOTAL_SCORE_2_WEIGHTS = (0.4, 0.4, 0.0, 0.2)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def product_rollup(reviews: DataFrame) -> DataFrame:
    """Per (category, id): review and sentiment counts, flag sums, mean rating
    (as ``sum_rating``), and the modal name and image link.

    Rows with a null category or id are dropped.  ``mode`` keeps a count map
    per group that is merged across map tasks, so a hot product is combined
    before the shuffle.
    """
    rows = reviews.filter(F.col(CAT).isNotNull() & F.col("id").isNotNull())
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("count_new_id"),
        _count_if(F.col("sentiment") == "positive").alias("count_positive"),
        _count_if(F.col("sentiment") == "negative").alias("count_negative"),
        _count_if(F.col("sentiment") == "neutral").alias("count_neutral"),
        F.sum("did_purchase").cast("bigint").alias("count_didPurchase"),
        F.sum("do_recommend").cast("bigint").alias("count_doRecommend"),
        F.sum("num_helpful").cast("bigint").alias("sum_numHelpful"),
        F.avg(F.col("rating").cast("double")).alias("sum_rating"),
        F.mode("name", True).alias("name"),
        F.mode("image_urls", True).alias("imageURLs"),
    )


def modal_attributes(reviews: DataFrame) -> DataFrame:
    rows = reviews.filter(F.col(CAT).isNotNull() & F.col("id").isNotNull())
    return rows.groupBy(*GROUP).agg(
        F.mode("name", True).alias("name"), F.mode("image_urls", True).alias("imageURLs")
    )


def category_totals(ranked: DataFrame) -> DataFrame:
    """Category sums of reviews and recommendations on each product row; a
    zero recommendation total becomes 1."""
    totals = ranked.groupBy(CAT).agg(
        F.sum("count_new_id").cast("bigint").alias("count_new_id_by_category"),
        F.sum("count_doRecommend").cast("bigint").alias("__rec"),
    )
    totals = totals.select(
        CAT,
        "count_new_id_by_category",
        F.when(F.col("__rec") == 0, F.lit(1).cast("bigint")).otherwise(F.col("__rec")).alias(
            "count_do_recommend_by_category"
        ),
    )
    # One row per category: the category list bounds this side.
    return ranked.join(F.broadcast(totals), CAT, "left")


def sentiment_ratios(ranked: DataFrame) -> DataFrame:
    n = F.col("count_new_id").cast("double")
    return ranked.withColumns(
        {
            "positive_sentiment_ratio": F.col("count_positive") / n,
            "negative_sentiment_ratio": F.col("count_negative") / n,
            "neutral_sentiment_ratio": F.col("count_neutral") / n,
        }
    )


def _weighted(w: tuple[float, float, float, float]) -> Column:
    parts = ["sentiment_score", "rating_score", "frequency_score", "recommendation_score"]
    total = F.lit(w[0]) * F.col(parts[0])
    for weight, name in zip(w[1:], parts[1:]):
        total = total + F.lit(weight) * F.col(name)
    return total


def product_scores(
    ranked: DataFrame,
    weights_1: tuple[float, float, float, float] = TOTAL_SCORE_1_WEIGHTS,
    weights_2: tuple[float, float, float, float] = TOTAL_SCORE_2_WEIGHTS,
) -> DataFrame:
    """Four component scores and two weighted totals, summed left to right."""
    comps = ranked.withColumns(
        {
            "sentiment_score": F.col("positive_sentiment_ratio") - F.col("negative_sentiment_ratio"),
            "rating_score": F.col("sum_rating") / F.lit(5.0),
            "frequency_score": F.col("count_new_id").cast("double")
            / F.col("count_new_id_by_category").cast("double"),
            "recommendation_score": F.col("count_doRecommend").cast("double")
            / F.col("count_do_recommend_by_category").cast("double"),
        }
    )
    return comps.withColumns({"total_score_1": _weighted(weights_1), "total_score_2": _weighted(weights_2)})


def dense_ranks(
    df: DataFrame,
    group: str,
    score: str,
    best_col: str = "best_rank_in_category",
    worst_col: str = "worst_rank_in_category",
    score_buckets: int = 64,
) -> DataFrame:
    """Dense ranks of ``score`` inside ``group``, highest first and lowest first.

    A window per group would sort all of a group's rows in one task.  Instead
    the distinct (group, score) pairs are numbered globally in (group
    ascending, score descending) order with the bucketed numbering, buckets
    being the group's code and the score's approximate quantile; the dense
    rank is the pair's number minus the group's first number plus one, and
    the rank from the bottom is the group's distinct-score count minus that
    rank plus one.  Equal doubles share a rank; nothing else breaks ties.
    """
    pairs = df.select(group, score).filter(F.col(score).isNotNull()).distinct()
    groups = pairs.select(group).distinct()
    # One row per group (the category list bounds it).
    codes = groups.select(group, (F.dense_rank().over(Window.orderBy(group)) - 1).alias("__g"))
    cuts = sorted(set(pairs.approxQuantile(score, [i / score_buckets for i in range(1, score_buckets)], 0.001)))
    above = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: F.col(score) > c)) if cuts else F.lit(0)
    coded = pairs.join(F.broadcast(codes), group)
    bucket = F.col("__g") * F.lit(score_buckets) + (F.lit(score_buckets - 1) - above)
    numbered = number_in_order(coded, [F.col("__g").asc(), F.col(score).desc()], bucket, "__n")
    firsts = numbered.groupBy(group).agg(F.min("__n").alias("__first"), F.count(F.lit(1)).alias("__d"))
    ranked = numbered.join(F.broadcast(firsts), group).select(
        group,
        score,
        (F.col("__n") - F.col("__first") + 1).cast("int").alias(best_col),
        (F.col("__d") - (F.col("__n") - F.col("__first"))).cast("int").alias(worst_col),
    )
    return df.join(ranked, [group, score], "left")


def rank_in_category(scored: DataFrame, score_col: str = "total_score_1") -> DataFrame:
    """Dense ranks by score inside the category, from the best and the worst
    end; equal doubles share a rank and nothing else breaks ties."""
    return dense_ranks(scored, CAT, score_col)


SCOREBOARD_COLUMNS = [
    CAT,
    "id",
    "name",
    "imageURLs",
    "count_new_id",
    "count_positive",
    "count_negative",
    "count_neutral",
    "count_didPurchase",
    "count_doRecommend",
    "sum_numHelpful",
    "sum_rating",
    "count_new_id_by_category",
    "count_do_recommend_by_category",
    "positive_sentiment_ratio",
    "negative_sentiment_ratio",
    "neutral_sentiment_ratio",
    "sentiment_score",
    "rating_score",
    "frequency_score",
    "recommendation_score",
    "total_score_1",
    "total_score_2",
    "best_rank_in_category",
    "worst_rank_in_category",
    "category_id",
]


def scoreboard(rollup: DataFrame, n: int = 5) -> DataFrame:
    """The ranked product table: support filter, totals, ratios, scores, ranks."""
    kept = min_support(rollup, n)
    out = rank_in_category(product_scores(sentiment_ratios(category_totals(kept))))
    out = out.withColumn("category_id", category_id(CAT, "id"))
    return out.select(*SCOREBOARD_COLUMNS)


def present_scoreboard(board: DataFrame) -> DataFrame:
    """Presentation order: category descending, then score descending."""
    return board.orderBy(F.col(CAT).desc(), F.col("total_score_1").desc(), F.col("id"))


def presented_positions(board: DataFrame) -> DataFrame:
    """Adds each product's ``position`` in the presented order: one more than the
    number of products before it.  Products of equal category and score share one,
    and the next skips accordingly."""
    place = [CAT, "total_score_1"]
    ties = board.groupBy(*place).agg(F.count(F.lit(1)).alias("__ties"))
    placed = running_sums(ties, [F.col(c).desc() for c in place], {"__upto": "__ties"})
    positions = placed.select(*place, (F.col("__upto") - F.col("__ties") + 1).alias("position"))
    return board.join(positions, place)


SELECTED_COLUMNS = [
    CAT,
    "id",
    "category_id",
    "name",
    "imageURLs",
    "count_new_id",
    "total_score_1",
    "total_score_2",
    "positive_sentiment_ratio",
    "negative_sentiment_ratio",
    "best_rank_in_category",
    "worst_rank_in_category",
]


def best_products(board: DataFrame, k: int = 3) -> DataFrame:
    """Products in the top ``k`` dense ranks (ties can give more than k)."""
    return board.filter(F.col("best_rank_in_category") <= k)


def worst_products(board: DataFrame, k: int = 3) -> DataFrame:
    """Products in the bottom ``k`` dense ranks that are not among the best."""
    return board.filter((F.col("worst_rank_in_category") <= k) & (F.col("best_rank_in_category") > k))


def selected_products(board: DataFrame, k: int = 3) -> DataFrame:
    """Best and worst products with a ``side`` column; a product on both
    lists is kept only as best."""
    best = best_products(board, k).withColumn("side", F.lit("best"))
    worst = worst_products(board, k).withColumn("side", F.lit("worst"))
    return best.unionByName(worst)


def review_quotas(selected: DataFrame, budget: int = 20) -> DataFrame:
    """Split the review budget by the positive and negative shares, each
    rounded down, in double precision; 0 and 0 when both shares are 0."""
    p = F.col("positive_sentiment_ratio")
    n = F.col("negative_sentiment_ratio")
    denom = p + n
    b = F.lit(float(budget))
    qp = F.when(denom > 0, F.floor(b * (p / denom))).otherwise(F.lit(0)).cast("int")
    qn = F.when(denom > 0, F.floor(b * (n / denom))).otherwise(F.lit(0)).cast("int")
    return selected.withColumns({"quota_positive": qp, "quota_negative": qn})
