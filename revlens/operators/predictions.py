"""Attaching model outputs to reviews and the per-product category vote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_predictions(reviews: DataFrame, *sides: DataFrame, key: str = "src_pos") -> DataFrame:
    """Left equi-join each side table on ``key``.

    Sides are review-sized, so they are not broadcast; all joins share the
    same key, so the reviews are shuffled once and every side joins on the
    same partitioning.  Side rows without a review are dropped.
    """
    out = reviews
    for side in sides:
        out = out.join(side, key, "left")
    return out


# What ranking reads of a clean review.
RANKED_COLUMNS = ["new_id", "src_pos", "id", "name", "image_urls", "rating", "do_recommend", "did_purchase", "num_helpful"]


def reviews_to_rank(clean: DataFrame, *sides: DataFrame) -> DataFrame:
    """Clean reviews with their predictions and their product's majority category,
    without their texts, which are far larger than all that ranking reads."""
    return refine_categories(attach_predictions(clean.select(*RANKED_COLUMNS), *sides))


def majority_category(reviews: DataFrame, category_col: str = "predicted_product_category") -> DataFrame:
    """Most frequent non-null category per non-null product ``id``; ties go to
    the smallest name.  ``votes`` is that category's review count.

    Counting (id, category) pairs first combines rows on the map side, so a
    product holding a large share of all reviews costs one row per task and
    category, and the final pick sees at most one row per category.
    """
    pairs = (
        reviews.filter(F.col("id").isNotNull() & F.col(category_col).isNotNull())
        .groupBy("id", category_col)
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    best = pairs.groupBy("id").agg(
        F.min(F.struct((-F.col("votes")).alias("neg_votes"), F.col(category_col).alias("cat"))).alias("b")
    )
    return best.select(
        "id", F.col("b.cat").alias("final_category"), (-F.col("b.neg_votes")).alias("votes")
    )


def refine_categories(
    reviews: DataFrame, majority: DataFrame | None = None, category_col: str = "predicted_product_category"
) -> DataFrame:
    """Overwrite each review's category with its product's majority category,
    kept also as ``final_category``; reviews without one inherit it."""
    vote = majority if majority is not None else majority_category(reviews, category_col)
    joined = reviews.join(vote.select("id", "final_category"), "id", "left")
    return joined.withColumn(category_col, F.col("final_category"))
