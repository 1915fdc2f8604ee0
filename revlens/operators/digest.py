"""Review selection and digests for the reported products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAT = "predicted_product_category"
PRODUCT = ["side", CAT, "id"]
MAX_PICKS = 20


def reviews_of_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews whose (category, id) is a selected product, tagged with its side.

    ``products`` is the small selected-products table; reading it from a
    written stage gives Spark its real size, so the planner broadcasts it only
    while it is under the broadcast threshold and shuffles otherwise.
    """
    sel = products.select("side", CAT, "id")
    return reviews.join(sel, [CAT, "id"], "inner")


def representative_reviews(
    quotas: DataFrame, reviews: DataFrame, max_picks: int = MAX_PICKS
) -> DataFrame:
    """Per selected product, its most helpful positive and negative reviews up
    to the product's quotas.

    The ``pick_rank <= max_picks`` literal bound lets Spark keep only the top
    rows of each (product, sentiment) before the shuffle (a partial window
    group limit), so a product with millions of reviews sends at most
    ``max_picks`` rows per map task.
    """
    tagged = reviews_of_products(reviews, quotas).filter(F.col("sentiment").isin("positive", "negative"))
    w = Window.partitionBy("side", CAT, "id", "sentiment").orderBy(
        F.col("num_helpful").desc(), F.col("new_id").asc(), F.col("src_pos").asc()
    )
    ranked = tagged.withColumn("pick_rank", F.row_number().over(w)).filter(F.col("pick_rank") <= max_picks)
    q = quotas.select(*PRODUCT, "quota_positive", "quota_negative")
    picked = ranked.join(q, PRODUCT, "inner").filter(
        F.col("pick_rank")
        <= F.when(F.col("sentiment") == "positive", F.col("quota_positive")).otherwise(F.col("quota_negative"))
    )
    return picked.select(
        "side",
        CAT,
        "id",
        "sentiment",
        F.col("pick_rank").cast("int").alias("pick_rank"),
        F.col("num_helpful").cast("int").alias("num_helpful"),
        "src_pos",
    )


def review_digest(quotas: DataFrame, picks: DataFrame) -> DataFrame:
    """One string per selected product: picked positives in rank order, then
    picked negatives, joined by spaces; ``''`` when nothing was picked.

    Each product contributes at most ``2 x max_picks`` rows, so collecting
    them per product is bounded.
    """
    polarity = F.when(F.col("sentiment") == "positive", F.lit(0)).otherwise(F.lit(1))
    grouped = picks.groupBy(*PRODUCT).agg(
        F.array_sort(F.collect_list(F.struct(polarity.alias("p"), F.col("pick_rank").alias("r"), F.col("name_title_text").alias("t")))).alias("items")
    )
    digests = grouped.select(
        *PRODUCT,
        F.size("items").cast("int").alias("picked_reviews"),
        F.array_join(F.transform("items", lambda x: x["t"]), " ").alias("summary_reviews_string"),
    )
    out = quotas.select(*PRODUCT).join(digests, PRODUCT, "left")
    return out.select(
        *PRODUCT,
        F.coalesce(F.col("picked_reviews"), F.lit(0)).cast("int").alias("picked_reviews"),
        F.coalesce(F.col("summary_reviews_string"), F.lit("")).alias("summary_reviews_string"),
    )
