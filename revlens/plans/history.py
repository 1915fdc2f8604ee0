"""The scoreboard as it stood at the end of every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.operators.filters import coerce_flags, drop_incomplete, drop_unnamed, min_support
from revlens.operators.history import known_spans, month_of, monthly_products, rank_changes
from revlens.operators.predictions import attach_predictions
from revlens.operators.ranking import CAT, category_totals, product_scores, rank_in_category, sentiment_ratios
from revlens.plans.enrich import ENRICH_TABLES, saved_nearest_categories, saved_sentiments
from revlens.plans.prepare import landing_reviews
from revlens.tables import tables_fingerprint

RANKS = ["best_rank_in_category", "worst_rank_in_category"]
HISTORY_COLUMNS = ["month", CAT, "id", "count_new_id", "total_score_1", *RANKS, "rank_change"]


def rank_history(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Score and ranks of every product with ``n`` reviews or more, for each month in
    which records arrived, from the records known at its end.

    Saved scores and vectors are used whatever their date.  The last month is the
    present scoreboard.
    """
    landing = landing_reviews(spark, data_dir)
    # As many as the reviews span months.
    months = sorted(r[0] for r in landing.select(month_of("arrived_at")).distinct().collect() if r[0])

    def products() -> DataFrame:
        spans = coerce_flags(drop_unnamed(drop_incomplete(known_spans(landing))))
        spans = spans.select("src_pos", "id", "rating", "do_recommend", "since", "until")
        categories = saved_nearest_categories(spark, data_dir).select("src_pos", F.col("category").alias(CAT))
        attached = attach_predictions(spans, saved_sentiments(spark, data_dir).drop("confidence"), categories)
        supported = min_support(monthly_products(attached, months), n)
        # Categories are totalled and ranked month by month: each month's is one of its own.
        apart = supported.withColumns({"category": F.col(CAT), CAT: F.concat_ws(" ", "month", CAT)})
        return product_scores(sentiment_ratios(category_totals(apart)))

    def build() -> DataFrame:
        scored = storage.read_or_build(spark, storage.stage_path(spark, "monthly_products", key), products)
        ranked = rank_in_category(scored).withColumn(CAT, F.col("category"))
        return rank_changes(ranked).select(*HISTORY_COLUMNS)

    key = tables_fingerprint(spark, data_dir, ENRICH_TABLES, n)
    return storage.read_or_build(spark, storage.stage_path(spark, "rank_history", key), build)


# Jobs ------------------------------------------------------------------


def rank_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_history(spark, data_dir)
