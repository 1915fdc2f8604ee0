"""Reports for the product site: from raw reviews alone, and renewed as reviews arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.functions.text import name_title_text
from revlens.models.backends import ExtractiveSummarizer, HashingEmbedder, KeywordTopics, LexiconSentiment, TopicVotes
from revlens.operators.predictions import RANKED_COLUMNS, reviews_to_rank
from revlens.operators.ranking import CAT
from revlens.plans.enrich import ENRICH_TABLES, saved_predictions
from revlens.plans.models import categorized, report_of, sentiment_side_table
from revlens.plans.prepare import clean_reviews, landing_reviews, prepare_reviews
from revlens.plans.ranking import Ranking, saved_ranking
from revlens.tables import tables_fingerprint

COUNTS = ["count_new_id", "count_positive", "count_negative", "count_doRecommend"]
RANKING = ["sum_rating", "total_score_1", "best_rank_in_category", "worst_rank_in_category"]
SITE_COLUMNS = ["side", CAT, "id", "name", "imageURLs", *COUNTS, *RANKING, "summary_reviews_string", "llm_summary"]


def modelled_ranking(
    spark: SparkSession,
    data_dir: str,
    sentiment: Callable = LexiconSentiment,
    topics: Callable = KeywordTopics,
    merge: Callable = TopicVotes,
    embed: Callable = HashingEmbedder,
) -> Ranking:
    """The ranking of all products by what the models say about their reviews."""
    labels = sentiment_side_table(spark, data_dir, sentiment).drop("new_id")
    categories = categorized(spark, data_dir, topics, merge, embed).drop("new_id")
    # The side tables' own files name what the ranking was made from.
    made_from = [sorted(side.inputFiles()) for side in (labels, categories)]
    key = tables_fingerprint(spark, data_dir, ["raw_reviews"], made_from)
    clean = clean_reviews(spark, data_dir)
    path = storage.stage_path(spark, "modelled_reviews", key)
    return Ranking(storage.read_or_build(spark, path, lambda: reviews_to_rank(clean, labels, categories)), clean, key)


def site_report(
    spark: SparkSession,
    data_dir: str,
    summary: Callable = ExtractiveSummarizer,
    out_dir: str | None = None,
    **models: Callable,
) -> DataFrame:
    """Every ranked product, from raw reviews alone; the best and the worst of each
    category have a ``side``, their digest and a summary, and are published as JSON.

    ``models`` are the ``sentiment``, ``topics``, ``merge`` and ``embed`` backends.
    """
    ranking = modelled_ranking(spark, data_dir, **models)
    written = report_of(ranking, summary, out_dir).select("side", "category_id", "summary_reviews_string", "llm_summary")
    return ranking.board().join(written, "category_id", "left").select(*SITE_COLUMNS)


def ranking_before(spark: SparkSession, data_dir: str, arrived_before: datetime) -> Ranking:
    """The ranking as it was when only the records that arrived earlier were known.
    Saved scores and vectors are used whatever their date.

    The earlier reviews are cleaned without their texts; those of the few picked ones
    are looked up in the records."""
    key = tables_fingerprint(spark, data_dir, ENRICH_TABLES, str(arrived_before))
    records = landing_reviews(spark, data_dir)

    def earlier() -> DataFrame:
        known = records.where(F.col("arrived_at") < F.lit(arrived_before).cast("timestamp_ntz"))
        return prepare_reviews(known).select(*RANKED_COLUMNS)

    clean = storage.read_or_build(spark, storage.stage_path(spark, "earlier_reviews", key), earlier)
    path = storage.stage_path(spark, "refined_before", key)
    reviews = storage.read_or_build(spark, path, lambda: reviews_to_rank(clean, *saved_predictions(spark, data_dir)))
    texts = records.select("src_pos", name_title_text("name", "title", "text").alias("name_title_text"))
    return Ranking(reviews, texts, key)


def refreshed_report(
    spark: SparkSession,
    data_dir: str,
    arrived_before: datetime = datetime(2019, 1, 1),
    factory: Callable = ExtractiveSummarizer,
    out_dir: str | None = None,
) -> DataFrame:
    """The report of ``arrived_before`` beside that of all reviews, a row per product on
    either.  The summary model is asked only for prompts that the old report lacks."""
    columns = ["id", "side", F.col(CAT).alias("category"), F.col("llm_summary").alias("summary"), "prompt"]
    reports = {}
    for age, ranking in (("old", ranking_before(spark, data_dir, arrived_before)), ("new", saved_ranking(spark, data_dir))):
        rows = report_of(ranking, factory, out_dir if age == "new" else None).select(*columns)
        reports[age] = rows.toDF("id", *[f"{age}_{c}" for c in rows.columns[1:]])
    both = reports["old"].join(reports["new"], "id", "full")
    reused = F.coalesce(F.col("old_prompt") == F.col("new_prompt"), F.lit(False)).alias("reused")
    return both.select("id", "old_side", "new_side", "old_category", "new_category", reused, "old_summary", "new_summary")


# Jobs ------------------------------------------------------------------


def site_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_report(spark, data_dir)


def refresh_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshed_report(spark, data_dir)
