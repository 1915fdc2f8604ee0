"""Clean reviews with their sentiment and category, and the product vote.

The sentiment comes from the classifier's saved score lists
(``sentiment_scores``), the category from the nearest category vector of the
review's saved embedding (``review_vectors`` against ``category_vectors``);
both are matched on ``src_pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import reference_sql as rsql
from revlens.functions.labels import with_top_label
from revlens.operators.predictions import attach_predictions, majority_category, reviews_to_rank
from revlens.operators.similarity import cosine_pairs, nearest_category
from revlens.plans.prepare import clean_reviews
from revlens import storage
from revlens.tables import load_table, tables_fingerprint


ENRICH_TABLES = ["raw_reviews", "sentiment_scores", "review_vectors", "category_vectors"]


def sentiment_labels(scores: DataFrame) -> DataFrame:
    """``src_pos, sentiment, confidence`` from the classifier score lists."""
    return with_top_label(scores, "scores", ["src_pos"])


def saved_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table ``src_pos, sentiment, confidence``, written once."""
    scores = load_table(spark, data_dir, "sentiment_scores")
    path = storage.stage_path(spark, "sentiment_labels", tables_fingerprint(spark, data_dir, ["sentiment_scores"]))
    return storage.read_or_build(spark, path, lambda: sentiment_labels(scores))


def saved_nearest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table ``src_pos, ordinal, category, similarity``, written once."""
    vectors = load_table(spark, data_dir, "review_vectors")
    cats = load_table(spark, data_dir, "category_vectors")
    fp = tables_fingerprint(spark, data_dir, ["review_vectors", "category_vectors"])
    path = storage.stage_path(spark, "nearest_categories", fp)
    return storage.read_or_build(spark, path, lambda: nearest_category(vectors, cats))


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with ``sentiment`` alone; needs no vector tables."""
    sentiments = saved_sentiments(spark, data_dir).select("src_pos", "sentiment")
    return clean_reviews(spark, data_dir).join(sentiments, "src_pos", "left")


def saved_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The saved ``sentiment`` and ``predicted_product_category`` by ``src_pos``."""
    sent = saved_sentiments(spark, data_dir).select("src_pos", "sentiment")
    cat = saved_nearest_categories(spark, data_dir).select(
        "src_pos", F.col("category").alias("predicted_product_category")
    )
    return sent, cat


def attached_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with ``sentiment`` and ``predicted_product_category``."""
    return attach_predictions(clean_reviews(spark, data_dir), *saved_predictions(spark, data_dir))


def refined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attached reviews with every product's reviews under its majority
    category, written once: the rollup, the scoreboard, the selection and the
    digests all read it."""
    clean, predictions = clean_reviews(spark, data_dir), saved_predictions(spark, data_dir)
    path = storage.stage_path(spark, "refined_reviews", tables_fingerprint(spark, data_dir, ENRICH_TABLES))
    return storage.read_or_build(spark, path, lambda: reviews_to_rank(clean, *predictions))


# Jobs ------------------------------------------------------------------


def top_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_sentiments(spark, data_dir)


def cosine_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = load_table(spark, data_dir, "review_vectors")
    cats = load_table(spark, data_dir, "category_vectors")
    return cosine_pairs(vectors, cats)


def nearest_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_nearest_categories(spark, data_dir)


def attach_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_reviews(spark, data_dir).select(
        "new_id", "src_pos", "id", "sentiment", "predicted_product_category"
    )


def majority_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return majority_category(attached_reviews(spark, data_dir))


def refine_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refined_reviews(spark, data_dir).select(
        "new_id", "src_pos", "id", "sentiment", "predicted_product_category", "final_category"
    )


# Reference SQL (DuckDB, input tables as views) --------------------------

TOP_LABEL_SQL = f"WITH {rsql.SENTIMENT_CTE} SELECT src_pos, sentiment, confidence FROM sent"

COSINE_SIMILARITY_SQL = f"WITH {rsql.NEAREST_CTE} SELECT src_pos, ordinal, similarity FROM sims"

NEAREST_CATEGORY_SQL = f"WITH {rsql.NEAREST_CTE} SELECT src_pos, ordinal, category, similarity FROM nearest"

ATTACH_PREDICTIONS_SQL = f"""WITH {rsql.REFINED_CTES}
SELECT CAST(new_id AS BIGINT) AS new_id, src_pos, id, sentiment, predicted_product_category FROM attached"""

MAJORITY_CATEGORY_SQL = f"WITH {rsql.REFINED_CTES} SELECT id, final_category, votes FROM majority"

REFINE_CATEGORIES_SQL = f"""WITH {rsql.REFINED_CTES}
SELECT CAST(new_id AS BIGINT) AS new_id, src_pos, id, sentiment, predicted_product_category, final_category
FROM refined"""
