"""Model-backed jobs: sentiment, embeddings, topics, categories, summaries.

Each takes backend factories with offline defaults.  Calls go through the call log
(``ask_once``), so a rerun after a stop repeats no finished call, and every result
is written once and read by later steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.functions.text import clean_product_name, clean_product_text, clean_summary, merge_title_text, sentiment_input
from revlens.models.backends import ExtractiveSummarizer, HashingEmbedder, KeywordTopics, LexiconSentiment, TopicVotes
from revlens.models.calls import ask_once
from revlens.models.inference import (
    TOPICS_SYSTEM_PROMPT,
    classify_sentiment,
    consolidate_categories,
    embed_text,
    labelled,
    review_batches,
    topic_answers,
)
from revlens.models.services import chat_service, embedding_service, model_name, sentiment_service, summary_service
from revlens.evaluation.kmeans import kmeans_clusters
from revlens.operators.dedup import RECORD_ORDER, keep_first
from revlens.operators.filters import drop_empty_text
from revlens.operators.groups import group_examples, group_keywords
from revlens.operators.similarity import nearest_category
from revlens.operators.usage import embedding_usage
from revlens.operators.ranking import CAT
from revlens.plans.enrich import ENRICH_TABLES, attached_reviews
from revlens.plans.prepare import clean_reviews
from revlens.plans.ranking import Ranking, digests, prompts, saved_ranking
from revlens.sources.json_io import export_json_array
from revlens.tables import load_table, tables_fingerprint

REPORT_COLUMNS = ["side", CAT, "id", "name", "imageURLs", "summary_reviews_string", "llm_summary"]


def _fp(spark: SparkSession, data_dir: str, *params: object) -> str:
    return tables_fingerprint(spark, data_dir, ["raw_reviews"], *params)


def sentiment_side_table(
    spark: SparkSession, data_dir: str, factory: Callable = LexiconSentiment, batch_size: int = 16
) -> DataFrame:
    """``new_id, src_pos, sentiment`` for every clean review."""
    service = sentiment_service(factory, batch_size)

    def build() -> DataFrame:
        inputs = clean_reviews(spark, data_dir).select("new_id", "src_pos", sentiment_input("title", "text").alias("sentiment_input"))
        scored = labelled(inputs, "sentiment_input", ["new_id", "src_pos"], lambda rows: ask_once(rows, "sentiment_input", service))
        return scored.select("new_id", "src_pos", "sentiment")

    return storage.read_or_build(spark, storage.stage_path(spark, "sentiment_stage", _fp(spark, data_dir, service.name)), build)


def topic_batches(
    spark: SparkSession, data_dir: str, factory: Callable = KeywordTopics, batch_size: int = 1000
) -> DataFrame:
    """Batch topics with usage and cost.  A batch whose call keeps failing has its
    error instead; the table then counts as unfinished, and the next run asks again."""
    service = chat_service(factory, TOPICS_SYSTEM_PROMPT)
    path = storage.stage_path(spark, "batch_topics", _fp(spark, data_dir, service.name, batch_size))
    if storage.finished_attempt(spark, path) is None:
        # Written, as they are read for the calls and for the answers.
        batches = storage.write_fresh(review_batches(clean_reviews(spark, data_dir), batch_size), "review_batches")
        answered = storage.write_fresh(topic_answers(ask_once(batches, "text", service, skip_failed=True)), "batch_topics_tried")
        if not answered.where(F.col("error").isNotNull()).isEmpty():
            return answered
        return storage.read_or_build(spark, path, lambda: answered)
    return storage.read_or_build(spark, path, lambda: None)


def category_list(
    spark: SparkSession, data_dir: str, topics_factory: Callable = KeywordTopics, merge_factory: Callable = TopicVotes
) -> tuple[DataFrame, str]:
    """``ordinal, category`` merged from the topic answers there are, and a key that
    names these answers: a list made while some batches failed is not used later."""
    topics = topic_batches(spark, data_dir, topics_factory).where(F.col("error").isNull())
    known = topics.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("batch_no", "topics"))).head()
    key = storage.fingerprint(tuple(known), model_name(merge_factory))
    path = storage.stage_path(spark, "categories", key)
    return storage.read_or_build(spark, path, lambda: consolidate_categories(topics, merge_factory)), key


def review_embeddings(
    spark: SparkSession, data_dir: str, factory: Callable = HashingEmbedder, batch_size: int = 100
) -> DataFrame:
    """``new_id, src_pos, vector, tokens`` for every clean review."""
    service = embedding_service(factory, batch_size)

    def build() -> DataFrame:
        texts = clean_reviews(spark, data_dir).select("new_id", "src_pos", "name_title_text")
        return ask_once(texts, "name_title_text", service).drop("name_title_text")

    return storage.read_or_build(spark, storage.stage_path(spark, "review_embeddings", _fp(spark, data_dir, service.name)), build)


def embedding_costs(spark: SparkSession, data_dir: str, factory: Callable = HashingEmbedder, batch_size: int = 100) -> DataFrame:
    """Token usage and cost of embedding the clean reviews, batch by batch."""
    vectors = review_embeddings(spark, data_dir, factory, batch_size)
    path = storage.stage_path(spark, "embedding_usage", _fp(spark, data_dir, model_name(factory), batch_size))
    return storage.read_or_build(spark, path, lambda: embedding_usage(vectors, batch_size))


def categorized(
    spark: SparkSession,
    data_dir: str,
    topics_factory: Callable = KeywordTopics,
    merge_factory: Callable = TopicVotes,
    embed_factory: Callable = HashingEmbedder,
) -> DataFrame:
    """``new_id, src_pos, predicted_product_category`` from discovered categories."""
    categories, key = category_list(spark, data_dir, topics_factory, merge_factory)
    if categories.isEmpty() and not clean_reviews(spark, data_dir).isEmpty():
        raise RuntimeError("no batch of reviews has topics, so there are no categories")

    def build() -> DataFrame:
        named = ask_once(categories, "category", embedding_service(embed_factory)).select("ordinal", "category", "vector")
        near = nearest_category(review_embeddings(spark, data_dir, embed_factory), named, "vector", ["new_id", "src_pos"])
        return near.select("new_id", "src_pos", F.col("category").alias(CAT))

    path = storage.stage_path(spark, "review_categories", _fp(spark, data_dir, key, model_name(embed_factory)))
    return storage.read_or_build(spark, path, build)


def summarized(digest_rows: DataFrame, factory: Callable = ExtractiveSummarizer) -> DataFrame:
    """Digest rows with their ``prompt`` and ``llm_summary``.  A prompt that was answered
    before, for whatever report, is not sent again."""
    asked = ask_once(prompts(digest_rows).select("side", "category_id", "prompt"), "prompt", summary_service(factory))
    summaries = asked.select("side", "category_id", "prompt", F.coalesce(clean_summary("raw_text"), F.lit("")).alias("llm_summary"))
    return digest_rows.join(summaries, ["side", "category_id"])


def publish(rows: DataFrame, folder: str) -> None:
    """Write the best and the worst products as a JSON array each, once."""
    spark = rows.sparkSession
    for side in ("best", "worst"):
        if storage.finished_attempt(spark, f"{folder}/{side}") is None:
            records = rows.filter(F.col("side") == side).select(*REPORT_COLUMNS[1:])
            export_json_array(records, f"{folder}/{side}/attempt-{uuid.uuid4().hex[:12]}", order=[CAT, "id"])


def report_of(ranking: Ranking, factory: Callable = ExtractiveSummarizer, out_dir: str | None = None) -> DataFrame:
    """The summarized digests of a ranking with their prompts, written once, and
    published as JSON under ``out_dir``."""
    spark = ranking.reviews.sparkSession
    key = storage.fingerprint(ranking.key, summary_service(factory).name)
    rows = storage.read_or_build(spark, storage.stage_path(spark, "summarized", key), lambda: summarized(ranking.digests(), factory))
    publish(rows, out_dir or storage.stage_path(spark, "report", key))
    return rows


def report(
    spark: SparkSession, data_dir: str, factory: Callable = ExtractiveSummarizer, out_dir: str | None = None
) -> DataFrame:
    """Best and worst products with digests and summaries, by the saved scores and vectors."""
    return report_of(saved_ranking(spark, data_dir), factory, out_dir).select(*REPORT_COLUMNS)


def product_clusters(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42, factory: Callable = HashingEmbedder
) -> DataFrame:
    """``src_file, src_pos, product_text, product_cluster, cluster_label`` for the distinct
    simplified product texts of the reviews kept after text deduplication; the first two
    name the first of these reviews with the text.  Written once."""

    def texts() -> DataFrame:
        clean = clean_reviews(spark, data_dir).withColumn("review_text", merge_title_text("title", "text"))
        kept = drop_empty_text(clean, "review_text").select("review_text", "new_id", "name", "keys", *RECORD_ORDER)
        described = clean_product_text(clean_product_name("name"), "keys").alias("product_text")
        products = keep_first(kept, ["review_text"], ["new_id"]).select(described, *RECORD_ORDER)
        distinct = keep_first(products.where(F.col("product_text") != ""), ["product_text"])
        return embed_text(distinct, "product_text", ["product_text", *RECORD_ORDER], factory, 32)

    def clusters() -> DataFrame:
        path = storage.stage_path(spark, "product_text_vectors", _fp(spark, data_dir, model_name(factory), "first reviews"))
        vectors = storage.read_or_build(spark, path, texts)
        found = kmeans_clusters(vectors, "vector", k, seed, [*RECORD_ORDER, "product_text"])
        found = storage.write_fresh(found.withColumnRenamed("cluster", "product_cluster"), "unlabelled_clusters")
        labels = group_keywords(found, "product_cluster", "product_text", "product_text")
        return found.join(labels.select("product_cluster", "cluster_label"), "product_cluster", "left")

    path = storage.stage_path(spark, "product_clusters", _fp(spark, data_dir, model_name(factory), k, seed))
    columns = [*RECORD_ORDER, "product_text", "product_cluster", "cluster_label"]
    return storage.read_or_build(spark, path, clusters).select(*columns)


def cluster_examples(clusters: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` product texts of each cluster, in the order of their reviews, beside
    the cluster's label and its number of ``products``."""
    sizes = clusters.groupBy("product_cluster").agg(F.count(F.lit(1)).alias("products"))
    placed = clusters.withColumn("place", F.struct(*RECORD_ORDER))
    firsts = group_examples(placed, "product_cluster", "place", ["src_pos", "product_text", "cluster_label"], n)
    return firsts.drop("place").join(sizes, "product_cluster")


def filled_predictions(
    spark: SparkSession, data_dir: str, sentiment: Callable = LexiconSentiment, embed: Callable = HashingEmbedder
) -> DataFrame:
    """Every clean review's sentiment and category: the saved ones where there are any,
    else the models' own, marked by ``new_sentiment`` and ``new_category``.

    A new category is the saved one whose name is most similar to the review, both
    embedded by the same model.  Without saved categories there is none to choose.
    """
    labeller, embedder = sentiment_service(sentiment), embedding_service(embed)

    def build() -> DataFrame:
        unlabelled, uncategorized = F.col("sentiment").isNull(), F.col(CAT).isNull()
        # Written, as three steps read it; only reviews that a model must see keep their text.
        known = storage.write_fresh(
            attached_reviews(spark, data_dir).select(
                "src_pos",
                "sentiment",
                CAT,
                F.when(unlabelled, sentiment_input("title", "text")).alias("to_label"),
                F.when(uncategorized, F.col("name_title_text")).alias("to_embed"),
            ),
            "known_predictions",
        )
        labels = labelled(known.where(unlabelled).select("src_pos", "to_label"), "to_label", ["src_pos"], lambda rows: ask_once(rows, "to_label", labeller))
        vectors = ask_once(known.where(uncategorized).select("src_pos", "to_embed"), "to_embed", embedder)
        names = load_table(spark, data_dir, "category_vectors").select("ordinal", "category")
        near = nearest_category(vectors, ask_once(names, "category", embedder))
        both = known.join(labels.select("src_pos", F.col("sentiment").alias("own_sentiment")), "src_pos", "left")
        both = both.join(near.select("src_pos", F.col("category").alias("own_category")), "src_pos", "left")
        return both.select(
            "src_pos",
            F.coalesce("sentiment", "own_sentiment").alias("sentiment"),
            unlabelled.alias("new_sentiment"),
            F.coalesce(CAT, "own_category").alias(CAT),
            uncategorized.alias("new_category"),
        )

    key = tables_fingerprint(spark, data_dir, ENRICH_TABLES, labeller.name, embedder.name)
    return storage.read_or_build(spark, storage.stage_path(spark, "filled_predictions", key), build)


# Jobs ------------------------------------------------------------------


def classify_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_reviews(spark, data_dir)
    inputs = clean.select("src_pos", sentiment_input("title", "text").alias("sentiment_input"))
    return classify_sentiment(inputs, "sentiment_input", ["src_pos"])


def embed_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_reviews(spark, data_dir)
    return embed_text(clean, "name_title_text", ["src_pos"])


def batch_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_batches(spark, data_dir)


def consolidate_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = load_table(spark, data_dir, "model_calls").filter(
        (F.col("kind") == "topics") & F.col("error").isNull() & F.col("response").isNotNull()
    )
    return consolidate_categories(calls, text_col="response", tie_col="call_id")


def summarize_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir).join(
        digests(spark, data_dir).select("side", "category_id", CAT, "id"), ["side", CAT, "id"]
    ).select("side", "category_id", "llm_summary")


def sentiment_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_side_table(spark, data_dir)


def categorize_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorized(spark, data_dir)


def product_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(spark, data_dir)


def embedding_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_costs(spark, data_dir)


def cluster_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_clusters(spark, data_dir)


def kmeans_cluster_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_examples(product_clusters(spark, data_dir))


def fill_missing_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_predictions(spark, data_dir)
