"""Batch inference operators: each runs a backend inside ``mapInPandas``.

Rows travel to Python as Arrow batches and are re-cut into the model's own
batch size there; every output row carries its input key, so results never
depend on position, partitioning or retries.  Only the columns a model needs
are selected before the Python boundary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import with_top_label
from revlens.functions.text import clean_summary, parse_list, strip
from revlens.models.backends import (
    ExtractiveSummarizer,
    HashingEmbedder,
    KeywordTopics,
    LexiconSentiment,
    TopicVotes,
)
from revlens.models.calls import ask_once
from revlens.models.services import answers, answers_or_fail, chat_service, embedding_service, sentiment_service, summary_service
from revlens.operators.numbering import dense_positions, number_in_order
from revlens.operators.usage import CHAT_PRICE_PER_MILLION

TOPICS_SYSTEM_PROMPT = (
    "You read customer reviews of electronics. Name six product topics of one or two words "
    "that these reviews are about. Answer with the topics only, separated by commas."
)
CONSOLIDATE_SYSTEM_PROMPT = (
    "Each line below lists product topics found in one batch of reviews. Merge them into six "
    "retail product categories. Answer with the category names only, separated by commas."
)


def class_scores(
    df: DataFrame,
    text_col: str,
    keys: list[str],
    factory: Callable[[], object] = LexiconSentiment,
    batch_size: int = 16,
) -> DataFrame:
    """``keys`` plus ``scores``: the classifier's per-class probabilities."""
    return answers_or_fail(df, keys, text_col, sentiment_service(factory, batch_size))


def classify_sentiment(
    df: DataFrame,
    text_col: str,
    keys: list[str],
    factory: Callable[[], object] = LexiconSentiment,
    batch_size: int = 16,
) -> DataFrame:
    """``keys`` plus ``sentiment`` and ``confidence``; a blank text is neutral
    without a model call."""
    return labelled(df, text_col, keys, lambda rows: class_scores(rows, text_col, keys, factory, batch_size))


def labelled(df: DataFrame, text_col: str, keys: list[str], scored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``keys`` plus ``sentiment`` and ``confidence`` from the ``scores`` that ``scored``
    adds; a blank text is neutral and not scored."""
    blank = F.char_length(strip(F.coalesce(F.col(text_col), F.lit("")))) == 0
    labels = with_top_label(scored(df.filter(~blank)), "scores", keys)
    blanks = df.filter(blank).select(*keys, F.lit("neutral").alias("sentiment"), F.lit(1.0).alias("confidence"))
    return labels.unionByName(blanks)


def embed_text(
    df: DataFrame,
    text_col: str,
    keys: list[str],
    factory: Callable[[], object] = HashingEmbedder,
    batch_size: int = 100,
) -> DataFrame:
    """``keys`` plus ``vector`` (array<float>) and ``tokens`` per row."""
    return answers_or_fail(df, keys, text_col, embedding_service(factory, batch_size))


def review_batches(reviews: DataFrame, batch_size: int = 1000, order_col: str = "new_id",
                   text_col: str = "name_title_text") -> DataFrame:
    """Consecutive batches of ``batch_size`` reviews in ``order_col`` order:
    ``batch_no, reviews, text`` with the texts joined by line breaks.  Each
    group holds at most ``batch_size`` texts.  Positions are found from the order
    column alone; ``order_col`` must be unique, so that texts find theirs."""
    positions = dense_positions(reviews.select(order_col), order_col, "__pos")
    batched = reviews.select(order_col, text_col).join(positions, order_col).withColumn("batch_no", F.floor((F.col("__pos") - 1) / F.lit(batch_size)).cast("bigint") + 1)
    return batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("reviews"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("__pos", text_col))), lambda x: x[text_col]), "\n"
        ).alias("text"),
    )


def complete_rows(
    df: DataFrame, keys: list[str], text_col: str, system_prompt: str, factory: Callable[[], object]
) -> DataFrame:
    """One chat call per row; a failed call gives null answer and tokens and
    its error text, and does not stop the other rows."""
    return answers(df, keys, text_col, chat_service(factory, system_prompt))


def batch_topics(
    reviews: DataFrame, factory: Callable[[], object] = KeywordTopics, batch_size: int = 1000
) -> DataFrame:
    """Topics per batch of consecutive reviews, with token usage and cost."""
    batches = review_batches(reviews, batch_size)
    return topic_answers(complete_rows(batches, ["batch_no", "reviews"], "text", TOPICS_SYSTEM_PROMPT, factory))


def topic_answers(answered: DataFrame) -> DataFrame:
    """Batches with the answers to their topic questions, and what each cost."""
    cost = F.col("total_tokens").cast("double") / F.lit(1_000_000.0) * F.lit(CHAT_PRICE_PER_MILLION)
    return answered.select(
        "batch_no",
        "reviews",
        F.col("answer").alias("topics"),
        "input_tokens",
        "output_tokens",
        "total_tokens",
        cost.alias("cost"),
        "error",
    )


def consolidate_categories(
    answers: DataFrame,
    factory: Callable[[], object] = TopicVotes,
    answers_per_call: int = 200,
    order_col: str = "batch_no",
    text_col: str = "topics",
    tie_col: str | None = None,
) -> DataFrame:
    """Merge topic answers (by ``order_col``, then ``tie_col``) into one category list.

    Answers are merged ``answers_per_call`` at a time; the merged answers are
    merged again until one call holds them all, so no request outgrows its
    bound however many batches there are.  Returns ``ordinal, category``.

    Finished calls are not repeated.  A call that keeps failing, or gives no answer,
    raises an error: without it, the topics of a whole group of batches would be
    missing from the list.
    """
    service = chat_service(factory, CONSOLIDATE_SYSTEM_PROMPT, needs_answer=True)
    tie = F.col(tie_col) if tie_col else F.lit(0)
    level = answers.filter(F.col(text_col).isNotNull()).select(
        F.col(order_col).cast("bigint").alias("o"), tie.cast("bigint").alias("tie"), F.col(text_col).alias("t")
    )
    remaining = level.count()
    while True:
        positioned = number_in_order(level, [F.col("o"), F.col("tie")], F.floor(F.col("o") / (1 << 20)), "__pos")
        grouped = positioned.withColumn("g", F.floor((F.col("__pos") - 1) / F.lit(answers_per_call)).cast("bigint"))
        joined = grouped.groupBy("g").agg(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("__pos", "t"))), lambda x: x["t"]), "\n"
            ).alias("text"),
        )
        merged = ask_once(joined, "text", service).select(F.col("g").alias("o"), F.lit(0).cast("bigint").alias("tie"), F.col("answer").alias("t"))
        if remaining <= answers_per_call:
            final = merged
            break
        remaining = -(-remaining // answers_per_call)
        level = merged.filter(F.col("t").isNotNull())
    items = final.select(F.posexplode(parse_list("t")).alias("ordinal", "category"))
    return items.select(F.col("ordinal").cast("int"), "category")


def summarize_products(
    prompts: DataFrame,
    keys: list[str],
    factory: Callable[[], object] = ExtractiveSummarizer,
    max_new_tokens: int = 120,
    repetition_penalty: float = 1.15,
    no_repeat_ngram_size: int = 6,
    batch_size: int = 8,
) -> DataFrame:
    """``keys`` plus ``llm_summary``: the generated continuation, cleaned."""
    service = summary_service(factory, max_new_tokens, repetition_penalty, no_repeat_ngram_size, batch_size)
    raw = answers_or_fail(prompts, keys, "prompt", service)
    return raw.select(*keys, F.coalesce(clean_summary("raw_text"), F.lit("")).alias("llm_summary"))


__all__ = [
    "batch_topics",
    "class_scores",
    "classify_sentiment",
    "consolidate_categories",
    "embed_text",
    "review_batches",
    "summarize_products",
]
