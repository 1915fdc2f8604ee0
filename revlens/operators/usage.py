"""Token usage and cost of model calls, per batch and running per service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.numbering import dense_positions, running_sums

# Assumed prices in dollars per million tokens, by kind of call.
CHAT_PRICE_PER_MILLION = 0.15
EMBEDDING_PRICE_PER_MILLION = 0.02


def call_cost(kind: Column, total_tokens: Column) -> Column:
    """Cost of ``total_tokens``: chat kinds at 0.15 per million, embeddings at
    0.02 per million rounded to 6 decimals."""
    per_million = total_tokens.cast("double") / F.lit(1_000_000.0)
    return (
        F.when(kind == "embeddings", F.round(per_million * F.lit(EMBEDDING_PRICE_PER_MILLION), 6))
        .otherwise(per_million * F.lit(CHAT_PRICE_PER_MILLION))
    )


def batch_usage(calls: DataFrame) -> DataFrame:
    """One row per (kind, batch_no): calls, failed calls, token sums, cost."""
    per_batch = calls.groupBy("kind", "batch_no").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.col("error")).alias("failed_calls"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
    )
    return per_batch.withColumn("cost", call_cost(F.col("kind"), F.col("total_tokens")))


def running_totals(per_batch: DataFrame) -> DataFrame:
    """Running tokens and cost over the batches of each kind, by batch_no."""
    order = [F.col("kind"), F.col("batch_no")]
    return running_sums(per_batch, order, {"running_tokens": "total_tokens", "running_cost": "cost"}, ["kind"])


def embedding_usage(embedded: DataFrame, batch_size: int = 100) -> DataFrame:
    """Tokens and cost per batch of consecutive reviews, and up to it, from the
    ``new_id`` and ``tokens`` of every embedded review."""
    positions = dense_positions(embedded.select("new_id", "tokens"), "new_id")
    batch = (F.floor((F.col("position") - 1) / batch_size) + 1).cast("bigint").alias("batch_no")
    batches = positions.groupBy(batch).agg(F.count(F.lit(1)).cast("int").alias("reviews"), F.sum("tokens").alias("tokens"))
    per_million = lambda tokens: F.col(tokens) / F.lit(1_000_000.0) * F.lit(EMBEDDING_PRICE_PER_MILLION)
    summed = running_sums(batches, [F.col("batch_no")], {"total_tokens": "tokens"})
    cost, total = F.round(per_million("tokens"), 6), per_million("total_tokens")
    return summed.select("batch_no", "reviews", "tokens", cost.alias("cost"), "total_tokens", total.alias("total_cost"))


LEDGER_COLUMNS = [
    "kind",
    "batch_no",
    "calls",
    "failed_calls",
    "input_tokens",
    "output_tokens",
    "total_tokens",
    "cost",
    "running_tokens",
    "running_cost",
]


def usage_ledger(calls: DataFrame) -> DataFrame:
    return running_totals(batch_usage(calls)).select(*LEDGER_COLUMNS)
