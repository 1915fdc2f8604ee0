"""Streaming jobs over landing folders of arriving files.

``review_stream`` runs one Structured Streaming query over the raw review
files.  Each micro-batch
  1. turns the records into add/retract changes of the deduplicated table
     (compared with the changes written before),
  2. labels the newly added complete reviews with the sentiment model,
  3. turns the changes into signed per-product rollup deltas, with the
     review's saved classifier label.
Each output counts once per batch id, and finished model calls are read from their
log, so a restart repeats no call and counts no change twice.  ``usage_stream`` follows the model call log with
a stateful streaming aggregation per (kind, batch).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import sentiment_input
from revlens.models.backends import LexiconSentiment
from revlens.models.calls import ask_once
from revlens.models.inference import labelled
from revlens.models.services import sentiment_service
from revlens.operators.filters import coerce_flags
from revlens.operators.usage import LEDGER_COLUMNS, call_cost, running_totals
from revlens.streaming.clean_reviews import (
    CHANGE_SCHEMA,
    clean_view,
    complete,
    current_records,
    first_finished,
    first_record_changes,
    read_batches,
    record_stream,
    run_until_caught_up,
    write_batch,
    write_once,
)
from revlens.tables import MODEL_CALLS_SCHEMA, RAW_REVIEWS_SCHEMA

LABEL_SCHEMA = T.StructType([T.StructField("src_pos", T.LongType()), T.StructField("sentiment", T.StringType())])
DELTA_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())]
    + [
        T.StructField(c, T.LongType())
        for c in [
            "count_new_id",
            "count_positive",
            "count_negative",
            "count_neutral",
            "count_didPurchase",
            "count_doRecommend",
            "sum_numHelpful",
            "rating_total",
        ]
    ]
)
USAGE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("calls", T.LongType()),
        T.StructField("failed_calls", T.LongType()),
        T.StructField("input_tokens", T.LongType()),
        T.StructField("output_tokens", T.LongType()),
        T.StructField("total_tokens", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def rollup_deltas(changes: DataFrame, saved_labels: DataFrame) -> DataFrame:
    """Signed per-product contributions of a batch of changes: +1 for an
    added complete review, -1 for a retracted one."""
    typed = coerce_flags(complete(changes)).filter(F.col("id").isNotNull())
    labelled = typed.join(saved_labels.select("src_pos", "sentiment"), "src_pos", "left")
    sign = F.when(F.col("op") == "add", F.lit(1)).otherwise(F.lit(-1))

    def signed(cond):
        return F.sum(F.when(cond, sign).otherwise(F.lit(0))).cast("bigint")

    return labelled.groupBy("id").agg(
        F.sum(sign).cast("bigint").alias("count_new_id"),
        signed(F.col("sentiment") == "positive").alias("count_positive"),
        signed(F.col("sentiment") == "negative").alias("count_negative"),
        signed(F.col("sentiment") == "neutral").alias("count_neutral"),
        F.sum(sign * F.col("did_purchase")).cast("bigint").alias("count_didPurchase"),
        F.sum(sign * F.col("do_recommend")).cast("bigint").alias("count_doRecommend"),
        F.sum(sign * F.col("num_helpful")).cast("bigint").alias("sum_numHelpful"),
        F.sum(sign * F.col("rating")).cast("bigint").alias("rating_total"),
    )


def review_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    saved_labels: DataFrame,
    factory: Callable = LexiconSentiment,
    files_per_batch: int = 1,
) -> None:
    """Run the review stream over the files now in ``landing_dir``."""
    records = record_stream(spark, landing_dir, RAW_REVIEWS_SCHEMA, files_per_batch)
    service = sentiment_service(factory)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:08d}"
        earlier = read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA, before=name)
        changes = write_once(first_record_changes(batch, earlier), f"{out_dir}/changes/{name}")
        mine = spark.read.schema(CHANGE_SCHEMA).parquet(changes)
        if first_finished(spark, f"{out_dir}/labels/{name}") is None:
            added = complete(mine.filter(F.col("op") == "add"))
            to_label = added.select("src_pos", sentiment_input("title", "text").alias("sentiment_input"))
            labels = labelled(to_label, "sentiment_input", ["src_pos"], lambda rows: ask_once(rows, "sentiment_input", service))
            write_once(labels.select("src_pos", "sentiment"), f"{out_dir}/labels/{name}")
        write_once(rollup_deltas(mine, saved_labels), f"{out_dir}/rollup/{name}")

    run_until_caught_up(records, handle, f"{out_dir}/_checkpoint")


def clean_reviews_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return clean_view(read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA))


def sentiment_labels_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Labels of the reviews currently in the clean table."""
    changes = read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA)
    kept = complete(current_records(changes)).select("src_pos")
    labels = read_batches(spark, f"{out_dir}/labels", LABEL_SCHEMA)
    return labels.join(kept, "src_pos", "left_semi")


def product_rollup_table(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = read_batches(spark, f"{out_dir}/rollup", DELTA_SCHEMA)
    sums = deltas.groupBy("id").agg(*[F.sum(c).cast("bigint").alias(c) for c in DELTA_SCHEMA.names[1:]])
    kept = sums.filter(F.col("count_new_id") > 0)
    return kept.select(
        "id",
        "count_new_id",
        "count_positive",
        "count_negative",
        "count_neutral",
        "count_didPurchase",
        "count_doRecommend",
        "sum_numHelpful",
        (F.col("rating_total").cast("double") / F.col("count_new_id").cast("double")).alias("sum_rating"),
    )


def usage_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Stateful per-(kind, batch) usage sums over arriving model calls; every
    micro-batch writes the batches it changed, tagged with its batch id."""
    calls = record_stream(spark, landing_dir, MODEL_CALLS_SCHEMA, files_per_batch)
    sums = calls.groupBy("kind", "batch_no").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("error").alias("failed_calls"),
        F.sum("prompt_tokens").alias("input_tokens"),
        F.sum("completion_tokens").alias("output_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("version", F.lit(batch_id).cast("bigint"))
        write_batch(tagged, f"{out_dir}/usage/batch-{batch_id:08d}")

    query = (
        sums.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def usage_ledger_table(spark: SparkSession, out_dir: str) -> DataFrame:
    versions = read_batches(spark, f"{out_dir}/usage", USAGE_SCHEMA)
    latest = versions.groupBy("kind", "batch_no").agg(F.max_by(F.struct(*USAGE_SCHEMA.names[2:7]), "version").alias("v"))
    per_batch = latest.select(
        "kind",
        "batch_no",
        F.col("v.calls").alias("calls"),
        F.col("v.failed_calls").alias("failed_calls"),
        *[F.coalesce(F.col(f"v.{c}"), F.lit(0)).cast("bigint").alias(c) for c in ["input_tokens", "output_tokens", "total_tokens"]],
    ).withColumn("cost", call_cost(F.col("kind"), F.col("total_tokens")))
    return running_totals(per_batch).select(*LEDGER_COLUMNS)
