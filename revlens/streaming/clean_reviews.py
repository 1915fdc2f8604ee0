"""Streaming deduplication of review records into a change log.

Records are read as a file stream from a landing folder.  Of each review key the
table holds the record first in (src_file, src_pos) order seen so far; when an
earlier-positioned copy arrives later, the stream writes a ``retract`` of the
old record and an ``add`` of the new one.  Each micro-batch of changes is
written to its own folder named by batch id, and is compared with the changes of
the batches before it, which are the stream's only state.  A batch replayed after a
restart counts once, and the stream checkpoint guarantees each input file counts once.

The clean table is the ``add`` rows that were never retracted, then the
completeness filter (text, title, rating, name) and the integer flags.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import storage
from revlens.operators.dedup import RECORD_ORDER, REVIEW_KEY, keep_first
from revlens.operators.filters import coerce_flags
from revlens.sources.ingest import nullify_missing_tokens
from revlens.tables import RAW_REVIEWS_SCHEMA

RECORD_FIELDS = [f for f in RAW_REVIEWS_SCHEMA.fields]
KEY_DIGEST = "review_key"
CHANGE_SCHEMA = T.StructType([T.StructField("op", T.StringType()), T.StructField(KEY_DIGEST, T.StringType())] + RECORD_FIELDS)
CLEAN_STREAM_COLUMNS = [
    "src_pos",
    "src_file",
    "id",
    "name",
    "title",
    "text",
    "username",
    "rating",
    "do_recommend",
    "did_purchase",
    "num_helpful",
    "review_date",
    "arrived_at",
]


def with_missing_nulled(records: DataFrame) -> DataFrame:
    """Records with a digest of their review key (null and empty text apart)."""
    return nullify_missing_tokens(records).withColumn(KEY_DIGEST, F.sha2(F.to_json(F.struct(*REVIEW_KEY)), 256))


def first_record_changes(records: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add and retract rows that bring the deduplicated table up to date with new ``records``.

    ``earlier`` are the changes of all batches before.  The record held for a key is the
    first one ever added, so only digests and places of the earlier rows are compared;
    whole rows are read for those that are replaced.
    """
    place = F.struct(*RECORD_ORDER)
    keyed = with_missing_nulled(records)
    added = earlier.where(F.col("op") == "add")
    held = added.groupBy(KEY_DIGEST).agg(F.min(place).alias("__held"))
    firsts = keep_first(keyed, [KEY_DIGEST]).join(held, KEY_DIGEST, "left")
    adds = firsts.where(F.col("__held").isNull() | (place < F.col("__held"))).withColumn("op", F.lit("add"))
    places = keyed.groupBy(KEY_DIGEST).agg(F.min(place).alias("__new")).join(held, KEY_DIGEST)
    replaced = places.where("__new < __held").select(KEY_DIGEST, "__held.*")
    retracts = added.join(replaced, [KEY_DIGEST, *RECORD_ORDER], "left_semi").withColumn("op", F.lit("retract"))
    return adds.select(*CHANGE_SCHEMA.names).union(retracts.select(*CHANGE_SCHEMA.names))


def write_batch(batch: DataFrame, batch_dir: str) -> str:
    """Write a micro-batch and return the folder that counts for it.

    A batch that is replayed after a stop is written again, because running it is what
    brings the stream's own state up to date; its first finished copy stays valid.
    """
    batch.write.mode("errorifexists").parquet(f"{batch_dir}/attempt-{uuid.uuid4().hex[:12]}")
    return first_finished(batch.sparkSession, batch_dir)


def first_finished(spark: SparkSession, batch_dir: str) -> str | None:
    """Attempts have random names, so the oldest marker decides, whoever asks."""
    return min(storage.finished_attempts(spark, batch_dir), key=lambda a: storage.file_status(spark, f"{a}/_SUCCESS")[2:] + (a,), default=None)


def write_once(rows: DataFrame, folder: str) -> str:
    """The finished copy in ``folder``; written first if there is none."""
    return first_finished(rows.sparkSession, folder) or write_batch(rows, folder)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: str | None = None) -> DataFrame:
    """All finished micro-batch outputs under ``root``, or those named ``before`` one."""
    paths = []
    for name in storage.list_children(spark, root):
        if before is not None and name >= before:
            continue
        done = first_finished(spark, f"{root}/{name}")
        if done is not None:
            paths.append(done)
    if not paths:
        return storage.no_rows(spark, schema)
    return spark.read.schema(schema).parquet(*paths)


def record_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Files of ``landing_dir`` as a stream, oldest first, a few per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint_dir: str) -> None:
    """Process everything available now, batch by batch, then stop; the
    checkpoint lets a later run resume where this one ended."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_records(changes: DataFrame) -> DataFrame:
    """Records added and never retracted: the deduplicated records."""
    adds = changes.filter(F.col("op") == "add")
    retracts = changes.filter(F.col("op") == "retract").select("src_pos")
    return adds.join(retracts, "src_pos", "left_anti")


def complete(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("text").isNotNull() & F.col("title").isNotNull() & F.col("rating").isNotNull() & F.col("name").isNotNull()
    )


def clean_view(changes: DataFrame) -> DataFrame:
    """The clean review table: deduplicated, complete, flags as int."""
    return coerce_flags(complete(current_records(changes))).select(*CLEAN_STREAM_COLUMNS)
