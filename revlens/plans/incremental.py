"""Incremental load of raw records into the keyed table of deduplicated reviews.

Records arrive by calendar day.  Each merge call takes the days not yet
merged, oldest first, and computes for every (review key, day) the record
that would replace the table's current one, that is, the first record in
(src_file, src_pos) order, if it comes before everything already held.  Those
upserts are written in one pass, tagged with their arrival day, and the merged
days with their folder are appended to a manifest.  The table is the first
record per key over all upserts in the manifest, so it always equals a full
rebuild; a day already in the manifest is never merged again, so repeating
a merge changes nothing, and a stop between the write and the manifest
leaves only an unlisted folder that is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import storage
from revlens.operators.dedup import RECORD_ORDER, REVIEW_KEY, keep_first

TABLE_COLUMNS = [
    "src_pos",
    "src_file",
    "id",
    "date_added",
    "date_updated",
    "name",
    "title",
    "text",
    "username",
    "rating",
    "num_helpful",
    "arrived_at",
]


def _manifest_path(table_dir: str) -> str:
    return f"{table_dir}/manifest"


def merged_days(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``day, folder`` of the days merged so far, or None before the first merge."""
    paths = [
        f"{_manifest_path(table_dir)}/{n}"
        for n in storage.list_children(spark, _manifest_path(table_dir))
        if storage.is_complete(spark, f"{_manifest_path(table_dir)}/{n}")
    ]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The keyed table: first record per review key over all merged upserts."""
    manifest = merged_days(spark, table_dir)
    if manifest is None:
        return None
    folders = sorted({r["folder"] for r in manifest.select("folder").distinct().collect()})
    frames = [spark.read.parquet(f) for f in folders]
    upserts = frames[0]
    for f in frames[1:]:
        upserts = upserts.unionByName(f)
    return keep_first(upserts.select(*TABLE_COLUMNS), REVIEW_KEY, RECORD_ORDER)


def merge_days(spark: SparkSession, table_dir: str, records: DataFrame, until_day: str | None = None) -> int:
    """Merge the arrival days of ``records`` not yet merged (up to
    ``until_day`` if given, inclusive); returns the number of days merged."""
    with_day = records.select(*TABLE_COLUMNS).withColumn("day", F.to_date("arrived_at").cast("string"))
    manifest = merged_days(spark, table_dir)
    pending = with_day.select("day").distinct()
    if manifest is not None:
        pending = pending.join(manifest.select("day"), "day", "left_anti")
    if until_day is not None:
        pending = pending.filter(F.col("day") <= until_day)
    # One row per arrival day: a calendar bounds it.
    days = [r["day"] for r in pending.collect()]
    if not days:
        return 0
    batch = with_day.join(F.broadcast(pending), "day")
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    day_first = keep_first(batch, [*REVIEW_KEY, "day"], RECORD_ORDER).withColumn("__o", order)
    held = current_table(spark, table_dir)
    if held is not None:
        prior = held.select(*REVIEW_KEY, order.alias("__held"))
        day_first = day_first.join(prior, REVIEW_KEY, "left")
    else:
        day_first = day_first.withColumn("__held", F.lit(None).cast(day_first.schema["__o"].dataType))
    w = Window.partitionBy(*REVIEW_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.min("__o").over(w)
    flagged = day_first.withColumn("__before", F.least(best_before, F.col("__held")))
    upserts = flagged.filter(F.col("__before").isNull() | (F.col("__o") < F.col("__before")))
    folder = f"{table_dir}/upserts/batch-{uuid.uuid4().hex[:12]}"
    upserts.select(*TABLE_COLUMNS, "day").write.mode("errorifexists").parquet(folder)
    entries = spark.createDataFrame([(d, folder) for d in sorted(days)], "day string, folder string")
    entries.coalesce(1).write.mode("errorifexists").parquet(f"{_manifest_path(table_dir)}/entry-{uuid.uuid4().hex[:12]}")
    return len(days)
