"""Preparation of the clean review table, which every later stage reads.

raw_reviews -> landing table (missing tokens as null, written once)
            -> keep first copy per review key
            -> drop incomplete (text, title, rating)
            -> seeded shuffle and new_id 1..N
            -> drop unnamed (so ids have gaps)
            -> int flags, name_title_text
            -> clean table (written once)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import reference_sql as rsql
from revlens import storage
from revlens.functions.text import name_title_text
from revlens.operators.dedup import dedup_reviews, rejected_records
from revlens.operators.filters import coerce_flags, drop_incomplete, drop_unnamed
from revlens.operators.numbering import shuffle_and_number
from revlens.sources.ingest import ingest_review_records
from revlens.tables import load_table, table_path, tables_fingerprint

CLEAN_COLUMNS = [
    "new_id",
    "src_file",
    "src_pos",
    "id",
    "date_added",
    "date_updated",
    "name",
    "keys",
    "image_urls",
    "asins",
    "primary_categories",
    "source_urls",
    "title",
    "text",
    "username",
    "rating",
    "do_recommend",
    "did_purchase",
    "num_helpful",
    "review_date",
    "arrived_at",
    "name_title_text",
]


REJECTED_COLUMNS = ["src_pos", "src_file", "reason", "first_src_pos", "lost", "id", "name", "title", "text", "rating"]


def prepare_reviews(records: DataFrame, seed: int = 42) -> DataFrame:
    """Landing records to the clean review table: keep first copies, drop incomplete,
    number, drop unnamed, int flags, labelled text.

    Up to the numbers, only the positions of the records are handled.  Whole records
    are moved once, to a hash table of these numbers, and never sorted.
    """
    # Written, as numbering reads it several times.
    complete = storage.write_fresh(drop_incomplete(dedup_reviews(records)).select("src_pos"), "complete_positions")
    numbers = shuffle_and_number(complete, seed=seed)
    typed = coerce_flags(drop_unnamed(records).join(numbers.hint("shuffle_hash"), "src_pos"))
    out = typed.withColumn("name_title_text", name_title_text("name", "title", "text"))
    return out.select(*CLEAN_COLUMNS)


def landing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review landing table for ``data_dir``, written on first use."""
    # The file's own schema: a declared one would fill a missing column with nulls.
    raw = spark.read.parquet(table_path(data_dir, "raw_reviews"))
    path = storage.stage_path(spark, "landing_reviews", tables_fingerprint(spark, data_dir, ["raw_reviews"]))
    return storage.read_or_build(spark, path, lambda: ingest_review_records(raw))


def clean_reviews(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The clean review table for ``data_dir``, written once and read back."""
    landing = landing_reviews(spark, data_dir)
    path = storage.stage_path(spark, "clean_reviews", tables_fingerprint(spark, data_dir, ["raw_reviews"], seed))
    return storage.read_or_build(spark, path, lambda: prepare_reviews(landing, seed))


def deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record per review key with its copy count, written once."""
    landing = landing_reviews(spark, data_dir)
    path = storage.stage_path(spark, "deduplicated_reviews", tables_fingerprint(spark, data_dir, ["raw_reviews"]))
    return storage.read_or_build(spark, path, lambda: dedup_reviews(landing))


def complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(deduplicated_reviews(spark, data_dir).drop("copies"))


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record that is not in the clean table, as it was read, and why; written once."""

    def build() -> DataFrame:
        rejected = rejected_records(landing_reviews(spark, data_dir), deduplicated_reviews(spark, data_dir))
        as_read = load_table(spark, data_dir, "raw_reviews").select("src_pos", "src_file", "id", "name", "title", "text", "rating")
        return rejected.join(as_read, "src_pos").select(*REJECTED_COLUMNS)

    path = storage.stage_path(spark, "rejected_reviews", tables_fingerprint(spark, data_dir, ["raw_reviews"]))
    return storage.read_or_build(spark, path, build)


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Number of rejected records per source file and reason."""
    return rejected.groupBy("src_file", "reason").agg(F.count(F.lit(1)).alias("records"), F.count_if("lost").alias("lost"))


# Jobs over a folder of input tables ------------------------------------


def ingest_review_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_reviews(spark, data_dir)


def dedup_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated_reviews(spark, data_dir).select(
        "src_pos", "src_file", "id", "date_added", "date_updated", "title", "text",
        "username", "rating", "num_helpful", "copies",
    )


def drop_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_reviews(spark, data_dir).select("src_pos", "id", "title", "text", "rating")


def drop_unnamed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_unnamed(complete_reviews(spark, data_dir)).select("src_pos", "id", "name")


def coerce_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_flags(landing_reviews(spark, data_dir)).select(
        "src_pos", "rating", "do_recommend", "did_purchase", "num_helpful"
    )


def shuffle_and_number_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return shuffle_and_number(complete_reviews(spark, data_dir), seed=seed).select("src_pos", "new_id")


def prepare_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(spark, data_dir)


def rejected_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected records; their number per file and reason is written beside them."""
    rejected = rejected_reviews(spark, data_dir)
    path = storage.stage_path(spark, "rejection_counts", tables_fingerprint(spark, data_dir, ["raw_reviews"]))
    storage.read_or_build(spark, path, lambda: rejection_counts(rejected))
    return rejected


def name_title_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(spark, data_dir).select("src_pos", "name_title_text")



# Reference SQL (DuckDB, input tables as views) --------------------------

INGEST_REVIEW_FILES_SQL = f"WITH {rsql.CLEAN_CTES} SELECT * FROM landing"

DEDUP_REVIEWS_SQL = f"""WITH {rsql.CLEAN_CTES}
SELECT src_pos, src_file, id, date_added, date_updated, title, text, username, rating, num_helpful, copies
FROM dedup"""

DROP_INCOMPLETE_SQL = f"WITH {rsql.CLEAN_CTES} SELECT src_pos, id, title, text, rating FROM complete"

DROP_UNNAMED_SQL = f"WITH {rsql.CLEAN_CTES} SELECT src_pos, id, name FROM complete WHERE name IS NOT NULL"

COERCE_FLAGS_SQL = f"""WITH {rsql.CLEAN_CTES}
SELECT src_pos, {rsql.coerce_sql('rating')} AS rating, {rsql.coerce_sql('do_recommend')} AS do_recommend,
  {rsql.coerce_sql('did_purchase')} AS did_purchase, {rsql.coerce_sql('num_helpful')} AS num_helpful
FROM landing"""

SHUFFLE_AND_NUMBER_SQL = f"WITH {rsql.CLEAN_CTES} SELECT src_pos, CAST(new_id AS BIGINT) AS new_id FROM numbered"

PREPARE_REVIEWS_SQL = f"""WITH {rsql.CLEAN_CTES}
SELECT {', '.join('CAST(new_id AS BIGINT) AS new_id' if c == 'new_id' else c for c in CLEAN_COLUMNS)} FROM clean"""

NAME_TITLE_TEXT_SQL = f"WITH {rsql.CLEAN_CTES} SELECT src_pos, name_title_text FROM clean"

REJECTED_REVIEWS_SQL = f"""WITH {rsql.CLEAN_CTES},
keyed AS (
  SELECT *, first_value(struct_pack(p := src_pos, ok := text IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL, n := name))
    OVER (PARTITION BY id, date_added, date_updated, text, title, username ORDER BY src_file, src_pos) AS f
  FROM landing)
SELECT r.src_pos, r.src_file,
  CASE WHEN keyed.f.p <> r.src_pos THEN 'duplicate' WHEN NOT keyed.f.ok THEN 'incomplete' ELSE 'unnamed' END AS reason,
  keyed.f.p AS first_src_pos, NOT keyed.f.ok OR keyed.f.n IS NULL AS lost, r.id, r.name, r.title, r.text, r.rating
FROM keyed JOIN raw_reviews r USING (src_pos)
WHERE r.src_pos NOT IN (SELECT src_pos FROM clean)"""
