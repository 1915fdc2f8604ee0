"""Input tables: names, declared schemas and loading from a folder.

A job receives the folder that holds one Parquet dataset per table
(``<dir>/<name>.parquet``).  Schemas are declared, never inferred, so a
changed upstream type fails loudly at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_REVIEW_TEXT_COLUMNS = [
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
]

RAW_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("src_pos", T.LongType()),
        T.StructField("src_file", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in RAW_REVIEW_TEXT_COLUMNS],
        T.StructField("review_date", T.TimestampNTZType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

SCORE_ENTRY = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())]
)

SENTIMENT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("src_pos", T.LongType()),
        T.StructField("scores", T.ArrayType(SCORE_ENTRY)),
        T.StructField("model", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

REVIEW_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("src_pos", T.LongType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("model", T.StringType()),
    ]
)

CATEGORY_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

MODEL_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("called_at", T.TimestampNTZType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("total_tokens", T.LongType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

SUMMARY_DRAFTS_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("new_tokens", T.IntegerType()),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "raw_reviews": RAW_REVIEWS_SCHEMA,
    "sentiment_scores": SENTIMENT_SCORES_SCHEMA,
    "review_vectors": REVIEW_VECTORS_SCHEMA,
    "category_vectors": CATEGORY_VECTORS_SCHEMA,
    "model_calls": MODEL_CALLS_SCHEMA,
    "summary_drafts": SUMMARY_DRAFTS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def tables_fingerprint(spark: SparkSession, data_dir: str, names: list[str], *params: object) -> str:
    """Fingerprint of the files behind the named tables (path, length and
    modification time, metadata only) plus parameters, so a rewritten input
    never reuses a stage built from its old content."""
    from revlens.storage import file_status, fingerprint

    files = [[file_status(spark, f) for f in sorted(load_table(spark, data_dir, n).inputFiles())] for n in names]
    return fingerprint(names, files, params)
