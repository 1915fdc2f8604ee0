"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns documents
again; the last returns the pieces of training sequences.  ``run`` writes every
stage as Parquet in the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.chosen_path import near_duplicates
from revlens.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from revlens.llm.mixing import mix_sources, repeated, repeating_weights
from revlens.llm.passages import remove_passages
from revlens.llm.queries import SOURCE_WEIGHTS, packed, tokenizer_file
from revlens.llm.tables import written


def identify_languages(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or no language
    more likely than all others together.  A missing ``lang`` is filled in."""
    predicted = predict_languages(documents.drop("lang_pred", "score"), fit_languages(documents))
    known = predicted.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0.5))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near duplicates: that with
    the smallest id.  If a group has several texts of that id, one of them stays."""
    classes = near_duplicates(documents)
    order = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "text_key")
    kept = written(classes.groupBy("class_key").agg(F.min_by(F.struct("doc_id", "text_key"), order).alias("kept")).select("kept.*"), "kept-documents")
    keyed = documents.withColumn("_text", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("text_key"))
    return keyed.join(kept.withColumnRenamed("doc_id", "_kept"), same).dropDuplicates(["_text"]).select(*documents.columns)


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has.  A document
    that consisted of such passages only goes."""
    cleaned = remove_passages(documents).where((F.col("n_removed") < F.col("n_words")) | (F.col("n_removed") == 0))
    return cleaned.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.char_length("text").cast("long")).select(*documents.columns)


def mix_to_weights(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target shares."""
    mixed = mix_sources(documents, repeating_weights(documents, "source", SOURCE_WEIGHTS))
    return repeated(mixed).select(*documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packed(documents, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop repeated passages", drop_repeated_passages),
    ("mix sources", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
