"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes the session and the folder and returns rows per document, page, piece
or vector, with ids and figures instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.chosen_path import near_duplicates
from revlens.llm.language_id import fit_languages, predict_languages
from revlens.llm.line_frequency import judge_quality
from revlens.llm.mixing import mix_sources, repeating_weights
from revlens.llm.packing import pack
from revlens.llm.passages import remove_passages
from revlens.llm.sampling import fold
from revlens.llm.tokens import token_pieces
from revlens.llm.toxicity import fit_toxicity, score_toxicity
from revlens.llm.vector_search import top_products, whole_numbers
from revlens.llm.warc import archive_folder, read_captures, write_archives, write_index

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, SEQUENCE_SEGMENTS = 4096, 256
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, whether it is kept, and a digest of its text without boilerplate."""
    judged = judge_quality(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.withColumn("cleaned_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)).drop("source", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return predict_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back through the capture index."""
    target = archive_folder(spark)
    captures = write_archives(_table(spark, folder, "pages"), target)
    read = read_captures(captures, target, write_index(captures, target))
    as_id = lambda c: F.expr(f"try_cast({c} as long)").alias("page_id" if c == "id" else c)
    return read.select(as_id("id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(documents, repeating_weights(documents, "source", SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from learning."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def packed(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """All documents as pieces in training sequences.  Every token bears loss."""
    pieces = token_pieces(documents, tokenizer_file, most=SEQUENCE_TOKENS)
    needs = pieces.withColumns({"segments": F.lit(1), "loss_tokens": F.col("length")})
    limits = {"length": SEQUENCE_TOKENS, "segments": SEQUENCE_SEGMENTS, "loss_tokens": SEQUENCE_TOKENS}
    return pack(needs, limits, "length").drop("segments", "loss_tokens")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    return packed(_table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near duplicates that every document belongs to."""
    return near_duplicates(_table(spark, folder, "documents")).drop("text_key", "class_key")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    cleaned = remove_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most like each hundredth one, with components in steps of 1/1024."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 1024).alias("vector"))
    found = top_products(vectors, vectors.where("id % 100 = 0"))
    return found.withColumnRenamed("id", "vec_id")
