"""Classifiers by held-out accuracy, mixes by their targets, and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import queries
from revlens.llm.language_id import fit_languages, predict_languages
from revlens.llm.mixing import mix_sources, repeated, repeating_weights, source_targets
from revlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def test_languages_of_held_out_documents(spark, sf_dir):
    languages = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf_dir).where("held_out").join(languages, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_toxicity_of_held_out_documents(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    found = queries.document_toxicity(spark, sf_dir).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("double"))).first()[0] > 0.9


def test_folding_exceptions_and_length(spark):
    # Made-up texts: a mild insult, disguised in several ways, and a harmless phrase.
    texts = ["you fool", "you F00L!", "you fооl", "april fool day", "foolproof", "", None]
    model = ToxicityModel({" fool ": 6.0}, ("april fool day",))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(rows, model).orderBy("doc_id").collect()] == [1, 1, 1, 0, 0, 0, 0]


def test_harmless_phrases_are_learned(spark, prose):
    # Made-up texts: one insult, and a phrase in which the same word is harmless.
    rows = [(i, f"{prose(i, 20)} {'you zounder' if i % 3 == 0 else 'river zounder' if i % 3 == 1 and i < 60 else 'plain'} {prose(-i - 1, 20)}") for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(documents, documents.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    assert " zounder " in model.weights and "river zounder" in model.exceptions and "you zounder" not in model.exceptions
    asked = spark.createDataFrame([(1, "a river zounder"), (2, "you zounder")], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(asked, model).orderBy("doc_id").collect()] == [0, 1]


def test_every_language_is_learned(spark):
    # Made-up languages, each with a word of its own.
    word = lambda i: "".join(chr(97 + i // 26**p % 26) for p in range(3)) * 3
    documents = spark.createDataFrame([(i, f"{word(i * 7)} {word(i * 7)}", f"l{i}") for i in range(700)], "doc_id long, text string, lang string")
    for size in (1 << 28, 1 << 23):
        model = fit_languages(documents, model_bytes=size)
        assert len(model.languages) == 700 and model.log_probabilities.nbytes <= size + 4 * 700
        assert predict_languages(documents, model).where("lang = lang_pred").count() > 690


def test_targets_share_out_what_is_cut_off(spark):
    rows = spark.createDataFrame([("a", 10, 5.0), ("b", 1000, 2.0), ("c", 400, 1.0), (None, 0, 5.0)], "s string, source_size long, weight double")
    found = {r.s: r.target for r in source_targets(rows).collect()}
    assert found["a"] == 30 and found[None] == 0
    assert found["b"] == pytest.approx(1380 * 2 / 3) and found["c"] == pytest.approx(1380 / 3)


def test_mix_comes_near_its_targets(spark, sf_dir):
    mixed = queries.mixed_documents(spark, sf_dir)
    sources = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source")
    off = mixed.join(sources, "doc_id").groupBy("source").agg((F.abs(F.sum("taken") - F.first("target")) / F.first("target")).alias("off"))
    assert off.agg(F.max("off")).first()[0] < 0.1
    assert mixed.where("taken > 3 * size").isEmpty()
    assert sorted(mixed.collect()) == sorted(queries.mixed_documents(spark, sf_dir).collect())


def test_repeated_rows_follow_copies(spark, odd_documents):
    mixed = mix_sources(odd_documents, repeating_weights(odd_documents, "source", (5.0, 1.0)))
    assert mixed.count() == odd_documents.count()
    assert repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_unlabelled_documents_are_undetermined(odd_documents):
    model = fit_languages(odd_documents.where("lang = 'none such'"))
    assert {r.lang_pred for r in predict_languages(odd_documents, model).collect()} == {"und"}


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_stages_take_odd_and_empty_tables(spark, odd_documents, rows):
    documents = odd_documents if rows == "odd" else odd_documents.where("false")
    for name, stage in corpus_pipeline.STAGES:
        found = corpus_pipeline.written(stage(spark, documents, ""), "stage")
        assert (found.count() > 0) == (rows == "odd"), name
        if name != "pack sequences":
            assert found.columns == documents.columns
