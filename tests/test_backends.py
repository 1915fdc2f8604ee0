"""Model operators with fake backends: failures, batch sizes, empty partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.models.backends import Completion
from revlens.models.inference import batch_topics, classify_sentiment, complete_rows, consolidate_categories, embed_text


def test_failed_calls_are_recorded_and_do_not_stop_others(spark):
    class FlakyTopics:
        def complete(self, system, user):
            if "odd" in user:
                raise TimeoutError("made-up service timeout")
            return Completion("Tablets, Cases", 10, 2)

    rows = [(i, f"Name: n Title: t Review: {'odd' if i % 2 else 'even'} {i}") for i in range(1, 7)]
    reviews = spark.createDataFrame(rows, "new_id long, name_title_text string")
    out = {r["batch_no"]: r for r in batch_topics(reviews, FlakyTopics, batch_size=1).collect()}
    assert len(out) == 6
    failed = sorted(b for b, r in out.items() if r["error"] is not None)
    assert failed == [1, 3, 5]
    assert all(out[b]["topics"] is None and out[b]["total_tokens"] is None for b in failed)
    assert out[2]["cost"] == pytest.approx(12 / 1e6 * 0.15)


def test_models_see_at_most_their_batch_size(spark):
    class Strict:
        labels = ("negative", "neutral", "positive")

        def score(self, texts):
            if len(texts) > 4:
                raise AssertionError("batch larger than the model batch size")
            return [[("negative", 0.1), ("neutral", 0.2), ("positive", 0.7)] for _ in texts]

    df = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "src_pos long, t string").repartition(3)
    out = classify_sentiment(df, "t", ["src_pos"], Strict, batch_size=4)
    assert out.count() == 50 and out.filter(F.col("sentiment") != "positive").count() == 0


def test_empty_partitions_and_wrong_lengths(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, t string").repartition(16)
    assert embed_text(df, "t", ["k"]).count() == 2

    class Short:
        def embed(self, texts):
            import numpy as np

            return np.zeros((max(0, len(texts) - 1), 4), dtype="float32"), [0] * len(texts)

    with pytest.raises(Exception):
        embed_text(df.coalesce(1), "t", ["k"], Short).collect()


def test_merge_in_rounds_reaches_one_list(spark):
    answers = spark.createDataFrame([(i, f"Tablets, Topic{i % 3}") for i in range(1, 26)], "batch_no long, topics string")
    cats = consolidate_categories(answers, answers_per_call=4).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in cats] == list(range(len(cats)))
    assert cats[0]["category"] == "Tablets"


def test_complete_rows_keeps_keys(spark):
    class Echo:
        def complete(self, system, user):
            return Completion(user.upper(), 1, 1)

    df = spark.createDataFrame([(3, "x"), (1, "y")], "k long, t string")
    got = {r["k"]: r["answer"] for r in complete_rows(df, ["k"], "t", "sys", Echo).collect()}
    assert got == {3: "X", 1: "Y"}
