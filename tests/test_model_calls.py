"""Finished model calls are never repeated, and failed ones never count as finished."""

from __future__ import annotations

import functools
import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from revlens.models.backends import ExtractiveSummarizer, HashingEmbedder, KeywordTopics, LexiconSentiment, TopicVotes
from revlens.models.calls import ask_once, call_log
from revlens.models.services import embedding_service, model_name, sentiment_service
from revlens.plans import enrich, models, reports
from revlens.plans.prepare import clean_reviews

BACKENDS = {
    "sentiment": (LexiconSentiment, "score"),
    "topics": (KeywordTopics, "complete"),
    "merge": (TopicVotes, "complete"),
    "embed": (HashingEmbedder, "embed"),
    "summary": (ExtractiveSummarizer, "generate"),
}


class Watched:
    """An offline model that notes every text it is sent, in files because calls run
    in workers, and fails while a file named ``down`` exists, or for texts with ``bad``."""

    def __init__(self, folder: str, kind: str, bad: str | None = None):
        base, method = BACKENDS[kind]
        model = base()

        def call(*args):
            texts = [args[1]] if method == "complete" else args[0]
            if os.path.exists(f"{folder}/down") or any(bad and bad in t for t in texts):
                raise TimeoutError("made-up outage")
            with open(f"{folder}/{kind}-{uuid.uuid4().hex}", "w") as note:
                note.write("\0".join(texts))
            return getattr(model, method)(*args)

        setattr(self, method, call)


def sent(folder, kind: str) -> list[str]:
    return [text for note in folder.glob(f"{kind}-*") for text in note.read_text().split("\0")]


def test_a_stopped_stage_repeats_only_its_last_group(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"text {i % 60}") for i in range(90)], "k long, t string")
    service = lambda bad: replace(embedding_service(functools.partial(Watched, str(tmp_path), "embed", bad=bad), 1), group_rows=10)
    stopped = service("text 7")
    with pytest.raises(RuntimeError, match="made-up outage"):
        ask_once(rows, "t", stopped, attempts=2)
    assert sorted(sent(tmp_path, "embed")) == sorted(f"text {i}" for i in range(60) if i != 7)
    assert call_log(spark, stopped).where("error is null").count() == 59
    # The same model once it is back: the name is stated, as its arguments differ.
    back = replace(stopped, factory=functools.partial(Watched, str(tmp_path), "embed"))
    back.factory.model_name = model_name(stopped.factory)
    assert back.name == stopped.name
    answered = ask_once(rows, "t", back)
    assert answered.count() == 90 and answered.where("vector is null").isEmpty()
    assert len(sent(tmp_path, "embed")) == 60


def test_models_and_settings_have_logs_of_their_own(spark):
    names = {
        sentiment_service(LexiconSentiment).name,
        embedding_service(HashingEmbedder).name,
        embedding_service(functools.partial(HashingEmbedder, 8)).name,
        embedding_service(functools.partial(HashingEmbedder, dim=32)).name,
        *[embedding_service(lambda size=size: HashingEmbedder(size)).name for size in (4,)],
    }
    assert len(names) == 5
    rows = spark.createDataFrame([("good tablet",)], "t string")
    for size in (8, 32):
        answer = ask_once(rows, "t", embedding_service(functools.partial(HashingEmbedder, size))).head()
        assert len(answer.vector) == size


def test_categories_recover_from_an_outage(spark, small_dir, tmp_path):
    backends = {f"{kind}_factory": functools.partial(Watched, str(tmp_path), kind) for kind in ("topics", "merge", "embed")}
    (tmp_path / "down").touch()
    with pytest.raises(RuntimeError):
        models.categorized(spark, small_dir, **backends)
    (tmp_path / "down").unlink()
    rows = models.categorized(spark, small_dir, **backends)
    assert rows.count() == clean_reviews(spark, small_dir).count()
    names = {r.category for r in models.category_list(spark, small_dir, backends["topics_factory"], backends["merge_factory"])[0].collect()}
    assert {r[0] for r in rows.select("predicted_product_category").distinct().collect()} <= names


def test_site_report_from_raw_reviews_alone(spark, small_dir, tmp_path):
    (tmp_path / "raw_reviews.parquet").symlink_to(os.path.join(small_dir, "raw_reviews.parquet"))
    backends = {kind: functools.partial(Watched, str(tmp_path), kind) for kind in BACKENDS}
    rows = reports.site_report(spark, str(tmp_path), out_dir=f"{tmp_path}/site", **backends)
    found = rows.collect()

    supported = clean_reviews(spark, small_dir).where("id is not null").groupBy("id").count().where("count >= 5")
    assert sorted(r.id for r in found) == sorted(r.id for r in supported.collect())
    for r in found:
        side = "best" if r.best_rank_in_category <= 3 else "worst" if r.worst_rank_in_category <= 3 else None
        assert r.side == side and (r.llm_summary is None) == (r.summary_reviews_string is None) == (side is None)
    for category in {r.predicted_product_category for r in found}:
        scores = sorted({r.total_score_1 for r in found if r.predicted_product_category == category}, reverse=True)
        for r in found:
            if r.predicted_product_category == category:
                assert scores[r.best_rank_in_category - 1] == r.total_score_1 == scores[-r.worst_rank_in_category]
    assert all(list(tmp_path.glob(f"site/{side}/attempt-*/_SUCCESS")) for side in ("best", "worst"))

    calls = {kind: sent(tmp_path, kind) for kind in BACKENDS}
    assert all(calls.values()) and all(len(texts) == len(set(texts)) for texts in calls.values())
    again = reports.site_report(spark, str(tmp_path), **backends)
    assert sorted(again.collect(), key=str) == sorted(found, key=str)
    assert {kind: len(sent(tmp_path, kind)) for kind in BACKENDS} == {kind: len(texts) for kind, texts in calls.items()}


def test_refreshed_report_asks_only_for_changed_prompts(spark, small_dir, tmp_path):
    factory = functools.partial(Watched, str(tmp_path), "summary")
    old = models.report_of(reports.ranking_before(spark, small_dir, reports.datetime(2019, 1, 1)), factory)
    old_prompts = {r.prompt for r in old.collect()}
    assert set(sent(tmp_path, "summary")) == old_prompts

    rows = reports.refreshed_report(spark, small_dir, reports.datetime(2019, 1, 1), factory).collect()
    new = {r.id: r for r in models.report_of(reports.saved_ranking(spark, small_dir), factory).collect()}
    olds = {r.id: r for r in old.collect()}
    assert {r.id for r in rows} == set(new) | set(olds) and len(rows) == len(set(new) | set(olds))
    for r in rows:
        before, after = olds.get(r.id), new.get(r.id)
        assert (r.old_side, r.new_side) == (before and before.side, after and after.side)
        assert r.reused == bool(before and after and before.prompt == after.prompt)
        assert not r.reused or r.old_summary == r.new_summary
    assert any(r.reused for r in rows) and not all(r.reused for r in rows)
    asked = sent(tmp_path, "summary")
    assert len(asked) == len(set(asked)) and set(asked) == old_prompts | {r.prompt for r in new.values()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_models_fill_only_missing_predictions(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    backends = {kind: functools.partial(Watched, str(tmp_path), kind) for kind in ("sentiment", "embed")}
    rows = {r.src_pos: r for r in models.filled_predictions(spark, data_dir, **backends).collect()}
    saved = {r.src_pos: r for r in enrich.attached_reviews(spark, data_dir).collect()}
    names = {r.category for r in spark.read.parquet(f"{data_dir}/category_vectors.parquet").collect()}
    assert set(rows) == set(saved)
    for src_pos, r in rows.items():
        sentiment, category = saved[src_pos].sentiment, saved[src_pos].predicted_product_category
        assert r.new_sentiment == (sentiment is None) and r.sentiment == (sentiment or r.sentiment) in ("positive", "negative", "neutral")
        assert r.new_category == (category is None) and r.predicted_product_category == (category or r.predicted_product_category) in names
    assert any(r.new_sentiment for r in rows.values()) and any(r.new_category for r in rows.values())

    asked = {kind: sent(tmp_path, kind) for kind in backends}
    missing = {saved[p].name_title_text for p, r in rows.items() if r.new_category}
    assert sorted(asked["embed"]) == sorted(missing | names)
    assert 0 < len(asked["sentiment"]) <= sum(r.new_sentiment for r in rows.values())
    models.filled_predictions(spark, data_dir, **backends).collect()
    assert {kind: len(sent(tmp_path, kind)) for kind in backends} == {kind: len(texts) for kind, texts in asked.items()}
