"""The summary prompt and the written report."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from revlens import storage
from revlens.plans import models, ranking, reports


def test_summary_prompt_holds_name_category_and_digest_start(spark, small_dir):
    digests = {r["category_id"]: r for r in ranking.digests(spark, small_dir).collect()}
    prompts = ranking.summary_prompt_job(spark, small_dir).collect()
    assert len(prompts) == len(digests)
    for p in prompts:
        d = digests[p["category_id"]]
        head = d["summary_reviews_string"][:3500]
        assert d["name"] in p["prompt"] and d["predicted_product_category"] in p["prompt"]
        assert head in p["prompt"] and p["digest_chars"] == len(head)
        assert "50 words" in p["prompt"]


def test_report_is_written_as_two_json_arrays(spark, small_dir):
    out = storage.fresh_path(spark, "report-test")
    rows = models.report(spark, small_dir, out_dir=out)
    assert rows.filter(F.col("llm_summary").isNull()).count() == 0
    assert rows.filter(F.col("llm_summary").rlike("[<>\\n]")).count() == 0
    for side in ("best", "worst"):
        attempt = storage.finished_attempt(spark, f"{out}/{side}")
        text = "\n".join(r["value"] for r in spark.read.text(attempt).collect())
        records = json.loads(text)
        assert len(records) == rows.filter(F.col("side") == side).count()
        assert all(set(r) == {"predicted_product_category", "id", "name", "imageURLs",
                              "summary_reviews_string", "llm_summary"} for r in records)


def test_earlier_reviews_are_kept_without_their_texts(spark, small_dir):
    before = reports.ranking_before(spark, small_dir, reports.datetime(2018, 6, 1))
    saved = storage.finished_attempt(spark, storage.stage_path(spark, "earlier_reviews", before.key))
    assert not {"title", "text", "keys", "name_title_text"} & set(spark.read.parquet(saved).columns)
    texts = [r["name_title_text"] for r in before.picked_texts().collect()]
    assert texts and all(t.startswith("Name: ") for t in texts)
