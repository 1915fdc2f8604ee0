"""Missing columns, absent tables and failing model calls."""

from __future__ import annotations

import pytest

from revlens.models.backends import TopicVotes
from revlens.models.inference import consolidate_categories
from revlens.plans.evaluation import labelled_sentiments
from revlens.plans.prepare import ingest_review_files_job
from revlens.tables import load_table


def test_missing_required_column_stops_the_ingest(spark, small_dir, tmp_path):
    load_table(spark, small_dir, "raw_reviews").drop("rating").write.parquet(f"{tmp_path}/raw_reviews.parquet")
    with pytest.raises(ValueError, match="rating"):
        ingest_review_files_job(spark, str(tmp_path))


def test_sentiment_metrics_need_no_vectors(spark, small_dir, tmp_path):
    for name in ("raw_reviews", "sentiment_scores"):
        load_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert labelled_sentiments(spark, str(tmp_path)).count() > 0


class FailsFirst(TopicVotes):
    """A service whose first calls fail; the count is kept in a file, as calls run in workers."""

    def __init__(self, path: str, failures: int):
        super().__init__()
        self.path, self.failures = path, failures

    def complete(self, system, user):
        with open(self.path, "a+") as calls:
            calls.write("x")
            calls.seek(0)
            if len(calls.read()) <= self.failures:
                raise TimeoutError("service away")
        return super().complete(system, user)


def test_failed_merge_calls_are_repeated_then_raised(spark, tmp_path):
    answers = spark.createDataFrame([(1, "audio, video"), (2, "audio, books")], "batch_no long, topics string")
    expected = consolidate_categories(answers).collect()
    once, always = f"{tmp_path}/once", f"{tmp_path}/always"
    assert consolidate_categories(answers, lambda: FailsFirst(once, 1)).collect() == expected
    with pytest.raises(RuntimeError, match="service away"):
        consolidate_categories(answers, lambda: FailsFirst(always, 99))
