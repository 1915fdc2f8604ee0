"""Streaming behaviour on small made-up review records: late earlier copies
replace kept rows, and a restart neither loses nor repeats records."""

from __future__ import annotations

import datetime as dt
import functools
import os

import pytest

from revlens import storage
from revlens.models.backends import LexiconSentiment
from revlens.streaming import jobs
from revlens.streaming.clean_reviews import CHANGE_SCHEMA, first_record_changes
from revlens.tables import RAW_REVIEWS_SCHEMA


def _record(pos, src_file, pid, text, rating, arrived, title="Fine", name="Made-up product"):
    base = dict.fromkeys(RAW_REVIEWS_SCHEMA.names)
    base.update(
        src_pos=pos, src_file=src_file, id=pid, name=name, title=title, text=text, username="u1",
        rating=rating, do_recommend="true", num_helpful="2", arrived_at=dt.datetime(2018, 1, 1) + dt.timedelta(days=arrived),
    )
    return tuple(base[n] for n in RAW_REVIEWS_SCHEMA.names)


def _write(spark, rows, folder):
    spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA).coalesce(1).write.parquet(folder)


def test_late_earlier_copy_replaces_and_restart_counts_once(spark):
    root = storage.fresh_path(spark, "stream-test")
    saved = spark.createDataFrame([(10, "positive"), (5, "negative"), (20, "neutral")], "src_pos long, sentiment string")
    _write(spark, [_record(10, 1, "p1", "works well", "5", 0), _record(20, 1, "p1", "okay", "3", 0)], f"{root}/landing/a")
    jobs.review_stream(spark, f"{root}/landing", f"{root}/out", saved)
    first = sorted(r["src_pos"] for r in jobs.clean_reviews_table(spark, f"{root}/out").collect())
    assert first == [10, 20]

    # A copy of review 10 from an earlier file arrives later and has no rating.
    _write(spark, [_record(5, 0, "p1", "works well", None, 3)], f"{root}/landing/b")
    jobs.review_stream(spark, f"{root}/landing", f"{root}/out", saved)
    jobs.review_stream(spark, f"{root}/landing", f"{root}/out", saved)
    clean = sorted(r["src_pos"] for r in jobs.clean_reviews_table(spark, f"{root}/out").collect())
    assert clean == [20]
    labels = sorted(r["src_pos"] for r in jobs.sentiment_labels_table(spark, f"{root}/out").collect())
    assert labels == [20]
    rollup = jobs.product_rollup_table(spark, f"{root}/out").collect()
    assert [(r["id"], r["count_new_id"], r["count_neutral"], r["sum_rating"]) for r in rollup] == [("p1", 1, 1, 3.0)]


def test_a_batch_is_compared_with_earlier_changes_without_python(spark):
    frame = lambda *rows: spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA)
    changes = lambda rows, earlier: first_record_changes(rows, earlier).localCheckpoint()
    summary = lambda found: sorted((r.op, r.src_pos) for r in found.collect())
    none = spark.createDataFrame([], CHANGE_SCHEMA)
    first = changes(frame(_record(10, 1, "p1", "good", "5", 0), _record(11, 1, "p1", "good", "4", 0), _record(12, 1, None, "", "4", 0)), none)
    assert summary(first) == [("add", 10), ("add", 12)]
    second = frame(_record(3, 1, "p1", "good", "1", 1), _record(13, 1, None, "", "4", 1), _record(14, 1, "", "", "4", 1))
    found = first_record_changes(second, first)
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()
    later = changes(second, first)
    assert ("add", 3) in summary(later) and ("retract", 10) in summary(later) and ("add", 13) not in summary(later)
    third = changes(frame(_record(1, 0, "p1", "good", "2", 2), _record(2, 1, "p1", "good", "2", 2)), first.union(later))
    assert summary(third) == [("add", 1), ("retract", 3)]


class DownWhile(LexiconSentiment):
    """A model that fails while a file exists (calls run in workers)."""

    def __init__(self, marker: str):
        super().__init__()
        self.marker = marker

    def score(self, texts):
        if os.path.exists(self.marker):
            raise TimeoutError("made-up outage")
        return super().score(texts)


def test_a_failed_model_call_does_not_stop_the_stream_for_good(spark, tmp_path):
    root = storage.fresh_path(spark, "outage-test")
    saved = spark.createDataFrame([(10, "positive"), (20, "neutral"), (30, "negative")], "src_pos long, sentiment string")
    model = functools.partial(DownWhile, str(tmp_path / "down"))
    run = lambda: jobs.review_stream(spark, f"{root}/landing", f"{root}/out", saved, model)
    _write(spark, [_record(10, 1, "p1", "works well", "5", 0)], f"{root}/landing/a")
    run()
    _write(spark, [_record(20, 1, "p1", "okay", "3", 1), _record(11, 1, "p1", "works well", "5", 1)], f"{root}/landing/b")
    (tmp_path / "down").touch()
    with pytest.raises(Exception, match="made-up outage"):
        run()
    (tmp_path / "down").unlink()
    run()
    _write(spark, [_record(30, 2, "p1", "broken", "1", 2), _record(21, 2, "p1", "okay", "3", 2)], f"{root}/landing/c")
    run()
    assert sorted(r.src_pos for r in jobs.clean_reviews_table(spark, f"{root}/out").collect()) == [10, 20, 30]
    assert sorted(r.src_pos for r in jobs.sentiment_labels_table(spark, f"{root}/out").collect()) == [10, 20, 30]
    rollup = jobs.product_rollup_table(spark, f"{root}/out").head()
    assert (rollup.count_new_id, rollup.count_positive, rollup.count_neutral, rollup.count_negative) == (3, 1, 1, 1)
