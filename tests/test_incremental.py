"""Incremental day merges on made-up records: equal to a full rebuild, and a
repeated merge changes nothing."""

from __future__ import annotations

import datetime as dt

from revlens import storage
from revlens.operators.dedup import dedup_reviews
from revlens.plans.incremental import TABLE_COLUMNS, current_table, merge_days
from revlens.tables import RAW_REVIEWS_SCHEMA


def _record(pos, src_file, text, day):
    base = dict.fromkeys(RAW_REVIEWS_SCHEMA.names)
    base.update(src_pos=pos, src_file=src_file, id="p", text=text, title="t", username="u",
                arrived_at=dt.datetime(2019, 3, 1) + dt.timedelta(days=day, hours=pos % 5))
    return tuple(base[n] for n in RAW_REVIEWS_SCHEMA.names)


def test_merges_equal_full_rebuild_and_are_idempotent(spark):
    rows = [_record(9, 1, "a", 0), _record(4, 1, "b", 0), _record(3, 0, "a", 2), _record(8, 2, "b", 1), _record(7, 1, "c", 2)]
    records = spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA)
    table = storage.fresh_path(spark, "keyed-test")
    assert merge_days(spark, table, records, until_day="2019-03-01") == 1
    assert merge_days(spark, table, records) == 2
    assert merge_days(spark, table, records) == 0
    got = sorted(r["src_pos"] for r in current_table(spark, table).select(*TABLE_COLUMNS).collect())
    want = sorted(r["src_pos"] for r in dedup_reviews(records).collect())
    assert got == want == [3, 4, 7]
