"""The monthly ranking against a scoreboard made anew for each month."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from revlens.operators.history import known_spans
from revlens.plans import history, ranking
from tests.conftest import duck_for

COLUMNS = "id, predicted_product_category, count_new_id, total_score_1, best_rank_in_category, worst_rank_in_category"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_month_equals_the_scoreboard_of_its_time(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = history.rank_history_job(spark, data_dir).collect()
    duck = duck_for(data_dir)
    records = f"read_parquet('{os.path.join(data_dir, 'raw_reviews.parquet')}')"
    months = [m for (m,) in duck.sql(f"SELECT DISTINCT date_trunc('month', arrived_at)::DATE m FROM {records} ORDER BY m").fetchall()]
    before: dict = {}
    for month in months:
        duck.sql(f"CREATE OR REPLACE VIEW raw_reviews AS SELECT * FROM {records} WHERE arrived_at < DATE '{month}' + INTERVAL 1 MONTH")
        board = {r[0]: r[1:] for r in duck.sql(f"SELECT {COLUMNS} FROM ({ranking.SCOREBOARD_SQL})").fetchall()}
        own = {r.id: r for r in found if r.month == month}
        assert set(own) == set(board)
        for product, (category, count, score, best, worst) in board.items():
            r = own[product]
            assert (r.predicted_product_category, r.count_new_id, r.best_rank_in_category, r.worst_rank_in_category) == (category, count, best, worst)
            assert r.total_score_1 == pytest.approx(score, rel=1e-12)
            last = before.get(product)
            assert r.rank_change == (last[3] - best if last and last[0] == category else None)
        before = board
    assert len(found) > len(before) > 0 and {r.month for r in found} <= set(months)


def test_an_earlier_copy_replaces_a_later_one_when_it_arrives(spark):
    rows = [(1, 5, datetime(2020, 3, 9)), (1, 7, datetime(2020, 1, 2)), (1, 6, datetime(2020, 1, 30)), (1, 9, datetime(2020, 4, 1)), (None, 1, datetime(2020, 2, 1))]
    records = spark.createDataFrame(rows, "k int, place int, arrived_at timestamp_ntz")
    found = {(r.k, r.place, str(r.since), r.until and str(r.until)) for r in known_spans(records, ["k"], ["place"]).collect()}
    assert found == {(1, 6, "2020-01-01", "2020-03-01"), (1, 5, "2020-03-01", None), (None, 1, "2020-02-01", None)}
