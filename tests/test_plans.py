"""Physical-plan checks: native operators stay in the JVM, aggregations
combine on the map side, and top-n selections are limited before shuffles."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from revlens.evaluation.cluster_quality import first_per_label
from revlens.models.backends import HashingEmbedder
from revlens.models.calls import _waiting_groups
from revlens.models.services import embedding_service
from revlens.operators.dedup import dedup_reviews
from revlens.operators.profiling import category_codes
from revlens.plans import enrich, prepare, ranking, texts


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoreboard_has_no_python_and_partial_aggregation(spark, small_dir):
    plan = _plan(ranking.rollup(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_" in plan


def test_review_selection_is_limited_per_group_before_the_shuffle(spark, small_dir):
    plan = _plan(ranking.picks(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_group_examples_are_limited_per_group(spark, small_dir):
    plan = _plan(texts.cluster_examples_job(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_side_tables_are_read_not_recomputed(spark, small_dir):
    plan = _plan(enrich.attached_reviews(spark, small_dir))
    assert "ArrowEvalPython" not in plan


def test_reference_points_of_a_large_label_come_from_several_tasks(spark):
    points = spark.range(5000).selectExpr("id as key", "if(id % 10 = 0, 'rare', 'common') as label", "array(1d) as vec")
    chosen = first_per_label(points, [F.col("key").desc()], 1500)
    common = [i for i in range(5000) if i % 10]
    assert sorted(r.key for r in chosen.collect()) == sorted([*range(0, 5000, 10), *common[-1500:]])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(label") >= 2 and "__part" in plan.split("Exchange hashpartitioning(label")[-1].split(")")[0]


def test_whole_reviews_are_never_sorted(spark, small_dir):
    landing = prepare.landing_reviews(spark, small_dir)
    for rows in (dedup_reviews(landing), prepare.prepare_reviews(landing)):
        sorts = [line for line in _plan(rows).splitlines() if "Sort" in line]
        assert sorts and not [line for line in sorts if "title#" in line or "username#" in line]


def test_ranking_reads_no_texts(spark, small_dir):
    assert not {"text", "title", "name_title_text"} & set(enrich.refined_reviews(spark, small_dir).columns)
    assert ranking.digests(spark, small_dir).where("summary_reviews_string like 'Name: %'").count() > 0


def test_many_waiting_texts_are_not_moved_again(spark):
    service = replace(embedding_service(HashingEmbedder), group_rows=100)
    waiting = _waiting_groups(spark.range(6400).selectExpr("binary(string(id)) as request", "string(id) as text"), service)
    assert len(waiting) == 32 and sum(group.count() for group in waiting) == 6400
    assert not [group for group in waiting if "Exchange" in group._jdf.queryExecution().executedPlan().toString()]


def test_rows_of_a_frequent_category_stay_in_many_tasks(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 10 = 0, null, 'common') as category")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a large table
    try:
        plan = _plan(category_codes(rows))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
