"""Worked examples on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.evaluation.classification import accuracy, classification_report, kept_confusion, macro_metrics, per_class, weighted_metrics
from revlens.evaluation.cluster_quality import calinski_harabasz, davies_bouldin, silhouette_exact
from revlens.functions.labels import with_top_label
from revlens.functions.text import clean_product_name, clean_summary, clean_text, merge_title_text, parse_list, sentiment_input
from revlens.functions.values import coerce_int
from revlens.operators.dedup import dedup_reviews
from revlens.operators.predictions import majority_category
from revlens.operators.ranking import best_products, review_quotas, scoreboard, worst_products


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_text_functions(spark):
    assert one(spark, merge_title_text(F.col("v"), F.lit(None)), " Nice ") == "Nice"
    assert one(spark, clean_text("v"), "Café  ROCKS!! a@b.com :)") == "café rocks!! a b.com"
    assert one(spark, clean_product_name("v"), "All-New Fire HD 8 Small Tablet") == "hd 8 sm tablet"
    assert one(spark, parse_list("v"), " Tablets, ,Batteries,Tablets ") == ["Tablets", "Batteries"]
    raw = "s.\n<x>\nIt works. , Some disagree.\n\nOK<y>"
    assert one(spark, clean_summary("v"), raw) == "It works. Some disagree. OK"
    assert one(spark, sentiment_input(F.lit(" Title"), F.col("v"), 8), "text\n") == "Title te"


@pytest.mark.parametrize("raw,want", [("TRUE", 1), ("false", 0), (None, 0), ("4.9", 4), (" 3.0 ", 3), ("x", 0)])
def test_coerce_int(spark, raw, want):
    assert one(spark, coerce_int("v"), raw) == want


def test_top_label_mapping_and_ties(spark):
    rows = [
        (1, [("LABEL_0", 0.2), ("LABEL_1", 0.3), ("LABEL_2", 0.5)]),
        (2, [(" Positive ", 0.4), ("negative", 0.4), ("neutral", 0.2)]),
        (3, [("foo", 0.1), ("bar", 0.7), ("baz", 0.2)]),
        (4, []),
        (5, None),
    ]
    df = spark.createDataFrame(rows, "src_pos long, scores array<struct<label:string,score:double>>")
    got = {r["src_pos"]: (r["sentiment"], r["confidence"]) for r in with_top_label(df, "scores", ["src_pos"]).collect()}
    assert got == {1: ("positive", 0.5), 2: ("positive", 0.4), 3: ("neutral", 0.7), 4: (None, None), 5: (None, None)}


def test_dedup_keeps_first_copy_even_without_rating(spark):
    cols = "src_pos long, src_file int, id string, date_added string, date_updated string, text string, title string, username string, rating string"
    rows = [(2, 0, "p", None, None, "t", "T", "u", None), (1, 1, "p", None, None, "t", "T", "u", "5")]
    out = dedup_reviews(spark.createDataFrame(rows, cols)).collect()
    assert len(out) == 1 and out[0]["src_pos"] == 2 and out[0]["rating"] is None and out[0]["copies"] == 2
    again = dedup_reviews(dedup_reviews(spark.createDataFrame(rows, cols)).drop("copies")).collect()
    assert [r["src_pos"] for r in again] == [2] and again[0]["copies"] == 1


def test_majority_ties_go_to_smallest_name(spark):
    rows = [("p", "Tablets"), ("p", "Batteries"), ("p", "Tablets"), ("p", "Batteries"), ("p", None)]
    df = spark.createDataFrame(rows, "id string, predicted_product_category string")
    r = majority_category(df).first()
    assert (r["final_category"], r["votes"]) == ("Batteries", 2)


def _rollup(spark, rows):
    schema = (
        "predicted_product_category string, id string, count_new_id long, count_positive long, count_negative long, "
        "count_neutral long, count_didPurchase long, count_doRecommend long, sum_numHelpful long, sum_rating double, "
        "name string, imageURLs string"
    )
    return spark.createDataFrame(rows, schema)


def test_scores_ranks_and_quotas(spark):
    rows = [
        ("C", "A", 10, 8, 1, 1, 0, 8, 0, 4.5, "a", None),
        ("C", "B", 5, 1, 3, 1, 0, 0, 0, 2.0, "b", None),
        ("C", "C", 5, 0, 0, 5, 0, 2, 0, 3.0, "c", None),
        ("C", "D", 4, 4, 0, 0, 0, 4, 0, 5.0, "d", None),
    ]
    board = {r["id"]: r for r in scoreboard(_rollup(spark, rows)).collect()}
    assert set(board) == {"A", "B", "C"}
    assert board["A"]["total_score_1"] == pytest.approx(0.755)
    assert board["A"]["total_score_2"] == pytest.approx(0.80)
    assert board["B"]["total_score_1"] == pytest.approx(0.0375)
    assert board["C"]["total_score_1"] == pytest.approx(0.2775)
    assert [board[k]["best_rank_in_category"] for k in "ACB"] == [1, 2, 3]
    sb = scoreboard(_rollup(spark, rows))
    assert worst_products(sb).count() == 0
    quotas = {r["id"]: (r["quota_positive"], r["quota_negative"]) for r in review_quotas(best_products(sb)).collect()}
    assert quotas == {"A": (17, 2), "B": (5, 14), "C": (0, 0)}


def test_dense_rank_ties(spark):
    rows = [("C", str(i), 5, s, 0, 5 - s, 0, 0, 0, 5.0, "n", None) for i, s in enumerate([5, 5, 4, 3, 2])]
    sb = scoreboard(_rollup(spark, rows))
    assert best_products(sb).count() == 4
    assert [r["id"] for r in worst_products(sb).collect()] == ["4"]


def test_classification_example(spark):
    truth = ["pos", "pos", "pos", "neg", "neg", "neu"]
    pred = ["pos", "pos", "neg", "neg", "pos", "pos"]
    df = spark.createDataFrame(list(zip(truth, pred)), "t string, p string")
    conf = kept_confusion(df, "t", "p")
    assert accuracy(conf).first()["accuracy"] == pytest.approx(0.5)
    m = macro_metrics(per_class(conf)).first()
    assert (m[0], m[1], m[2]) == pytest.approx((0.3333, 0.3889, 0.3571), abs=1e-4)
    w = weighted_metrics(per_class(conf)).first()
    assert (w[0], w[1], w[2]) == pytest.approx((0.4167, 0.5, 0.4524), abs=1e-4)
    report = {r["class"]: r for r in classification_report(conf).collect()}
    assert report["macro avg"]["support"] == 6


def test_cluster_scores_example(spark):
    pts = spark.createDataFrame(
        [(1, "a", [0.0]), (2, "a", [2.0]), (3, "b", [10.0]), (4, "b", [14.0])], "key long, label string, vec array<double>"
    )
    assert silhouette_exact(pts).first()["silhouette"] == pytest.approx(0.7203, abs=1e-4)
    assert calinski_harabasz(pts).first()["calinski_harabasz"] == pytest.approx(24.2)
    assert davies_bouldin(pts).first()["davies_bouldin"] == pytest.approx(0.2727, abs=1e-4)
