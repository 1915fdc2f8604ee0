"""Properties of the operators that have no single fixed answer."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from revlens import storage
from revlens.evaluation.cluster_quality import silhouette_exact, silhouette_sampled
from revlens.evaluation.kmeans import kmeans_clusters
from revlens.models.inference import classify_sentiment, embed_text
from revlens.operators.numbering import shuffle_and_number
from revlens.plans import evaluation
from revlens.sources.json_io import export_json_array, export_json_lines, scan_json


def test_shuffle_numbering_is_dense_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "src_pos")
    a = shuffle_and_number(df, seed=42).orderBy("src_pos").collect()
    b = shuffle_and_number(df.repartition(7), seed=42).orderBy("src_pos").collect()
    c = shuffle_and_number(df, seed=7).orderBy("src_pos").collect()
    ids = sorted(r["new_id"] for r in a)
    assert ids == list(range(1, 5001))
    assert [r["new_id"] for r in a] == [r["new_id"] for r in b]
    assert [r["new_id"] for r in a] != [r["new_id"] for r in c]


def test_sentiment_labels_do_not_depend_on_batch_size(spark):
    # Made-up review texts.
    texts = ["great value, works well", "not good at all", "", "   ", "broke after a week", "okay I guess"] * 20
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "src_pos long, t string")
    a = {r["src_pos"]: r["sentiment"] for r in classify_sentiment(df, "t", ["src_pos"], batch_size=3).collect()}
    b = {r["src_pos"]: r["sentiment"] for r in classify_sentiment(df.repartition(5), "t", ["src_pos"], batch_size=16).collect()}
    assert a == b and len(a) == len(texts)
    assert a[2] == "neutral" and a[3] == "neutral"
    assert set(a.values()) <= {"positive", "neutral", "negative"}


def test_equal_texts_get_equal_vectors(spark):
    df = spark.createDataFrame([(1, "same words"), (2, "same words"), (3, "other")], "k long, t string")
    rows = {r["k"]: r["vector"] for r in embed_text(df, "t", ["k"], batch_size=2).collect()}
    assert rows[1] == rows[2] and len(rows[1]) == len(rows[3])


def test_kmeans_partition_is_converged(spark, sf_dir):
    pts = evaluation.review_vector_points(spark, sf_dir)
    clusters = kmeans_clusters(pts, "vec", 10, 42, ["src_pos", "vec"]).toPandas()
    mat = np.stack(clusters["vec"].to_numpy())
    labels = clusters["cluster"].to_numpy()
    cents = {c: mat[labels == c].mean(axis=0) for c in np.unique(labels)}
    keys = sorted(cents)
    dist = np.stack([((mat - cents[c]) ** 2).sum(axis=1) for c in keys], axis=1)
    own = dist[np.arange(len(mat)), [keys.index(c) for c in labels]]
    misplaced = (dist.min(axis=1) < own - 1e-12).mean()
    assert misplaced <= 0.001 and len(keys) <= 10


def test_pca_projection_properties(spark, sf_dir):
    pdf = evaluation.projection(spark, sf_dir).toPandas()
    assert abs(pdf["pc1"].mean()) < 1e-9 and abs(pdf["pc2"].mean()) < 1e-9
    assert pdf["pc1"].var() >= pdf["pc2"].var()


def test_exact_silhouette_does_not_depend_on_the_blocks(spark):
    made_up = [(i, "abc"[i % 3] if i else "alone", [float(i % 3), (i * 37 % 11) / 10]) for i in range(60)]
    points = spark.createDataFrame(made_up, "key long, label string, vec array<double>")
    scores = []
    for i, own, vec in made_up:
        to = {}
        for j, label, other in made_up:
            if i != j:
                to.setdefault(label, []).append(math.dist(vec, other))
        mean = {label: sum(d) / len(d) for label, d in to.items()}
        a, b = mean.get(own), min(m for label, m in mean.items() if label != own)
        scores.append(0.0 if a is None else (b - a) / max(a, b))
    for block in (7, 100):
        found = silhouette_exact(points, block).first()
        assert (found["n_points"], found["n_labels"]) == (60, 4)
        assert abs(found["silhouette"] - sum(scores) / 60) < 1e-6
    assert silhouette_exact(points.where("label = 'a'")).first()["silhouette"] is None


def test_json_arrays_of_several_files(spark):
    rows = spark.range(500).withColumn("s", F.lit("x"))
    path = storage.fresh_path(spark, "json-test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        export_json_array(rows, path, order=["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = scan_json(spark, path, rows.schema, "array")
    assert len(back.inputFiles()) > 1 and sorted(r["id"] for r in back.collect()) == list(range(500))


def test_sampled_silhouette_is_close_to_exact(spark, sf_dir):
    points = evaluation.embedded_points(spark, sf_dir)
    exact = silhouette_exact(points).first()["silhouette"]
    est = silhouette_sampled(points, seed=42, queries=2000, refs_per_label=500).first()
    assert abs(est["silhouette"] - exact) <= max(0.02, 0.1 * abs(exact))
    assert est["n_points"] == points.count()


def test_json_layouts_keep_nulls_and_text(spark):
    # Made-up report rows with a null field, accents, emoji, quotes and a line break.
    rows = [("a", None, 'Très "bon"\nproduit 😀'), ("b", "x", "")]
    df = spark.createDataFrame(rows, "k string, img string, s string")
    base = storage.fresh_path(spark, "json-test")
    export_json_lines(df, f"{base}/lines")
    export_json_array(df, f"{base}/array", order=["k"])
    text = spark.read.text(f"{base}/array").collect()
    assert any('"img":null' in r["value"] for r in text)
    for layout in ("lines", "array"):
        back = scan_json(spark, f"{base}/{layout}", df.schema, layout).orderBy("k").collect()
        assert [tuple(r) for r in back] == rows


def test_dense_positions_follow_the_order_across_buckets(spark):
    from revlens.operators.numbering import dense_positions

    ids = [i * 3 + (i % 2) for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "new_id long").repartition(6)
    out = dense_positions(df, "new_id", "pos", bucket_width=10).orderBy("new_id").collect()
    assert [r["pos"] for r in out] == list(range(1, 501))
    assert [r["new_id"] for r in out] == sorted(ids)
