"""Product clusters, the choice of k, and the labelled CSV export."""

from __future__ import annotations

import random

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from revlens.evaluation.kmeans import kmeans_elbow
from revlens.plans import models


def test_elbow_drops_until_every_cluster_is_found(spark):
    chance = random.Random(1)
    centres = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0)]
    rows = [([x + chance.random(), y + chance.random()],) for x, y in centres for _ in range(30)]
    points = spark.createDataFrame(rows, "vector array<double>")
    costs = {r["k"]: r["wcss"] for r in kmeans_elbow(spark, points, "vector", range(2, 5)).collect()}
    assert sorted(costs) == [2, 3, 4]
    assert costs[2] > 100 * costs[3] and costs[4] <= costs[3]


def test_elbow_handles_vectors_in_blocks(spark, monkeypatch):
    solvers, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, points: solvers.append(self.getSolver()) or fit(self, points))
    points = spark.createDataFrame([([float(i % 7), float(i % 5)],) for i in range(70)], "vector array<double>")
    costs = [r["wcss"] for r in kmeans_elbow(spark, points, "vector", range(2, 4)).collect()]
    assert solvers == ["block", "block"]
    features = points.select(array_to_vector("vector").alias("features"))
    one_by_one = [fit(KMeans(k=k, seed=42, maxIter=20, tol=1e-4, solver="row"), features).summary.trainingCost for k in (2, 3)]
    assert all(abs(a - b) < 1e-6 * b for a, b in zip(costs, one_by_one, strict=True))


def test_every_product_text_has_a_labelled_cluster(spark, small_dir):
    rows = models.cluster_products_job(spark, small_dir).collect()
    assert len({r.product_text for r in rows}) == len(rows) > 0
    assert len({r.product_cluster for r in rows}) <= 10
    labels = {(r.product_cluster, r.cluster_label) for r in rows}
    assert len(labels) == len({c for c, _ in labels})
    for cluster, label in labels:
        texts = " ".join(r.product_text for r in rows if r.product_cluster == cluster)
        assert label and all(word.strip() in texts for word in label.split(","))


def test_examples_are_the_first_products_of_each_cluster(spark, small_dir):
    clusters = models.cluster_products_job(spark, small_dir).collect()
    rows = models.kmeans_cluster_examples_job(spark, small_dir).collect()
    expected = set()
    for cluster in {r.product_cluster for r in clusters}:
        own = sorted((r for r in clusters if r.product_cluster == cluster), key=lambda r: (r.src_file, r.src_pos))
        expected |= {(cluster, i, r.src_pos, r.product_text, r.cluster_label, len(own)) for i, r in enumerate(own[:5], 1)}
    columns = ["product_cluster", "position", "src_pos", "product_text", "cluster_label", "products"]
    assert {tuple(r[c] for c in columns) for r in rows} == expected and len(rows) == len(expected)
