"""K-means clustering of vectors with MLlib, and the elbow sweep."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _features(df: DataFrame, vec: str) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.transform(F.col(vec), lambda x: x.cast("double"))))


def kmeans_estimator(k: int, seed: int, max_iter: int = 100, tol: float = 1e-7) -> KMeans:
    """K-means run to convergence: many rounds and a tight centre tolerance,
    so the final assignment agrees with the final centres.

    Distances are matrix products over blocks of vectors, which MLlib keeps for all
    rounds, instead of one vector at a time."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster", solver="block")


def kmeans_clusters(df: DataFrame, vec: str = "vec", k: int = 10, seed: int = 42, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``cluster`` in 0..k-1."""
    feats = _features(df, vec)
    model = kmeans_estimator(k, seed).fit(feats)
    cols = keep or []
    return model.transform(feats).select(*cols, F.col("cluster").cast("int").alias("cluster"))


def kmeans_elbow(
    spark: SparkSession,
    df: DataFrame,
    vec: str = "vec",
    ks: range = range(2, 16),
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    parallel_fits: int = 2,
) -> DataFrame:
    """Within-cluster sum of squares for each k; the features are persisted
    (on disk, recomputed from lineage if an executor is lost) for the sweep and
    released after it.  Memory is left to the blocks that each fit keeps."""
    feats = _features(df, vec).select("features").persist(StorageLevel.DISK_ONLY)

    def cost(k: int) -> tuple[int, float]:
        model = kmeans_estimator(k, seed, max_iter=max_iter, tol=tol).fit(feats)
        return int(k), float(model.summary.trainingCost)

    try:
        # The fits are independent Spark jobs; two run at once so small rounds of one
        # fit do not leave the cluster idle.  More would keep more copies of the points.
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            rows = sorted(pool.map(cost, ks))
    finally:
        feats.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")
