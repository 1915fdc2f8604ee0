"""Separation scores of labelled vectors: Calinski-Harabasz, Davies-Bouldin
and the silhouette (exact, or estimated from a seeded sample).

Every task adds its vectors up by label, so only one sum per task and label is
shuffled; the label-level tables have at most labels x dimensions
rows, so the label-pair step of Davies-Bouldin stays small however many
points there are.  The exact silhouette compares every point with every other,
block by block: its time grows with the square of the points, its memory does
not.  The sampled estimate is the quick path for large inputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.vectors import squared_distance

SILHOUETTE_BLOCK = 8192
LABEL_PARTS = 64


def labelled_points(df: DataFrame, key: str, vec: str, label: str) -> DataFrame:
    """``key, label, vec`` (as double) for rows with a non-empty vector and a label."""
    kept = df.filter(F.col(vec).isNotNull() & (F.size(vec) > 0) & F.col(label).isNotNull())
    return kept.select(
        F.col(key).alias("key"),
        F.col(label).cast("string").alias("label"),
        F.transform(vec, lambda x: x.cast("double")).alias("vec"),
    )


def label_centroids(points: DataFrame) -> DataFrame:
    """Long form ``label, dim, n, mean`` of the per-label mean vectors."""

    def added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[str, int], tuple[int, np.ndarray]] = {}
        for batch in batches:
            for key, vectors in batch["vec"].groupby([batch["label"], batch["vec"].map(len)]):
                n, total = totals.get(key, (0, 0.0))
                totals[key] = (n + len(vectors), total + np.stack(vectors.to_list()).sum(axis=0))
        for (label, size), (n, total) in totals.items():
            yield pd.DataFrame({"label": label, "dim": range(size), "n": n, "s": total})

    partial = points.select("label", "vec").mapInPandas(added_up, "label string, dim int, n long, s double")
    sums = partial.groupBy("label", "dim").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return sums.select("label", "dim", "n", (F.col("s") / F.col("n")).alias("mean"))


def centroid_arrays(long: DataFrame) -> DataFrame:
    """``label, centroid`` with the mean vector as an array in dimension order."""
    return long.groupBy("label").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("dim", "mean"))), lambda e: e["mean"]).alias("centroid")
    )


def _with_own_centroid(points: DataFrame, long: DataFrame) -> DataFrame:
    # One row per label: bounded by the label set (categories or clusters).
    cents = F.broadcast(centroid_arrays(long))
    return points.join(cents, "label").withColumn("sq", squared_distance("vec", "centroid"))


def calinski_harabasz(points: DataFrame) -> DataFrame:
    """``calinski_harabasz, n_points, n_labels``: (B / (k - 1)) / (W / (n - k)),
    1 when W is 0, null when k < 2 or n = k."""
    long = label_centroids(points)
    overall = Window.partitionBy("dim")
    spread = long.withColumn(
        "grand", F.sum(F.col("n") * F.col("mean")).over(overall) / F.sum("n").over(overall)
    )
    between = spread.agg(F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("B"))
    within = _with_own_centroid(points, long).agg(
        F.sum("sq").alias("W"), F.count(F.lit(1)).alias("n_points"), F.countDistinct("label").alias("n_labels")
    )
    stats = within.unionByName(between, allowMissingColumns=True).agg(
        F.max("W").alias("W"),
        F.max("B").alias("B"),
        F.max("n_points").alias("n_points"),
        F.max("n_labels").alias("n_labels"),
    )
    n, k = F.col("n_points"), F.col("n_labels")
    score = (
        F.when((k < 2) | (n == k), F.lit(None).cast("double"))
        .when(F.col("W") == 0, F.lit(1.0))
        .otherwise((F.col("B") / (k - 1)) / (F.col("W") / (n - k)))
    )
    return stats.select(
        score.alias("calinski_harabasz"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce(k, F.lit(0)).cast("bigint").alias("n_labels"),
    )


def davies_bouldin(points: DataFrame) -> DataFrame:
    """``davies_bouldin, n_points, n_labels``: mean over labels of the largest
    (s_i + s_j) / |c_i - c_j|; 0 when every s_i is 0; null for fewer than two
    labels.  Zero centroid distances are not candidates."""
    long = label_centroids(points)
    scatter = (
        _with_own_centroid(points, long)
        .groupBy("label")
        .agg(F.avg(F.sqrt("sq")).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    a = long.select(F.col("label").alias("i"), "dim", F.col("mean").alias("mi"))
    b = long.select(F.col("label").alias("j"), "dim", F.col("mean").alias("mj"))
    dist = (
        a.join(b, "dim")
        .filter(F.col("i") != F.col("j"))
        .groupBy("i", "j")
        .agg(F.sqrt(F.sum((F.col("mi") - F.col("mj")) ** 2)).alias("d"))
    )
    si = scatter.select(F.col("label").alias("i"), F.col("s").alias("si"))
    sj = scatter.select(F.col("label").alias("j"), F.col("s").alias("sj"))
    ratios = dist.filter(F.col("d") > 0).join(si, "i").join(sj, "j")
    worst = ratios.groupBy("i").agg(F.max((F.col("si") + F.col("sj")) / F.col("d")).alias("r"))
    per_label = scatter.join(worst, scatter["label"] == worst["i"], "left")
    stats = per_label.agg(
        F.avg(F.coalesce("r", F.lit(0.0))).alias("db"),
        F.max("s").alias("max_s"),
        F.sum("n").alias("n_points"),
        F.count(F.lit(1)).alias("n_labels"),
    )
    k = F.col("n_labels")
    score = (
        F.when(k < 2, F.lit(None).cast("double"))
        .when(F.col("max_s") == 0, F.lit(0.0))
        .otherwise(F.col("db"))
    )
    return stats.select(
        score.alias("davies_bouldin"),
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        k.cast("bigint").alias("n_labels"),
    )


def _silhouette_scorer(ref_keys, ref_labels, ref_vecs, sizes):
    """A mapInPandas function scoring query points against reference points.

    Each query point's mean distance to each label is taken over that label's
    reference points (itself excluded); ``sizes`` are the true label sizes,
    so a point alone in its label scores 0.
    """
    labels = sorted(set(ref_labels))
    index = {lab: i for i, lab in enumerate(labels)}
    onehot = np.zeros((len(ref_labels), len(labels)))
    for r, lab in enumerate(ref_labels):
        onehot[r, index[lab]] = 1.0
    ref_counts = onehot.sum(axis=0)
    ref_sq = (ref_vecs**2).sum(axis=1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"key": pd.Series([], dtype="int64"), "score": pd.Series([], dtype="float64")})
                continue
            q = np.stack(pdf["vec"].to_numpy()).astype(float)
            d2 = (q**2).sum(axis=1)[:, None] + ref_sq[None, :] - 2.0 * q @ ref_vecs.T
            dist = np.sqrt(np.maximum(d2, 0.0))
            same = pdf["key"].to_numpy()[:, None] == ref_keys[None, :]
            dist[same] = 0.0
            sums = dist @ onehot
            counts = np.tile(ref_counts, (len(pdf), 1)) - same.astype(float) @ onehot
            own = np.array([index.get(lab, -1) for lab in pdf["label"]])
            own_size = np.array([sizes.get(lab, 0) for lab in pdf["label"]])
            means = np.where(counts > 0, sums / np.maximum(counts, 1.0), np.inf)
            rows = np.arange(len(pdf))
            safe_own = np.maximum(own, 0)
            a = means[rows, safe_own]
            means[rows, safe_own] = np.inf
            b = means.min(axis=1)
            valid = (own >= 0) & (own_size > 1) & np.isfinite(a) & np.isfinite(b)
            top = np.where(valid, np.maximum(a, b), 0.0)
            scores = np.where(valid & (top > 0), (b - a) / np.where(top > 0, top, 1.0), 0.0)
            yield pd.DataFrame({"key": pdf["key"].astype("int64"), "score": scores})

    return score


def _silhouette_from(points: DataFrame, queries: DataFrame, refs: DataFrame) -> DataFrame:
    sizes_rows = points.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["label"]: int(r["n"]) for r in sizes_rows}
    rows = refs.select("key", "label", "vec").collect()
    totals = points.agg(F.count(F.lit(1)).alias("n_points"), F.countDistinct("label").alias("n_labels"))
    if len(sizes) < 2 or not rows:
        return totals.select(
            F.lit(None).cast("double").alias("silhouette"),
            F.col("n_points").cast("bigint"),
            F.col("n_labels").cast("bigint"),
        )
    ref_keys = np.array([r["key"] for r in rows])
    ref_labels = [r["label"] for r in rows]
    ref_vecs = np.array([r["vec"] for r in rows], dtype=float)
    scorer = _silhouette_scorer(ref_keys, ref_labels, ref_vecs, sizes)
    scored = queries.select("key", "label", "vec").mapInPandas(scorer, "key long, score double")
    mean = scored.agg(F.avg("score").alias("silhouette"))
    out = mean.unionByName(totals, allowMissingColumns=True).agg(
        F.max("silhouette").alias("silhouette"), F.max("n_points").alias("n_points"), F.max("n_labels").alias("n_labels")
    )
    return out.select("silhouette", F.col("n_points").cast("bigint"), F.col("n_labels").cast("bigint"))


def _block_distances(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
    """Per query point and label, the sum of distances to the block's points."""
    if not len(queries) or not len(refs):  # the other side's block is empty
        return pd.DataFrame({"key": [], "own": [], "label": [], "total": []}, dtype=object)
    codes, labels = pd.factorize(refs["label"])
    ref_vecs, ref_keys = np.stack(refs["vec"].to_numpy()).astype(float), refs["key"].to_numpy()
    ref_sq, member = (ref_vecs**2).sum(axis=1), np.eye(len(labels))[codes]
    found = []
    for start in range(0, len(queries), 512):
        part = queries.iloc[start : start + 512]
        q = np.stack(part["vec"].to_numpy()).astype(float)
        dist = np.sqrt(np.maximum((q**2).sum(axis=1)[:, None] + ref_sq[None, :] - 2.0 * q @ ref_vecs.T, 0.0))
        dist[part["key"].to_numpy()[:, None] == ref_keys[None, :]] = 0.0
        repeated = part.loc[part.index.repeat(len(labels)), ["key", "own"]]
        found.append(repeated.assign(label=np.tile(labels, len(part)), total=(dist @ member).ravel()))
    return pd.concat(found)


def silhouette_exact(points: DataFrame, block: int = SILHOUETTE_BLOCK) -> DataFrame:
    """Exact mean silhouette with Euclidean distance, for points with distinct keys.

    Points are dealt into blocks of about ``block``, and each task compares two
    blocks.  Only sums per point and label leave it, so neither the driver nor a
    task ever holds all points.
    """
    n_points, n_labels = points.agg(F.count(F.lit(1)), F.countDistinct("label")).first()
    blocks = -(-n_points // block) or 1
    own, every = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = points.select("key", F.col("label").alias("own"), "vec", own.alias("q"), every.alias("r"))
    refs = points.select("key", "label", "vec", own.alias("r"), every.alias("q"))
    pairs = queries.groupBy("q", "r").cogroup(refs.groupBy("q", "r"))
    sums = pairs.applyInPandas(_block_distances, "key long, own string, label string, total double").groupBy("key", "own", "label").agg(F.sum("total").alias("total"))
    sizes = points.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    inside, others = F.col("label") == F.col("own"), F.col("label") != F.col("own")
    means = sums.join(sizes, "label").groupBy("key").agg(
        F.max(F.when(inside & (F.col("n") > 1), F.col("total") / (F.col("n") - 1))).alias("a"),
        F.min(F.when(others, F.col("total") / F.col("n"))).alias("b"),
    )
    # A point alone in its label, or at distance 0 from all, scores 0.  With one
    # label in all there are no others, and no score.
    widest = F.greatest("a", "b")
    score = F.when(F.col("a").isNotNull() & (widest > 0), (F.col("b") - F.col("a")) / widest).otherwise(0.0)
    mean = F.avg(F.when(F.col("b").isNotNull(), score))
    return means.agg(mean.alias("silhouette")).select(
        "silhouette", F.lit(n_points).cast("bigint").alias("n_points"), F.lit(n_labels).cast("bigint").alias("n_labels")
    )


def _seeded_order(seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")))


def first_per_label(points: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` points of every label in ``order``.

    Each of ``LABEL_PARTS`` parts of a label is cut to ``n`` points before the label
    comes together, so no task gets all points of a large one.
    """

    def first(rows: DataFrame, *groups: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        return rows.withColumn("__r", place).filter(F.col("__r") <= n).drop("__r")

    parts = points.withColumn("__part", F.pmod(F.xxhash64("key"), F.lit(LABEL_PARTS)))
    return first(first(parts, "label", "__part").drop("__part"), "label")


def silhouette_sampled(
    points: DataFrame, seed: int = 42, queries: int = 4000, refs_per_label: int = 2000
) -> DataFrame:
    """Silhouette estimated from a seeded sample.

    ``queries`` points are scored (their mean is the estimate), each against
    at most ``refs_per_label`` seeded reference points per label; with every
    label at or under that size and at most ``queries`` points the result is
    exact.  The reference sample is bounded by labels x ``refs_per_label``.
    """
    h = _seeded_order(seed)
    q = points.orderBy(h, "key").limit(queries)
    return _silhouette_from(points, q, first_per_label(points, [h, F.col("key")], refs_per_label))
