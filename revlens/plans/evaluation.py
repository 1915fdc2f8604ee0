"""Evaluation jobs: sentiment against the star rating, and how well review
embeddings separate by assigned category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import reference_sql as rsql
from revlens import storage
from revlens.evaluation.classification import (
    accuracy,
    classification_report,
    confusion_counts,
    kept_confusion,
    macro_metrics,
    metric_rows,
    per_class,
    weighted_metrics,
)
from revlens.evaluation.cluster_quality import (
    calinski_harabasz,
    davies_bouldin,
    labelled_points,
    silhouette_exact,
    silhouette_sampled,
)
from revlens.evaluation.kmeans import kmeans_clusters, kmeans_elbow
from revlens.evaluation.projection import pca_projection
from revlens.functions.labels import rating_to_sentiment
from revlens.operators.profiling import category_codes
from revlens.plans.enrich import labelled_reviews, saved_nearest_categories
from revlens.tables import load_table, tables_fingerprint


def labelled_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with ``truth`` (from the rating) and ``prediction``."""
    reviews = labelled_reviews(spark, data_dir)
    return reviews.select(
        "src_pos", rating_to_sentiment("rating").alias("truth"), F.col("sentiment").alias("prediction")
    )


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_confusion(labelled_sentiments(spark, data_dir), "truth", "prediction")


def embedded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review vectors (non-null) labelled with their nearest category,
    written once so every score reads the same points."""
    vectors = load_table(spark, data_dir, "review_vectors").filter(F.col("vector").isNotNull())
    nearest = saved_nearest_categories(spark, data_dir).select("src_pos", "category")
    fp = tables_fingerprint(spark, data_dir, ["review_vectors", "category_vectors"])
    return storage.read_or_build(
        spark,
        storage.stage_path(spark, "labelled_review_points", fp),
        lambda: labelled_points(vectors.join(nearest, "src_pos"), "src_pos", "vector", "category"),
    )


def review_vector_points(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = load_table(spark, data_dir, "review_vectors").filter(F.col("vector").isNotNull())
    return vectors.select("src_pos", F.transform("vector", lambda x: x.cast("double")).alias("vec"))


def projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src_pos, code, pc1, pc2`` for every non-null review vector."""
    vectors = load_table(spark, data_dir, "review_vectors").filter(F.col("vector").isNotNull())
    codes = category_codes(saved_nearest_categories(spark, data_dir)).select("src_pos", "code")
    points = vectors.join(codes, "src_pos", "left").select(
        "src_pos", F.coalesce("code", F.lit(-1)).cast("int").alias("code"),
        F.transform("vector", lambda x: x.cast("double")).alias("vec"),
    )
    return pca_projection(points, "vec", ["src_pos", "code"])


# Jobs ------------------------------------------------------------------


def sentiment_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy(sentiment_confusion(spark, data_dir))


def sentiment_macro_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_metrics(per_class(sentiment_confusion(spark, data_dir)))


def sentiment_weighted_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_metrics(per_class(sentiment_confusion(spark, data_dir)))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(sentiment_confusion(spark, data_dir))


def confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(labelled_sentiments(spark, data_dir), "truth", "prediction")


def evaluate_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_rows(confusion_counts(labelled_sentiments(spark, data_dir), "truth", "prediction"))


def silhouette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = labelled_points(load_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return silhouette_exact(points)


def silhouette_sampled_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return silhouette_sampled(embedded_points(spark, data_dir), seed)


def calinski_harabasz_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calinski_harabasz(embedded_points(spark, data_dir))


def davies_bouldin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return davies_bouldin(embedded_points(spark, data_dir))


def pca_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection(spark, data_dir)


def kmeans_clusters_job(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    return kmeans_clusters(review_vector_points(spark, data_dir), "vec", k, seed, ["src_pos"])


def kmeans_elbow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_elbow(spark, review_vector_points(spark, data_dir))


def category_separation_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Silhouette (sampled), Calinski-Harabasz, Davies-Bouldin, point and
    label counts as ``metric, value`` rows; the projection is written to the
    stage folder with each review's category code."""
    fp = tables_fingerprint(spark, data_dir, ["review_vectors", "category_vectors"])
    storage.read_or_build(spark, storage.stage_path(spark, "category_projection", fp), lambda: projection(spark, data_dir))
    points = embedded_points(spark, data_dir)
    sil = silhouette_sampled(points, seed)
    ch = calinski_harabasz(points)
    db = davies_bouldin(points)
    rows = [
        sil.select(F.lit("silhouette").alias("metric"), F.col("silhouette").alias("value")),
        ch.select(F.lit("calinski_harabasz").alias("metric"), F.col("calinski_harabasz").alias("value")),
        db.select(F.lit("davies_bouldin").alias("metric"), F.col("davies_bouldin").alias("value")),
        ch.select(F.lit("n_points").alias("metric"), F.col("n_points").cast("double").alias("value")),
        ch.select(F.lit("n_labels").alias("metric"), F.col("n_labels").cast("double").alias("value")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL (DuckDB, input tables as views) --------------------------

_LABELLED = f"""{rsql.REFINED_CTES},
labelled AS (
  SELECT src_pos, CASE WHEN rating IN (1, 2) THEN 'negative' WHEN rating = 3 THEN 'neutral'
    WHEN rating IN (4, 5) THEN 'positive' END AS truth, sentiment AS prediction FROM attached),
conf AS (SELECT truth, prediction, count(*) AS n FROM labelled
         WHERE truth IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL),
classes AS (SELECT truth AS class FROM conf UNION SELECT prediction FROM conf),
per_class AS (
  SELECT c.class,
    coalesce((SELECT sum(n) FROM conf WHERE truth = c.class AND prediction = c.class), 0) AS tp,
    coalesce((SELECT sum(n) FROM conf WHERE truth = c.class), 0) AS support,
    coalesce((SELECT sum(n) FROM conf WHERE prediction = c.class), 0) AS predicted
  FROM classes c),
scored AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per_class),
f1s AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                  ELSE 0 END AS f1 FROM scored),
avgs AS (
  SELECT CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy,
    avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
    sum(precision * support) / sum(support) AS weighted_precision,
    sum(recall * support) / sum(support) AS weighted_recall,
    sum(f1 * support) / sum(support) AS weighted_f1 FROM f1s)"""

SENTIMENT_ACCURACY_SQL = f"WITH {_LABELLED} SELECT n, accuracy FROM avgs"

SENTIMENT_MACRO_METRICS_SQL = f"WITH {_LABELLED} SELECT macro_precision, macro_recall, macro_f1 FROM avgs"

SENTIMENT_WEIGHTED_METRICS_SQL = f"""WITH {_LABELLED}
SELECT weighted_precision, weighted_recall, weighted_f1 FROM avgs"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_LABELLED}
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f1s
UNION ALL SELECT 'macro avg', macro_precision, macro_recall, macro_f1, n FROM avgs
UNION ALL SELECT 'weighted avg', weighted_precision, weighted_recall, weighted_f1, n FROM avgs"""

CONFUSION_COUNTS_SQL = f"""WITH {_LABELLED}
SELECT truth, prediction, count(*) AS reviews FROM labelled GROUP BY ALL"""

EVALUATE_SENTIMENT_SQL = f"""WITH {_LABELLED}
SELECT class, metric, value FROM (
  SELECT class, 'precision' AS metric, precision AS value FROM f1s
  UNION ALL SELECT class, 'recall', recall FROM f1s
  UNION ALL SELECT class, 'f1', f1 FROM f1s
  UNION ALL SELECT class, 'support', CAST(support AS DOUBLE) FROM f1s
  UNION ALL SELECT NULL, 'accuracy', accuracy FROM avgs
  UNION ALL SELECT NULL, 'macro_precision', macro_precision FROM avgs
  UNION ALL SELECT NULL, 'macro_recall', macro_recall FROM avgs
  UNION ALL SELECT NULL, 'macro_f1', macro_f1 FROM avgs
  UNION ALL SELECT NULL, 'weighted_precision', weighted_precision FROM avgs
  UNION ALL SELECT NULL, 'weighted_recall', weighted_recall FROM avgs
  UNION ALL SELECT NULL, 'weighted_f1', weighted_f1 FROM avgs
  UNION ALL SELECT NULL, 'excluded', CAST(count(*) AS DOUBLE) FROM labelled
    WHERE truth IS NULL OR prediction IS NULL)"""

_POINTS = f"""{rsql.NEAREST_CTE},
pts AS (SELECT rv.src_pos AS key, n.category AS label, rv.v AS vec FROM rv JOIN nearest n USING (src_pos)
        WHERE rv.v IS NOT NULL AND len(rv.v) > 0 AND n.category IS NOT NULL),
flat AS (SELECT key, label, unnest(vec) AS x, unnest(generate_series(1, len(vec))) AS dim FROM pts),
cent AS (SELECT label, dim, count(*) AS n, avg(x) AS m FROM flat GROUP BY ALL),
grand AS (SELECT dim, sum(n * m) / sum(n) AS g FROM cent GROUP BY dim),
within AS (SELECT sum((f.x - c.m) * (f.x - c.m)) AS w FROM flat f JOIN cent c USING (label, dim)),
between AS (SELECT sum(c.n * (c.m - g.g) * (c.m - g.g)) AS b FROM cent c JOIN grand g USING (dim)),
sizes AS (SELECT count(*) AS n_points, count(DISTINCT label) AS n_labels FROM pts),
pdist AS (SELECT key, label, sqrt(sum((f.x - c.m) * (f.x - c.m))) AS d FROM flat f JOIN cent c USING (label, dim)
          GROUP BY ALL),
scatter AS (SELECT label, avg(d) AS s FROM pdist GROUP BY label),
cdist AS (SELECT a.label AS i, b.label AS j, sqrt(sum((a.m - b.m) * (a.m - b.m))) AS d
          FROM cent a JOIN cent b ON a.dim = b.dim AND a.label <> b.label GROUP BY ALL),
worst AS (SELECT c.i, max((si.s + sj.s) / c.d) AS r FROM cdist c JOIN scatter si ON si.label = c.i
          JOIN scatter sj ON sj.label = c.j WHERE c.d > 0 GROUP BY c.i)"""

CALINSKI_HARABASZ_SQL = f"""WITH {_POINTS}
SELECT CASE WHEN n_labels < 2 OR n_points = n_labels THEN NULL WHEN w = 0 THEN 1.0
  ELSE (b / (n_labels - 1)) / (w / (n_points - n_labels)) END AS calinski_harabasz,
  CAST(n_points AS BIGINT) AS n_points, CAST(n_labels AS BIGINT) AS n_labels
FROM within, between, sizes"""

DAVIES_BOULDIN_SQL = f"""WITH {_POINTS}
SELECT CASE WHEN n_labels < 2 THEN NULL WHEN (SELECT max(s) FROM scatter) = 0 THEN 0.0
  ELSE (SELECT avg(coalesce(w.r, 0)) FROM scatter s LEFT JOIN worst w ON w.i = s.label) END AS davies_bouldin,
  CAST(n_points AS BIGINT) AS n_points, CAST(n_labels AS BIGINT) AS n_labels
FROM sizes"""

SILHOUETTE_SQL = """WITH pts AS (
  SELECT vec_id AS key, CAST(label AS VARCHAR) AS label, CAST(embedding AS DOUBLE[]) AS vec FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0 AND label IS NOT NULL),
sizes AS (SELECT label, count(*) AS n FROM pts GROUP BY label),
pair AS (
  SELECT a.key, a.label AS own, b.label AS other, avg(list_distance(a.vec, b.vec)) AS md
  FROM pts a JOIN pts b ON a.key <> b.key GROUP BY ALL),
ab AS (
  SELECT p.key, p.own,
    max(CASE WHEN p.other = p.own THEN md END) AS a,
    min(CASE WHEN p.other <> p.own THEN md END) AS b
  FROM pair p GROUP BY ALL),
scores AS (
  SELECT ab.key, CASE WHEN s.n <= 1 OR b IS NULL THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0
    ELSE (b - a) / greatest(a, b) END AS score
  FROM ab JOIN sizes s ON s.label = ab.own
  UNION ALL
  SELECT p.key, 0.0 FROM pts p JOIN sizes s USING (label) WHERE s.n = 1)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE (SELECT avg(score) FROM scores) END
  AS silhouette,
  (SELECT count(*) FROM pts) AS n_points, (SELECT count(*) FROM sizes) AS n_labels"""
