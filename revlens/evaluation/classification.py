"""Classification metrics of predicted against reference labels.

Every metric is computed from the confusion counts, a table with at most
(classes x classes) rows, so the only pass over the labelled rows is one
grouped count with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, truth: str, pred: str, count_col: str = "reviews") -> DataFrame:
    """Rows per (truth, prediction) pair, nulls kept as values."""
    return df.groupBy(F.col(truth).alias("truth"), F.col(pred).alias("prediction")).agg(
        F.count(F.lit(1)).alias(count_col)
    )


def kept_confusion(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Confusion counts of the rows where both labels are present."""
    both = df.filter(F.col(truth).isNotNull() & F.col(pred).isNotNull())
    return confusion_counts(both, truth, pred, "n")


def _safe_div(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def per_class(confusion: DataFrame) -> DataFrame:
    """Per class (any label seen as truth or prediction): precision, recall,
    F1 and support; a zero denominator gives 0."""
    truth_m = confusion.groupBy(F.col("truth").alias("class")).agg(F.sum("n").alias("support"))
    pred_m = confusion.groupBy(F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    diag = confusion.filter(F.col("truth") == F.col("prediction")).select(
        F.col("truth").alias("class"), F.col("n").alias("tp")
    )
    classes = truth_m.join(pred_m, "class", "full").join(diag, "class", "left")
    classes = classes.select(
        "class",
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("support"))
    scored = classes.withColumns({"precision": p, "recall": r})
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return scored.withColumn("f1", f1).select("class", "tp", "support", "predicted", "precision", "recall", "f1")


def accuracy(confusion: DataFrame) -> DataFrame:
    """One row: ``n`` kept rows and the share on the diagonal (null if n is 0)."""
    return confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))).alias("__tp"),
    ).select("n", F.when(F.col("n") > 0, F.col("__tp") / F.col("n").cast("double")).alias("accuracy"))


def macro_metrics(classes: DataFrame) -> DataFrame:
    return classes.agg(
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )


def weighted_metrics(classes: DataFrame) -> DataFrame:
    total = F.sum("support").cast("double")

    def w(c: str):
        return F.when(total > 0, F.sum(F.col(c) * F.col("support")) / total).otherwise(F.lit(0.0))

    return classes.agg(
        w("precision").alias("weighted_precision"),
        w("recall").alias("weighted_recall"),
        w("f1").alias("weighted_f1"),
    )


def _averages(classes: DataFrame) -> DataFrame:
    """One row of accuracy, macro and weighted averages and the kept count,
    from the per-class table (support sums to the kept rows)."""
    total = F.sum("support").cast("double")

    def w(c: str):
        return F.when(total > 0, F.sum(F.col(c) * F.col("support")) / total).otherwise(F.lit(0.0))

    return classes.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("n"),
        F.when(total > 0, F.sum("tp") / total).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        w("precision").alias("weighted_precision"),
        w("recall").alias("weighted_recall"),
        w("f1").alias("weighted_f1"),
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class rows plus ``macro avg`` and ``weighted avg`` rows, whose
    support is the number of kept rows."""
    classes = per_class(confusion)
    rows = classes.select("class", "precision", "recall", "f1", "support")
    avgs = _averages(classes)
    summary = avgs.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("macro avg").alias("class"),
                    F.col("macro_precision").alias("precision"),
                    F.col("macro_recall").alias("recall"),
                    F.col("macro_f1").alias("f1"),
                    F.col("n").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("class"),
                    F.col("weighted_precision").alias("precision"),
                    F.col("weighted_recall").alias("recall"),
                    F.col("weighted_f1").alias("f1"),
                    F.col("n").alias("support"),
                ),
            )
        ).alias("r")
    ).select("r.*")
    return rows.unionByName(summary)


OVERALL_METRICS = [
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
]


def metric_rows(full_confusion: DataFrame) -> DataFrame:
    """Long form ``(class, metric, value)``: per-class precision, recall, f1
    and support, then overall accuracy, macro and weighted averages, and the
    number of rows left out for a missing label (``excluded``).

    ``full_confusion`` keeps null labels as values (``confusion_counts``).
    """
    kept = full_confusion.filter(F.col("truth").isNotNull() & F.col("prediction").isNotNull()).withColumnRenamed(
        "reviews", "n"
    )
    classes = per_class(kept)
    per = classes.select(
        "class",
        F.explode(
            F.array(
                F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")),
                F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("value")),
                F.struct(F.lit("f1").alias("metric"), F.col("f1").alias("value")),
                F.struct(F.lit("support").alias("metric"), F.col("support").cast("double").alias("value")),
            )
        ).alias("m"),
    ).select("class", "m.metric", "m.value")
    overall = _averages(classes).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in OVERALL_METRICS])
        ).alias("m")
    ).select(F.lit(None).cast("string").alias("class"), "m.metric", "m.value")
    missing = F.col("truth").isNull() | F.col("prediction").isNull()
    excluded = full_confusion.agg(
        F.coalesce(F.sum(F.when(missing, F.col("reviews"))), F.lit(0)).cast("double").alias("value")
    ).select(F.lit(None).cast("string").alias("class"), F.lit("excluded").alias("metric"), "value")
    return per.unionByName(overall).unionByName(excluded)
