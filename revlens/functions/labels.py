"""Sentiment labels: classifier score lists to one label, ratings to labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import strip

# Sentiment classes in the classifier's class order (class 0, 1, 2).
SENTIMENT_CLASSES = ["negative", "neutral", "positive"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def top_entry(scores: Column | str) -> Column:
    """The highest-scoring entry (earliest on ties, null scores ignored) as a
    struct of ``score``, ``pos`` (list position) and ``label``; null for a
    null or empty list."""
    indexed = F.transform(
        _c(scores),
        lambda e, i: F.struct(
            e["score"].alias("score"),
            (-i).alias("neg_pos"),
            i.alias("pos"),
            e["label"].alias("label"),
        ),
    )
    scored = F.filter(indexed, lambda e: e["score"].isNotNull())
    return F.array_max(scored)


def label_to_sentiment(label: Column | str, pos: Column | str) -> Column:
    """Normalise a class label; unknown names fall back to the list position."""
    low = F.lower(strip(_c(label)))
    by_pos = F.try_element_at(F.array(*[F.lit(s) for s in SENTIMENT_CLASSES]), _c(pos) + 1)
    out = F.when(low.isin("label_0", "negative"), F.lit("negative"))
    out = out.when(low.isin("label_1", "neutral"), F.lit("neutral"))
    out = out.when(low.isin("label_2", "positive"), F.lit("positive"))
    return out.otherwise(by_pos)


def top_label(scores: Column | str) -> tuple[Column, Column]:
    """``(sentiment, confidence)`` of a classifier score list.

    Both columns repeat the top-entry search; on a DataFrame prefer
    ``with_top_label``, which searches once per row.
    """
    best = top_entry(scores)
    sentiment = F.when(best.isNotNull(), label_to_sentiment(best["label"], best["pos"]))
    return sentiment, best["score"]


def with_top_label(df: DataFrame, scores: str = "scores", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``sentiment`` and ``confidence`` of ``scores``."""
    cols = keep if keep is not None else [c for c in df.columns if c != scores]
    staged = df.select(*cols, top_entry(scores).alias("__best"))
    best = F.col("__best")
    return staged.select(
        *cols,
        F.when(best.isNotNull(), label_to_sentiment(best["label"], best["pos"])).alias("sentiment"),
        best["score"].alias("confidence"),
    )


def rating_to_sentiment(rating: Column | str) -> Column:
    """Ratings 1-2 negative, 3 neutral, 4-5 positive, anything else null."""
    r = _c(rating)
    return (
        F.when(r.isin(1, 2), F.lit("negative"))
        .when(r == 3, F.lit("neutral"))
        .when(r.isin(4, 5), F.lit("positive"))
    )
