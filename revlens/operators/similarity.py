"""Similarity of review vectors to the category vectors.

Categories are few as a rule, but may be any number: they are taken in blocks of a
bounded size, read one at a time and shipped with the task code.  Every batch of
review rows is scored against a block with one matrix product over an Arrow batch
(Spark's array lambdas are evaluated row by row and element by element, about a
hundred times slower): no join, no shuffle of reviews.  After each block a review
keeps the best category so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import storage

BLOCK_CATEGORIES = 10_000
BEST = T.StructType(
    [T.StructField("ordinal", T.IntegerType()), T.StructField("category", T.StringType()), T.StructField("similarity", T.DoubleType())]
)


def category_blocks(categories: DataFrame, size: int = BLOCK_CATEGORIES) -> Iterator[list[tuple[int, str, list[float]]]]:
    """``(ordinal, category, vector)`` rows by ordinal and name, ``size`` at a time;
    one empty block if there are none."""
    rest = categories.select("ordinal", "category", "vector").orderBy("ordinal", "category")
    rows = rest.limit(size).collect()
    yield [(int(r.ordinal), r.category, list(r.vector or [])) for r in rows]
    while len(rows) == size:
        ordinal, name = F.lit(rows[-1].ordinal), F.lit(rows[-1].category)
        later = (F.col("ordinal") > ordinal) | ((F.col("ordinal") == ordinal) & (F.col("category") > name))
        rows = rest.where(later).limit(size).collect()
        if rows:
            yield [(int(r.ordinal), r.category, list(r.vector or [])) for r in rows]


def _cosine_matrix(vecs: pd.Series, cat_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(valid, sims)``: which rows have a vector, and their cosine to every
    category (0 where either vector is all zeros), in double precision."""
    valid = vecs.notna().to_numpy()
    sims = np.zeros((len(vecs), cat_matrix.shape[0]))
    if valid.any():
        mat = np.stack([np.asarray(v, dtype=np.float64) for v in vecs[valid]])
        dots = mat @ cat_matrix.T
        norms = np.sqrt((mat * mat).sum(axis=1))[:, None] * np.sqrt((cat_matrix * cat_matrix).sum(axis=1))[None, :]
        sims[valid] = np.divide(dots, norms, out=np.zeros_like(dots), where=norms > 0)
    return valid, sims


def similarity_scorer(cats: list[tuple[int, str, list[float]]]):
    """Arrow-batched scorer: vector -> array of cosines, one per category in
    ordinal order (null for a null vector)."""
    cat_matrix = np.array([v for _, _, v in cats], dtype=np.float64)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(vecs: pd.Series) -> pd.Series:
        valid, sims = _cosine_matrix(vecs, cat_matrix)
        return pd.Series([list(row) if ok else None for ok, row in zip(valid, sims)])

    return score


def nearest_scorer(cats: list[tuple[int, str, list[float]]]):
    """Arrow-batched scorer: vector -> struct(ordinal, category, similarity)
    of the most similar category, ties to the lowest ordinal."""
    ordinals = [o for o, _, _ in cats]
    names = [c for _, c, _ in cats]
    cat_matrix = np.array([v for _, _, v in cats], dtype=np.float64)

    @F.pandas_udf(BEST)
    def score(vecs: pd.Series) -> pd.DataFrame:
        valid, sims = _cosine_matrix(vecs, cat_matrix)
        best = sims.argmax(axis=1) if len(cats) else np.zeros(len(vecs), dtype=int)
        ok = valid & (len(cats) > 0)
        return pd.DataFrame(
            {
                "ordinal": pd.array([ordinals[b] if k else None for b, k in zip(best, ok)], dtype="Int32"),
                "category": [names[b] if k else None for b, k in zip(best, ok)],
                "similarity": [float(sims[i, b]) if k else None for i, (b, k) in enumerate(zip(best, ok))],
            }
        )

    return score


def cosine_pairs(
    vectors: DataFrame, categories: DataFrame, vector_col: str = "vector", block: int = BLOCK_CATEGORIES
) -> DataFrame:
    """One row per (vector row, category): ``src_pos, ordinal, similarity``."""

    def pairs(cats: list[tuple[int, str, list[float]]]) -> DataFrame:
        ordinals = F.array(*[F.lit(o).cast("int") for o, _, _ in cats]).cast("array<int>")
        scored = vectors.select("src_pos", similarity_scorer(cats)(F.col(vector_col)).alias("__s"))
        unknown = F.array_repeat(F.lit(None).cast("double"), len(cats))
        listed = scored.select("src_pos", F.posexplode(F.coalesce("__s", unknown)).alias("__i", "similarity"))
        return listed.select("src_pos", F.get(ordinals, F.col("__i")).alias("ordinal"), "similarity")

    return reduce(DataFrame.union, [pairs(cats) for cats in category_blocks(categories, block)])


def nearest_category(
    vectors: DataFrame,
    categories: DataFrame,
    vector_col: str = "vector",
    keep: list[str] | None = None,
    block: int = BLOCK_CATEGORIES,
) -> DataFrame:
    """Most similar category per vector; ties to the lowest ordinal; a null
    vector gives null ordinal, category and similarity."""
    cols = keep or ["src_pos"]
    best = None
    for cats in category_blocks(categories, block):
        found = nearest_scorer(cats)(F.col(vector_col))
        if best is None:
            best = vectors.select(*cols, F.col(vector_col), found.alias("__best"))
        else:
            # Written between blocks, so that no plan holds more than two of them.
            best = storage.write_fresh(best, "nearest_so_far").withColumn("__next", found)
            closer = F.col("__next.similarity") > F.col("__best.similarity")
            best = best.withColumn("__best", F.when(closer, F.col("__next")).otherwise(F.col("__best"))).drop("__next")
    return best.select(*cols, "__best.*")
