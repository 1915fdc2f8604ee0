"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes one break, and the runs
of one to four characters are hashed into buckets.  The model is a matrix of
log-probabilities, one row per language and one column per bucket; its size
does not depend on the number of documents.  It is broadcast once, and each
task scores whole texts by looking up only the n-grams that occur in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.sampling import sample_by_class
from revlens.llm.texts import add_columns, code_points, runs, utf8

UNDETERMINED = "und"
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities[i, b]`` is that of bucket b in ``languages[i]``;
    the last column is 0 and stands for no n-gram."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def buckets(self) -> int:
        return self.log_probabilities.shape[1] - 1


@cache
def letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(column: pa.Array, buckets: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character, one array for each
    n (``buckets`` itself where there is none), the texts' offsets, and whether
    each text has a letter."""
    points, offsets = code_points(*utf8(pc.utf8_lower(column.cast(pa.large_string()))))
    is_letter = letters()[points]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]  # one break after each run of letters
    at = np.flatnonzero(keep)
    offsets = np.searchsorted(at, offsets)
    points = np.where(is_letter[at], points[at], 0).astype(np.uint64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    position = np.arange(len(points))
    total = np.zeros(len(points), dtype=np.uint64)
    out = []
    for n, factor in enumerate(MULTIPLIERS, 1):
        total[: len(points) - n + 1] += (points[n - 1 :] + np.uint64(n)) * np.uint64(factor)
        hashed = (total * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        out.append(np.where(position + n <= ends, hashed % np.uint64(buckets), buckets).astype(np.int32))
    found = np.diff(np.searchsorted(np.flatnonzero(points), offsets)) > 0
    return out, offsets, found


def fit_languages(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    per_language: int = 2000,
    buckets: int = 1 << 15,
    model_bytes: int = 1 << 28,
) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, chosen by
    the hash of ``key``.  Rows without a label or a key teach nothing.  Every label
    is learned; with more languages than fit into ``model_bytes`` (2,048 at the
    defaults) n-grams share fewer buckets, so the model that is broadcast stays
    bounded.  Without any labelled text the model knows no language."""
    labelled = documents.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, text, label)
    languages = tuple(sorted(r[0] for r in labelled.select(label).distinct().collect()))
    buckets = max(1, min(buckets, model_bytes // (4 * max(1, len(languages)))))
    sample = sample_by_class(labelled, key, label, per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lo, hi in runs(batch.column(0)):
                part = batch.slice(lo, hi - lo)
                grams, offsets, _ = ngrams(part.column(0), buckets)
                langs, codes = np.unique(part.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                code = np.repeat(codes, np.diff(offsets))
                for i, lang in enumerate(langs):
                    own = totals.setdefault(lang, np.zeros(buckets + 1, dtype=np.int64))
                    for g in grams:
                        own += np.bincount(g[code == i], minlength=buckets + 1)
        for lang, own in totals.items():
            seen = np.flatnonzero(own[:buckets])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(own[seen])],
                names=["lang", "bucket", "n"],
            )

    counted = sample.select(text, F.col(label).cast("string")).mapInArrow(count, "lang string, bucket int, n long")
    totals = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), buckets))
    rows = np.searchsorted(np.array(languages, dtype=str), totals["lang"].to_numpy().astype(str)) if len(totals) else []
    counts[rows, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    smooth = counts + 0.1
    log_probabilities = np.zeros((len(languages), buckets + 1), dtype=np.float32)
    log_probabilities[:, :buckets] = np.log(smooth / smooth.sum(axis=1, keepdims=True)) if languages else 0
    return LanguageModel(languages, log_probabilities)


def identify(column: pa.Array, model: LanguageModel) -> list[pa.Array]:
    """``lang_pred`` and ``score`` of whole texts."""
    grams, offsets, found = ngrams(column, model.buckets)
    size = np.diff(offsets)
    begins = offsets[:-1][size > 0]
    likelihood = np.zeros((len(model.languages), len(column)))
    for i, row in enumerate(model.log_probabilities):
        for g in grams:
            if len(begins):
                likelihood[i, size > 0] += np.add.reduceat(row[g], begins, dtype=np.float64)
    found &= bool(model.languages)
    if not model.languages:
        return [pa.array([UNDETERMINED] * len(column), pa.string()), pa.array(np.zeros(len(column)))]
    best = likelihood.argmax(axis=0)
    score = 1 / np.exp(likelihood - likelihood.max(axis=0)).sum(axis=0)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    return [pa.array(names[np.where(found, best, len(model.languages))], pa.string()), pa.array(np.where(found, score, 0.0))]


def predict_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the posterior probability.

    A null text, or one without letters, is ``und`` with score 0; so is every
    text if the model knows no language.  Existing columns of these names are
    replaced; all other columns and repeated rows stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, text, PREDICTION, lambda column: identify(column, shared.value))
