"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
full-width forms to plain ones, digits that stand for letters to those letters,
and everything else that is no letter to spaces.  One Aho-Corasick automaton
then finds all lexicon entries and exception phrases in one pass.  An entry
counts by its weight unless an exception phrase covers it, and the sum is
normalised by the length of the text.

Entries are matched as written, so " word " is a whole word and " word" the
beginning of one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.sampling import sample_by_class
from revlens.llm.texts import add_columns, code_points, runs, utf8

SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
# Letters of other alphabets that look like Latin ones, then digits used as letters.
LOOKALIKES = str.maketrans("аеорсухіјѕκοαν013457", "aeopcyxijskoavoieast")
BEGINNINGS = range(5, 10)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by lexicon entry; phrases in ``exceptions`` hide the entries
    that they cover; ``slope`` and ``offset`` turn a normalised sum into a
    probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -2.0


@cache
def folding() -> np.ndarray:
    """The folded code point of each code point; a space for what is no letter."""
    table = np.full(0x110000, ord(" "), dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalnum():
            c = chr(i - 0xFEE0) if 0xFF01 <= i <= 0xFF5E else c
            low = c.lower().translate(LOOKALIKES)
            if low[0].isalpha():
                table[i] = ord(low[0])
    return table


def fold(column: pa.Array) -> tuple[str, np.ndarray]:
    """All texts in one folded string, each between spaces, and their offsets in it."""
    points, offsets = code_points(*utf8(column))
    starts = offsets + 2 * np.arange(len(offsets))
    out = np.full(len(points) + 2 * len(column), ord(" "), dtype=np.uint32)
    shift = np.repeat(2 * np.arange(len(column)) + 1, np.diff(offsets))
    out[np.arange(len(points)) + shift] = folding()[points]
    return out.tobytes().decode("utf-32-le", "replace"), starts


@cache
def _automaton(entries: tuple[tuple[str, float | None], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in entries:
        found.add_word(entry, (len(entry), weight))
    found.make_automaton()
    return found


def lexicon_sums(column: pa.Array, weights: dict[str, float], exceptions: tuple[str, ...] = ()) -> np.ndarray:
    """For each text, the weights of the entries found over the logarithm of its length."""
    folded, starts = fold(column)
    sums = np.zeros(len(column))
    entries = {**weights, **{f" {' '.join(e.split())} ": None for e in exceptions}}
    if entries:
        best: dict[int, tuple[int, float]] = {}  # by first character: of nested entries the heaviest counts
        hidden = []
        for last, (size, weight) in _automaton(tuple(sorted(entries.items(), key=lambda e: e[0]))).iter(folded):
            first = last - size + 1
            if weight is None:
                hidden.append((first, last))
            elif first not in best or weight > best[first][1]:
                best[first] = (last, weight)
        for first, last in hidden:
            for at in [a for a in range(first, last) if a in best and best[a][0] <= last]:
                del best[at]
        if best:
            text = np.searchsorted(starts, np.fromiter(best, dtype=np.int64, count=len(best)), side="right") - 1
            np.add.at(sums, text, [w for _, w in best.values()])
    return sums / np.log(np.e + np.diff(starts) / 1000)


def score_texts(column: pa.Array, model: ToxicityModel) -> list[pa.Array]:
    sums = lexicon_sums(column, model.weights, model.exceptions)
    score = 1 / (1 + np.exp(-np.clip(model.slope * sums + model.offset, -500, 500)))
    return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    A null or empty text has no match and gets the score of a clean text.
    Existing columns of these names are replaced; repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, text, SCORE, lambda column: score_texts(column, shared.value))


def word_entries(words: list[str]) -> set[str]:
    """The words themselves and their beginnings, as lexicon entries."""
    own = set(words)
    return {f" {w} " for w in own} | {f" {w[:n]}" for w in own for n in BEGINNINGS if len(w) > n}


def phrases_with(words: list[str], entries: Container[str]) -> set[str]:
    """All two neighbouring words of which one has an entry of a lexicon."""
    known = {w for w in set(words) if f" {w} " in entries or any(f" {w[:n]}" in entries for n in BEGINNINGS)}
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in known or b in known} if known else set()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    per_class: int = 4000,
    min_documents: int = 3,
    evidence: float = 5.0,
    exceptions: tuple[str, ...] = (),
) -> ToxicityModel:
    """Learn a lexicon, its weights and its exceptions from about ``per_class`` documents
    of each label.

    An entry is a word or the beginning of one that at least ``min_documents``
    toxic documents contain and that is many times likelier there; its weight
    is the logarithm of that ratio.  It must be too frequent there for chance: were it
    equally likely everywhere, that would happen with a probability below
    ``exp(-evidence)``.  Two neighbouring words of which one is in the
    lexicon are an exception if at least ``min_documents`` clean documents have them
    and they are likelier there; ``exceptions`` are added to these.  A logistic
    regression on the same sample turns sums into probabilities.  The sample bounds
    the lexicon, and with it what is broadcast.
    Labels that are null, or of unknown documents, teach nothing; a key
    labelled twice counts as toxic if either label says so.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg((F.max(label) > 0).cast("int").alias("_toxic"))
    # At most a little over twice per_class keys, so the sample can be broadcast.
    chosen = sample_by_class(known, key, "_toxic", per_class)
    sample = documents.select(key, text).join(F.broadcast(chosen), key).select(text, F.col("_toxic").cast("int"))

    sizes = dict(chosen.groupBy("_toxic").count().collect())
    n_clean, n_toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    likelier = F.log((F.sum("toxic") + 0.1) / n_toxic) - F.log((F.sum("clean") + 0.1) / n_clean)

    def occurrences(entries_of: Callable[[list[str]], set[str]]) -> DataFrame:
        """How many clean and toxic documents have each entry that ``entries_of`` finds in
        a document's words, and the entry's weight."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: tuple[Counter, Counter] = (Counter(), Counter())
            for batch in batches:
                for lo, hi in runs(batch.column(0)):
                    folded, starts = fold(batch.column(0).slice(lo, hi - lo))
                    for i, toxic in enumerate(batch.column(1).slice(lo, hi - lo).to_pylist()):
                        totals[toxic].update(entries_of(folded[starts[i] : starts[i + 1]].split()))
            entries = list(totals[1].keys() | totals[0].keys())
            counts = [pa.array([t[e] for e in entries], pa.int64()) for t in totals]
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *counts], names=["entry", "clean", "toxic"])

        counted = sample.mapInArrow(count, "entry string, clean long, toxic long").groupBy("entry")
        return counted.agg(F.sum("toxic").alias("n"), F.sum("clean").alias("n_clean"), likelier.alias("weight"))

    # Chernoff's bound for as many toxic ones among all documents with the entry.
    clean, expected = F.col("n_clean"), n_toxic / (n_toxic + n_clean)
    every = F.col("n") + clean
    surprise = F.col("n") * F.log(F.col("n") / every / expected) + F.when(clean > 0, clean * F.log(clean / every / (1 - expected))).otherwise(0)
    strong = (F.col("n") >= min_documents) & (F.col("weight") > 2.0) & (surprise > evidence)
    rows = occurrences(word_entries).where(strong).collect()
    # A beginning that stands for one word only is left to that word.
    within: Counter = Counter()
    for r in rows:
        if r.entry.endswith(" "):
            for n in BEGINNINGS:
                within[r.entry[: n + 1]] = max(within[r.entry[: n + 1]], r.n)
    weights = {r.entry: float(r.weight) for r in rows if r.entry.endswith(" ") or r.n > 1.1 * within[r.entry]}
    harmless = occurrences(lambda words: phrases_with(words, weights)).where((F.col("n_clean") >= min_documents) & (F.col("weight") < 0))
    exceptions = tuple(sorted({*exceptions, *(r.entry for r in harmless.collect())}))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in runs(batch.column(0)):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([pa.array(lexicon_sums(part.column(0), weights, exceptions)), part.column(1)], names=["x", "y"])

    points = sample.mapInArrow(sums, "x double, y int").toArrow()
    slope, offset = _logistic(points["x"].to_numpy(), points["y"].to_numpy())
    return ToxicityModel(weights, exceptions, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-dimensional logistic regression, slightly
    regularised, by Newton's method; (1, -2) without two classes."""
    if len(np.unique(y)) < 2:
        return 1.0, -2.0
    features = np.column_stack([x, np.ones(len(x))])
    coefficients, ridge = np.zeros(2), np.diag([0.1, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        gradient = features.T @ (y - p) - ridge @ coefficients
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, gradient)
        coefficients += np.clip(step, -2, 2)
    return float(coefficients[0]), float(coefficients[1])
