"""Runs: stretches of words that repeat with one period, such as a looping phrase.

A run here is a longest possible stretch of at least six words and four periods.
Runs are found scale by scale, for periods from L up to 2 L:

* A synchronising set takes the positions whose hash is the least of their
  neighbourhood.  Whether a position is taken depends on the words around it
  alone, so a run takes the same positions in each of its periods.
* Two neighbouring taken positions with equal surroundings propose their distance
  as a period; hashes of word spans then tell how far it holds.
* Surroundings that lie inside a run of a much smaller period are left out: they
  would all look alike.  Such runs are known from the scales before, and the
  smallest periods come from comparing words directly.

Neighbourhoods and surroundings are chosen so that every run has such a pair
within its first four periods, whatever its words are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from revlens.llm.texts import WORD_BASE, Words, add_columns, inverse, mix, powers, words

LEAST_WORDS, LEAST_PERIODS = 6, 4
FIRST_SCALE = 8  # shorter periods are compared directly
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
ADDED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed_text", T.StringType())])


class Spans:
    """Hashes of word spans of some texts that follow each other."""

    def __init__(self, found: Words):
        n = len(found.hashes)
        self.words, self.text = found.hashes, found.text_of
        self.opens, self.closes = found.first[:-1][self.text], found.first[1:][self.text]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(found.hashes * powers(WORD_BASE, n), out=self.sums[1:])
        self.back = powers(inverse(WORD_BASE), n + 1)

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]

    def reach(self, at: np.ndarray, period: np.ndarray, backward: bool) -> np.ndarray:
        """For how many words from ``at`` on (or before it) the period holds."""
        low = np.zeros(len(at), np.int64)
        high = at - self.opens[at] if backward else self.closes[at] - at - period
        while (low < high).any():
            middle = (low + high + 1) // 2
            start = at - middle if backward else at
            same = self.hashes(start, middle) == self.hashes(start + period, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a span from ``start`` up to ``end``."""
    some = end > start
    return np.cumsum(np.bincount(start[some], minlength=n + 1) - np.bincount(end[some], minlength=n + 1))[:n] > 0


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def _short_periods(spans: Spans) -> list[np.ndarray]:
    found = []
    for period in range(1, min(FIRST_SCALE, len(spans.words))):
        same = (spans.words[period:] == spans.words[:-period]) & (spans.text[period:] == spans.text[:-period])
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        found.append(np.stack([start, length, np.full(len(start), period)]))
    return found


def _proposed(spans: Spans, scale: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from ``scale`` up to twice that, as equal surroundings propose them."""
    near, span = scale // 2, 2 * scale
    around = near + span
    n = len(spans.words) - around + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = mix(spans.hashes(np.arange(n + near), span))
    least = _least(order, near + 1)
    taken = (least == order[:n]) | (least == order[near:])
    start, length, period = known[:, known[2] <= scale // 2]
    taken &= ~_covered(start, start + length - around + 1, len(spans.words))[:n]
    at = np.flatnonzero(taken & (np.arange(n) + around <= spans.closes[:n]))
    surroundings = mix(spans.hashes(at, around) ^ mix(spans.text[at].astype(np.uint64)))
    by_hash = np.argsort(surroundings, kind="stable")
    at, surroundings = at[by_hash], surroundings[by_hash]
    distance = np.diff(at)
    pair = (surroundings[1:] == surroundings[:-1]) & (distance >= scale) & (distance < 2 * scale)
    return at[:-1][pair], distance[pair]


def _longest_only(runs: np.ndarray) -> np.ndarray:
    """Long enough runs, once each, with their smallest period, by start and period."""
    runs = runs[:, runs[1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[2])]
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    repeated = (np.diff(runs[:2], axis=1) == 0).all(axis=0)
    runs = runs[:, np.concatenate([[True], ~repeated])[: runs.shape[1]]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_runs(found: Words) -> np.ndarray:
    """Rows ``start, length, period`` of all runs; starts count over all texts."""
    spans = Spans(found)
    runs = _longest_only(np.concatenate([np.zeros((3, 0), np.int64), *_short_periods(spans)], axis=1))
    scale, longest = FIRST_SCALE, found.counts.max(initial=0)
    while LEAST_PERIODS * scale <= longest:
        at, period = _proposed(spans, scale, runs)
        before, after = spans.reach(at, period, True), spans.reach(at, period, False)
        runs = _longest_only(np.concatenate([runs, np.stack([at - before, before + period + after, period])], axis=1))
        scale *= 2
    return runs


def _joined(found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    lengths = np.where(kept, found.end - found.start + 1, 0)
    ends = np.cumsum(lengths)
    source = np.repeat(found.start - (ends - lengths), lengths) + np.arange(lengths.sum())
    out = np.append(found.data, np.uint8(32))[source]
    out[ends[kept] - 1] = 32
    offsets = np.concatenate([[0], ends])[found.first]
    # Without the space after the last word of each text.
    some = np.diff(offsets) > 0
    out = np.delete(out, offsets[1:][some] - 1)
    offsets = offsets - np.concatenate([[0], np.cumsum(some)])
    return pa.Array.from_buffers(pa.large_string(), len(some), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def _collapsed(column: pa.Array) -> list[pa.Array]:
    found = words(column)
    runs = find_runs(found)
    start, length, period = runs
    kept = ~_covered(start + period, start + length, len(found.hashes))
    offsets = np.searchsorted(start, found.first)
    local = start - found.first[np.searchsorted(found.first, start, side="right") - 1]
    entries = pa.StructArray.from_arrays([pa.array(c) for c in (local, length, period)], names=["start", "length", "period"])
    return [pa.array(found.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries), _joined(found, kept)]


def collapse_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``runs`` and ``collapsed_text`` to every document.

    ``runs`` has ``start`` (a word number from 0), ``length`` and ``period`` of each
    run, by start and period; periods are the smallest that hold.  ``collapsed_text``
    has the words outside runs and the first period of each run, joined by one
    space; a word that some run repeats is gone even if it opens another.  A null or
    blank text has no words, no runs and an empty ``collapsed_text``.  Every row is
    handled alone, so copies get equal results; columns with the names of the added
    ones are replaced.  Memory is in proportion to one megabyte of text, or to the
    longest text if that is longer.
    """
    return add_columns(documents, text, ADDED, _collapsed)
