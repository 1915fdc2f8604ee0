"""Whole text columns as flat numpy arrays.

An Arrow string column is one run of UTF-8 bytes plus offsets.  The functions
here find words and hash words, lines and word windows over that run with a
few vector operations, so no step handles one word at a time in Python.
A word is a run of characters other than space and the ASCII controls 9 to 13.
Hashes are 64-bit polynomials that depend only on the hashed bytes, never on
the batch or the position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = 10
# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
# The arrays of a run take up to a hundred times as much memory in every Python worker.
RUN_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTE_BASE, WORD_BASE = 0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93
KEPT_POWERS = 1 << 21  # longer texts are rare
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64, kept for the next call unless they are very many."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= KEPT_POWERS:
            _powers[base] = have
    return have[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=out[1:])
    return out


@dataclass
class Words:
    """``first[i]`` is the index of text i's first word, with one entry more
    than there are texts; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans of the data."""
        back = powers(inverse(BYTE_BASE), len(self.data) + 1)
        return mix((self.sums[end] - self.sums[start]) * back[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sums = _sums(self.hashes * powers(WORD_BASE, n))
        hashes = mix((sums[size:] - sums[:-size]) * powers(inverse(WORD_BASE), n - size + 1))
        text = self.text_of
        at = np.flatnonzero(text[: n - size + 1] == text[size - 1 :])
        return at, hashes[at]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    n = len(data)
    solid = ~SPACE[data]
    edge = offsets[(offsets > 0) & (offsets < n)]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[edge] = solid[edge]
    closes[:-1] &= ~solid[1:]
    closes[edge - 1] = solid[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = _sums(BYTE_VALUES[data] * powers(BYTE_BASE, n))
    found = Words(data, offsets, np.searchsorted(start, offsets), start, end, start, sums)
    found.hashes = found.span_hashes(start, end)
    return found


def lines(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and end byte of every newline-separated line."""
    breaks = np.flatnonzero(w.data == NEWLINE)
    start = np.sort(np.concatenate([w.offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, w.offsets[1:]]), kind="stable")
    per_text = 1 + np.diff(np.searchsorted(breaks, w.offsets))
    return np.repeat(np.arange(len(per_text)), per_text), start, end


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts as code points, with offsets counted in code points."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    extra = np.flatnonzero((data & 0xC0) == 0x80)
    return points, offsets - np.searchsorted(extra, offsets)


def runs(column: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each."""
    _, offsets = utf8(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to
        at = to


def add_columns(
    rows: DataFrame,
    text: str,
    added: T.StructType,
    function: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """``rows`` with the columns that ``function`` computes from whole texts.

    ``function`` gets a run of texts as an Arrow column and returns one array
    per field of ``added``.  A column of ``rows`` that has the name of an added
    one is replaced.
    """
    kept = [f for f in rows.schema.fields if f.name not in added.fieldNames()]
    names, text_at = [f.name for f in kept], [f.name for f in kept].index(text)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in runs(batch.column(text_at)):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *function(part.column(text_at))], names=[*names, *added.fieldNames()]
                )

    return rows.select(*[f"`{n}`" for n in names]).mapInArrow(mapped, T.StructType([*kept, *added.fields]))
