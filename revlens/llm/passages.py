"""Removal of long passages that an earlier document already has.

Every window of ``size`` words is looked up among those of all documents with
smaller ids.  Windows that are found and overlap or touch are merged, and every
word inside is a duplicate, even if several earlier documents contribute.

The index leads from each window to the smallest id that has it.  Most
windows occur once and need no entry.  They are told apart by their anchor, the
smallest hash of the eight-word runs inside the window: equal windows have equal
anchors, neighbouring windows mostly share theirs, and so a twentieth of the
words decides which stretches can repeat at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.filters import bit_filter, holds
from revlens.llm.tables import written
from revlens.llm.texts import Words, add_columns, runs, words

ANCHOR = 8
_KEY_SHIFT = 40  # places have the word's position below this bit
_KEY_BITS = 23

REMOVED = T.StructType(
    [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
)


def window_anchors(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window of ``size`` words inside one text."""
    at, hashes = w.windows(size)
    if not len(at):
        return at, hashes, hashes
    part = min(ANCHOR, size)
    first, least = w.windows(part)
    full = np.full(len(w.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    full[first] = least
    span, reach = size - part + 1, 1
    while reach < span:  # the minimum of twice as many runs, then of the rest
        step = min(reach, span - reach)
        full[: len(full) - step] = np.minimum(full[: len(full) - step], full[step:])
        reach += step
    return at, hashes, full[at]


def _places(w: Words, at: np.ndarray) -> np.ndarray:
    """Word positions in their text, below the key of the text."""
    text = w.text_of[at]
    return (_keys(w)[text] << _KEY_SHIFT) | (at - w.first[text])


def _keys(w: Words) -> np.ndarray:
    """A few bits of each text's hash, which tell different texts with one id apart."""
    return (w.span_hashes(w.offsets[:-1], w.offsets[1:]) >> np.uint64(64 - _KEY_BITS)).astype(np.int64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for lo, hi in runs(batch.column(1)):
            yield batch.slice(lo, hi - lo), words(batch.column(1).slice(lo, hi - lo))


def repeated_windows(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``key, _text`` and the sorted first words ``_found`` of all windows that a
    document with a smaller key has too."""
    rows = documents.select(F.col(key).cast("long").alias("_id"), text)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, w in _batches(batches):
            at, _, anchor = window_anchors(w, size)
            new = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] + np.uint64(1)) | (np.diff(w.text_of[at], prepend=-1) != 0).astype(np.uint64)) if len(at) else at
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(w.text_of[at[new]])), pa.array(anchor[new].view(np.int64))], names=["_id", "anchor"])

    # Rows without an id are no reference, but can repeat one.
    last = F.coalesce("_id", F.lit((1 << 63) - 1))
    shared = rows.mapInArrow(anchors, "_id long, anchor long").groupBy("anchor").agg(F.min(last).alias("low"), F.max(last).alias("high")).where("low < high")
    repeats = documents.sparkSession.sparkContext.broadcast(bit_filter(shared, "anchor"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, w in _batches(batches):
            at, hashes, anchor = window_anchors(w, size)
            can = holds(repeats.value, anchor)
            at, hashes = at[can], hashes[can]
            ids = part.column(0).take(pa.array(w.text_of[at]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64)), pa.array(_places(w, at))], names=["_id", "window", "place"])

    candidates = written(rows.mapInArrow(windows, "_id long, window long, place long"), "repeated-windows")
    reference = candidates.groupBy("window").agg(F.min(last).alias("_first"), F.max(last).alias("_last"))
    # Written, so that Spark sees its size and can split a very common window among tasks:
    # it does so only where both sides of a join are dealt out for that join.
    repeated = written(reference.where("_first < _last").drop("_last"), "repeated-references")
    found = candidates.join(repeated, "window").where(F.col("_first") < last)
    place = F.col("place")
    return found.groupBy("_id", F.shiftright(place, _KEY_SHIFT).alias("_text")).agg(
        F.sort_array(F.collect_set(place.bitwiseAND(F.lit((1 << _KEY_SHIFT) - 1)).cast("int"))).alias("_found")
    )


def factors(found: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the passages that the sorted windows ``found`` make up."""
    if not len(found):
        return found, found
    begins = np.flatnonzero(np.diff(found, prepend=found[0] - size - 1) > size)
    ends = np.append(begins[1:], len(found)) - 1
    return found[begins], found[ends] + size


def remove_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """``documents`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Every word in a window of ``size`` words that also occurs in a document with
    a smaller key is removed; windows are judged on the input.  A text that
    loses words has the others joined by one space in ``kept_text``; other texts
    keep their spacing.  Documents with equal keys never remove each other's
    words, and documents with a null key count as the last of all.  A null text
    has no words and stays null.  Existing columns of these names are replaced.
    """
    found = written(repeated_windows(documents, key, text, size).withColumnRenamed("_text", "_found_text"), "repeated-places")
    affected = documents.sparkSession.sparkContext.broadcast(bit_filter(found, "_found_text"))

    def text_keys(column: pa.Array) -> list[pa.Array]:
        w = words(column)
        keys = _keys(w)
        return [pa.array(keys), pa.array(holds(affected.value, keys)), pa.array(w.counts.astype(np.int64))]

    names = [c for c in documents.columns if c not in REMOVED.fieldNames()]
    added = T.StructType([T.StructField("_text", T.LongType()), T.StructField("_affected", T.BooleanType()), REMOVED["n_words"]])
    keyed = add_columns(documents.select(*names), text, added, text_keys)
    # Only texts that may lose words are shuffled to their windows and cut.
    same = F.col(key).cast("long").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_found_text"))
    changed = keyed.where("_affected").join(found, same, "left").select(*names, "_found")
    whole = keyed.where("not _affected").select(*names, F.col(text).alias("kept_text"), "n_words", F.lit(0).cast("long").alias("n_removed"))
    text_at, found_at = changed.columns.index(text), changed.columns.index("_found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in runs(batch.column(text_at)):
                part = batch.slice(lo, hi - lo)
                column, places = part.column(text_at), part.column(found_at)
                w = words(column)
                texts, removed = column.to_pylist(), np.zeros(len(column), dtype=np.int64)
                for i in np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    gone = np.zeros(int(w.counts[i]), dtype=bool)
                    for a, b in zip(*factors(places[i].values.to_numpy(), size), strict=True):
                        gone[a:b] = True
                    left = w.first[i] + np.flatnonzero(~gone)
                    removed[i] = gone.sum()
                    texts[i] = b" ".join(w.data[a:b].tobytes() for a, b in zip(w.start[left].tolist(), w.end[left].tolist(), strict=True)).decode()
                kept = [c for n, c in enumerate(part.columns) if n != found_at]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(w.counts.astype(np.int64)), pa.array(removed)], names=[*names, *REMOVED.fieldNames()])

    return changed.mapInArrow(cut, T.StructType([*(documents.schema[n] for n in names), *REMOVED.fields])).union(whole)

