"""Vector bin packing of examples into training sequences.

A sequence is full when any of several limits is reached: its tokens, its
number of segments, its loss-bearing tokens.  Sequences are filled one after
another.  The next example is always the one, of those that still fit, whose
needs have the largest dot product with the room that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

POOL = 2048
PLACED = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]


def fill(needs: np.ndarray, leave: int = 0) -> Iterator[list[int]]:
    """Rows of ``needs`` (shares of each limit, at most 1) by sequence, until
    at most ``leave`` rows wait."""
    waiting, columns = np.arange(len(needs)), np.ascontiguousarray(needs.T)
    while len(waiting) > leave:
        room, chosen = np.ones(len(columns)), []
        fits = np.ones(len(waiting), dtype=bool)
        while True:
            for column, left in zip(columns, room, strict=True):
                fits &= column <= left + 1e-12
            best = int(np.where(fits, room @ columns, -1.0).argmax())
            if not fits[best]:
                break
            chosen.append(best)
            fits[best] = False
            room = room - columns[:, best]
        yield waiting[chosen].tolist()
        kept = np.ones(len(waiting), dtype=bool)
        kept[chosen] = False
        waiting, columns = waiting[kept], np.ascontiguousarray(columns[:, kept])


def pack(examples: DataFrame, limits: dict[str, int], length: str, pool: int = POOL) -> DataFrame:
    """``examples`` with the ``sequence_id`` and the ``offset`` that each one gets.

    ``limits`` maps columns of whole numbers to what a sequence may hold of
    them in all; ``length`` is the column whose running sum is the offset.  Null
    needs count as 0.  An example above a limit gets a sequence of its own.  Each
    task packs its rows from a pool of ``pool`` waiting examples, so memory is
    bounded and no key brings rows together.  Existing columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    rows = examples.drop(*(f.name for f in PLACED)).hint("rebalance")
    names = rows.columns
    bounds = np.array(list(limits.values()), dtype=np.float64)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, used = TaskContext.get().partitionId() << 32, 0
        waiting: pa.Table | None = None

        def packed(table: pa.Table, leave: int) -> tuple[list[pa.RecordBatch], pa.Table]:
            nonlocal used
            column = lambda name: np.nan_to_num(table[name].to_numpy().astype(np.float64))
            needs = np.column_stack([column(c) for c in limits]) / bounds
            alone = (needs >= 1).any(axis=1) & ((needs > 1).any(axis=1) | (needs[:, list(limits).index(length)] == 1))
            rest = np.flatnonzero(~alone)
            groups = [[i] for i in np.flatnonzero(alone).tolist()] + [[int(rest[i]) for i in g] for g in fill(needs[rest], leave)]
            order = np.array([i for g in groups for i in g], dtype=np.int64)
            kept = np.ones(table.num_rows, dtype=bool)
            kept[order] = False
            sizes = np.array([len(g) for g in groups], dtype=np.int64)
            sequence = base + used + np.repeat(np.arange(len(groups)), sizes)
            used += len(groups)
            own = column(length)[order].astype(np.int64)
            before = np.cumsum(own) - own
            firsts = np.cumsum(sizes) - sizes
            offset = before - np.repeat(before[firsts], sizes) if len(order) else before
            out = table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset))
            return out.combine_chunks().to_batches(), table.filter(pa.array(kept))

        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            if waiting.num_rows >= 2 * pool:
                out, waiting = packed(waiting, pool)
                yield from out
        if waiting is not None and waiting.num_rows:
            yield from packed(waiting, 0)[0]

    return rows.mapInArrow(placed, T.StructType([*(rows.schema[n] for n in names), *PLACED]))
