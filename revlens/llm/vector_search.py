"""Exact top-k search by inner product, through a pivot-distance index.

One more coordinate gives every indexed vector the same length, so that the
highest inner product is also the least distance.  Vectors are keyed by their
nearest pivot and their distance from it, sorted, and cut into annuli: runs of
neighbours that lie between two distances from one pivot.  A query first meets
the annulus that it falls into itself, which gives a first k-th score.  It then
expands to the other annuli, nearest first, and skips each one that by the
triangle inequality holds nothing better.

Index and queries are cut into blocks of bounded size, and every pair of blocks
is a task of its own.  Vectors are whole numbers, so scores have no rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import written

PIVOTS = 256
ANNULUS_VECTORS = 1024
BLOCK_BYTES = 16 << 20
QUERY_SLICE = 2048
LOWEST = np.iinfo(np.int64).min
PACKS = "is_query boolean, pivot int, inner double, outer double, ids binary, vectors binary, scores binary, last_ids binary"


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector is null or has
    a component that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


@dataclass(frozen=True)
class Space:
    """What all tasks know of the indexed vectors: their dimensions, the square of
    the greatest length, a type that holds every component, and the pivots."""

    dimensions: int
    longest: float
    dtype: str
    pivots: np.ndarray

    def matrix(self, column: pa.ListArray) -> np.ndarray:
        """A list column as a matrix; missing components at the end are zero."""
        lengths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
        out = np.zeros((len(column), self.dimensions), np.dtype(self.dtype))
        out[np.arange(self.dimensions) < lengths[:, None]] = values
        return out

    def unpack(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, self.dtype).reshape(-1, self.dimensions)

    def pivot_distances(self, vectors: np.ndarray, indexed: np.ndarray | bool) -> np.ndarray:
        """Distance of every vector from every pivot.  ``indexed`` vectors have the
        coordinate that makes them equally long; queries have zero there."""
        vectors = vectors.astype(np.float64)
        squares = (vectors**2).sum(axis=1)
        lift = np.sqrt(np.where(indexed, np.maximum(self.longest - squares, 0), 0))
        products = vectors @ self.pivots[:, :-1].T + lift[:, None] * self.pivots[:, -1]
        return np.sqrt(np.maximum(squares[:, None] + lift[:, None] ** 2 + self.longest - 2 * products, 0))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used where it has no rounding."""
    peak = lambda m: float(np.abs(m.astype(np.float64)).max(initial=0))
    if peak(queries) * peak(vectors) * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class Best:
    """The k best (score, id) found so far for each of some queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, score: np.ndarray | None = None, last: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        # Only a candidate ahead of this k-th score and id can still enter.
        self.score = np.full(len(ids), LOWEST) if score is None else score.copy()
        self.last = np.full(len(ids), LOWEST) if last is None else last.copy()
        self.found = np.zeros((3, 0), np.int64)  # query, score, candidate id

    def meet(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the ``active`` queries against some vectors and keep the best."""
        for lo in range(0, len(active), QUERY_SLICE):
            at = active[lo : lo + QUERY_SLICE]
            scores = products(self.vectors[at], vectors)
            ahead = (scores > self.score[at, None]) | ((scores == self.score[at, None]) & (ids <= self.last[at, None]))
            query, candidate = np.nonzero(ahead & (ids != self.ids[at, None]))
            if len(query):
                self.add(np.stack([at[query], scores[query, candidate], ids[candidate]]))

    def add(self, hits: np.ndarray) -> None:
        touched = np.zeros(len(self.ids), bool)
        touched[hits[0]] = True
        again = touched[self.found[0]]
        query, score, ids = np.concatenate([self.found[:, again], hits], axis=1)
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = np.stack([query, score[order], ids[order]])[:, rank < self.k]
        full = rank == self.k - 1
        self.score[query[full]], self.last[query[full]] = score[order][full], ids[order][full]
        self.found = np.concatenate([self.found[:, ~again], kept], axis=1)


def _space(vectors: DataFrame) -> Space | None:
    """Measures the vectors and takes the pivots from them, chosen by hash."""
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    peak = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    size, longest, highest = vectors.agg(F.max(F.size("vector")), F.max(square), F.max(peak)).head()
    if not size:
        return None
    dtype = next(t for t in ("int16", "int32", "int64") if (highest or 0) < np.iinfo(t).max or t == "int64")
    sample = vectors.select("vector").orderBy(F.xxhash64("id", F.lit("pivots")), "id").limit(PIVOTS).toArrow()
    plain = Space(size, longest, "int64", np.zeros((0, size + 1)))
    chosen = np.unique(plain.matrix(sample["vector"].combine_chunks()).astype(np.float64), axis=0)
    lift = np.sqrt(np.maximum(longest - (chosen**2).sum(axis=1), 0))
    return Space(size, longest, dtype, np.column_stack([chosen, lift]))


def _index(items: DataFrame, space: Space, k: int) -> DataFrame:
    """Annuli of vectors and packs of queries, from ``id, vector, is_query`` rows.
    Every query has met the annulus that it falls into."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = space.matrix(batch.column("vector"))
            far = space.pivot_distances(vectors, ~batch.column("is_query").to_numpy(zero_copy_only=False))
            nearest = far.argmin(axis=1)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            columns = [batch.column("id"), batch.column("is_query"), packed, pa.array(nearest, pa.int32()), pa.array(far[np.arange(len(far)), nearest])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "is_query", "vector", "pivot", "distance"])

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, query = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "is_query"))
            pivot, distance = (batch.column(c).to_numpy() for c in ("pivot", "distance"))
            vectors = space.unpack(b"".join(batch.column("vector").to_pylist()))
            rows = []
            edges = np.flatnonzero(np.diff(pivot, prepend=-1, append=-1))
            cuts = [c for a, b in zip(edges, edges[1:]) for c in range(a, b, ANNULUS_VECTORS)] + [len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                stored, asked = a + np.flatnonzero(~query[a:b]), a + np.flatnonzero(query[a:b])
                if len(stored):
                    ring = distance[stored]
                    rows.append((False, int(pivot[a]), ring.min(), ring.max(), ids[stored].tobytes(), vectors[stored].tobytes(), None, None))
                if len(asked):
                    best = Best(ids[asked], vectors[asked], k)
                    best.meet(np.arange(len(asked)), ids[stored], vectors[stored])
                    rows.append((True, int(pivot[a]), None, None, ids[asked].tobytes(), vectors[asked].tobytes(), best.score.tobytes(), best.last.tobytes()))
            names = ["is_query", "pivot", "inner", "outer", "ids", "vectors", "scores", "last_ids"]
            types = [pa.bool_(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    keys = items.mapInArrow(keyed, "id long, is_query boolean, vector binary, pivot int, distance double")
    # The id in the sort key also splits copies of one vector over tasks.
    return keys.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id").mapInArrow(packs, PACKS)


def _searched(space: Space, k: int):
    """The search of one block of queries in one block of annuli."""

    def search(annuli: pa.Table, queries: pa.Table) -> pa.Table:
        joined = lambda c, t: np.frombuffer(b"".join(queries[c].to_pylist()), t)
        best = Best(joined("ids", np.int64), joined("vectors", space.dtype).reshape(-1, space.dimensions), k, joined("scores", np.int64), joined("last_ids", np.int64))
        if len(best.ids) and len(annuli):
            squares = (best.vectors.astype(np.float64) ** 2).sum(axis=1)
            far = space.pivot_distances(best.vectors, False)
            pivot, inner, outer = (annuli[c].to_numpy() for c in ("pivot", "inner", "outer"))
            # How far each query is from each annulus at least.  Distances are roots of
            # differences, so half of their digits can be lost to rounding.
            unsure = 1e-7 * np.sqrt(squares + space.longest)
            gap = lambda i: np.maximum(np.maximum(far[:, pivot[i]] - outer[i], inner[i] - far[:, pivot[i]]) - unsure, 0)
            for i in sorted(range(len(annuli)), key=lambda i: gap(i).mean()):
                highest = (squares + space.longest - gap(i) ** 2) / 2
                slack = 1 + 1e-12 * (squares + space.longest)
                ids = np.frombuffer(annuli["ids"][i].as_py(), np.int64)
                best.meet(np.flatnonzero(highest + slack >= best.score), ids, space.unpack(annuli["vectors"][i].as_py()))
        query, score, ids = best.found
        return pa.table({"query_id": best.ids[query], "id": ids, "score": score})

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Both tables have ``id`` (long) and ``vector`` (array of longs); other columns
    are ignored.  Returns ``query_id, rank, id, score`` with ranks from 1; equal
    scores go by the smaller id.  A query never finds rows of its own id, and has
    fewer than ``k`` rows only if there are fewer candidates.  Rows with a null id,
    a null vector or a null component take no part.  A shorter vector counts as
    filled up with zeros.  Rows that repeat an id are candidates of their own, and
    queries of one id share one list.  Scores must fit a long.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    items = [t.select(F.col("id").cast("long").alias("id"), "vector").where(usable) for t in (vectors, queries)]
    space = _space(items[0])
    spark = vectors.sparkSession
    if space is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    # A query may be longer than the indexed vectors, or have greater components.
    size, peak = items[1].agg(F.max(F.size("vector")), F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).head()
    if (size or 0) > space.dimensions:
        items[1] = items[1].withColumn("vector", F.slice("vector", 1, space.dimensions))
    if (peak or 0) >= np.iinfo(space.dtype).max:
        space = Space(space.dimensions, space.longest, "int64", space.pivots)
    flagged = items[0].withColumn("is_query", F.lit(False)).union(items[1].withColumn("is_query", F.lit(True)))
    index = written(_index(flagged, space, k), "vector-index")

    # Blocks of bounded size: each block of annuli meets each block of queries.
    sizes = {r.is_query: r.bytes for r in index.groupBy("is_query").agg(F.sum(F.length("vectors")).alias("bytes")).collect()}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(tasks, -(-sizes.get(False, 0) // BLOCK_BYTES))
    query_blocks = max(1, -(-sizes.get(True, 0) // BLOCK_BYTES))
    block = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    annuli = index.where(~F.col("is_query")).withColumn("block", block(blocks)).withColumn("query_block", each(query_blocks))
    asked = index.where("is_query").withColumn("query_block", block(query_blocks)).withColumn("block", each(blocks))
    pairs = annuli.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
    found = pairs.applyInArrow(_searched(space, k), "query_id long, id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
