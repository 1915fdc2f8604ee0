"""Near duplicates by a chosen-path join on word runs.

Two texts are near duplicates if the Jaccard similarity of their sets of
five-word runs reaches the threshold.  In every run of the join each text is
sent to the buckets of a few of its word runs, sampled by a hash that all texts
share, with odds such that a pair at the threshold meets in one bucket on
average.  Buckets that only one text reaches are dropped.  Crowded ones, such as
those of a common phrase, are split by further sampled word runs, which keeps
similar texts together and drives others apart, until they are small or hardly
shrink.  What is left of them is compared by brute force.  Independent runs repeat
until the chance to miss a pair over all these levels is below what the target
recall allows.

Within a bucket, one-bit sketches rule out dissimilar pairs.  Texts that are left
together, also through others, form a group, and all sets of a group are compared
exactly.  Copies are one text throughout.  Large buckets and groups are cut into
blocks, and each pair of blocks is compared in a place of its own, so no pair is
left out and no row is written per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components
from revlens.llm.filters import bit_filter, holds
from revlens.llm.tables import written
from revlens.llm.texts import mix, runs, words

RUN_WORDS = 5
CROWDED = 256  # larger buckets are split
USUAL_DEPTH = 4  # levels of buckets that the number of runs allows for at first
BLOCK = 1024  # rows of a bucket or group that are compared in one place
COLUMNS = 4096  # tokens that are compared at a time
SLICE = 1 << 19  # tokens that are sent down to deeper buckets at a time
SKETCH = 128
ORDERS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
_DOC_BITS = 20


def token_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of all texts in order of the text, the text of each,
    and the texts' offsets.  A text of fewer than five words is one run; a text
    without words has none."""
    w = words(column)
    at, hashes = w.windows(RUN_WORDS)
    text = w.text_of[at]
    short = np.flatnonzero((w.counts > 0) & (w.counts < RUN_WORDS))
    whole = np.array([w.hashes[w.first[i] : w.first[i + 1]].dot(np.arange(1, w.counts[i] + 1, dtype=np.uint64)) for i in short], dtype=np.uint64)
    keys = (np.concatenate([text, short]).astype(np.uint64) << np.uint64(64 - _DOC_BITS)) | (np.concatenate([hashes, mix(whole)]) >> np.uint64(_DOC_BITS))
    keys = np.unique(keys)
    owner = (keys >> np.uint64(64 - _DOC_BITS)).astype(np.int64)
    return keys & np.uint64((1 << (64 - _DOC_BITS)) - 1), owner, np.searchsorted(owner, np.arange(len(column) + 1))


def _chosen(tokens: np.ndarray, node: np.ndarray | np.uint64, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens the node samples, and the buckets they lead to."""
    draw = mix(tokens ^ node)
    at = np.flatnonzero(draw < odds * 2.0**64)
    return at, mix(draw[at] + np.uint64(1))


def runs_needed(depth: int, missed: float) -> int:
    """How many runs miss no more than the share ``missed`` of the pairs at the
    threshold.  Such a pair shares one bucket on average at each of ``depth``
    levels, so it survives a level with odds of at least ``1 - exp(-x)``, where
    ``x`` are the odds to survive all deeper ones."""
    odds = 1.0
    for _ in range(depth):
        odds = 1 - exp(-odds)
    return ceil(log(missed) / log(1 - odds))


def first_buckets(tokens: np.ndarray, owner: np.ndarray, size: np.ndarray, threshold: float, n_runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every sampled token, over all runs."""
    odds = (1 / (threshold * size))[owner]
    seeds = mix(np.arange(1, n_runs + 1, dtype=np.uint64))
    found = [_chosen(tokens, seed, odds) for seed in seeds]
    return np.concatenate([owner[at] for at, _ in found]), np.concatenate([node for _, node in found])


def split_buckets(text: np.ndarray, node: np.ndarray, tokens: np.ndarray, offsets: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets inside ``node`` that each ``text`` goes to: text, bucket and the bucket around it.

    A text's tokens are drawn anew for each of its buckets, ``SLICE`` of them at a time."""
    size = np.diff(offsets)[text]
    ends = np.cumsum(size)
    found, lo = [(text[:0], node[:0], node[:0])], 0
    while lo < len(text):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - size[lo] + SLICE, side="right")))
        own = size[lo:hi]
        group = lo + np.repeat(np.arange(hi - lo), own)
        inside = np.repeat(offsets[text[lo:hi]] - (np.cumsum(own) - own), own) + np.arange(len(group))
        at, deeper = _chosen(tokens[inside], node[group], (1 / (threshold * size))[group])
        found.append((text[group[at]], deeper, node[group[at]]))
        lo = hi
    return tuple(np.concatenate(x) for x in zip(*found))


def sketches(tokens: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """128 bits per text, as two columns: one bit of the smallest token in each of
    128 orders.  The orders are independent for sets of any size, so the bits of
    two texts differ with half the odds that their smallest tokens do.  Every
    text has tokens, in order of the text."""
    if not n:
        return np.zeros((0, 2), dtype=np.int64)
    hashed, first = mix(tokens + np.uint64(77)), np.searchsorted(owner, np.arange(n))
    bits = [(mix(np.minimum.reduceat(hashed * order, first)) & np.uint64(1)).astype(np.uint8) for order in ORDERS]
    return np.packbits(np.stack(bits, axis=1), axis=1).view(np.int64)


def most_apart(threshold: float, missed: float) -> int:
    """In how many bits two sketches may differ, so that of the pairs at the
    threshold no more than the share ``missed`` differ in more."""
    odds, tail = (1 - threshold) / 2, 0.0
    for bits in range(SKETCH, 0, -1):
        tail += comb(SKETCH, bits) * odds**bits * (1 - odds) ** (SKETCH - bits)
        if tail > missed:
            return bits
    return 0


def close_pairs(place: np.ndarray, sketch: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows in one part of the sorted ``place`` whose sketches differ in at most ``most`` bits."""
    found = [np.zeros((2, 0), dtype=np.int32)]
    row = np.arange(len(place), dtype=np.int32)
    back = 0
    while len(row):
        back += 1
        row = row[row >= back]
        row = row[place[row] == place[row - back]]
        near = row[np.bitwise_count((sketch[row] ^ sketch[row - back]).view(np.uint64)).sum(axis=1) <= most]
        found.append(np.stack([near - np.int32(back), near]))
    earlier, later = np.concatenate(found, axis=1)
    return earlier, later


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the links ``a, b`` join it to."""
    first = np.arange(n)
    while len(a):
        x, y = first[a], first[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := first[first], first):
            first = further
    return first


def overlaps(tokens: np.ndarray, owner: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many tokens each text of ``left`` has in common with each of ``right``."""
    _, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    common = counts > 1
    kept = common[column]
    column, owner = (np.cumsum(common) - 1)[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    same = np.zeros((len(left), len(right)), dtype=np.float32)
    n = int(common.sum())
    for lo in range(0, n, COLUMNS):
        at = slice(*np.searchsorted(column, [lo, lo + COLUMNS]))
        has = np.zeros((int(max(left.max(), right.max())) + 1, min(COLUMNS, n - lo)), dtype=np.float32)
        has[owner[at], column[at] - lo] = 1
        same += has[left] @ has[right].T
    return same


def bucket_places(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``node, key, high, low``: the buckets of every text that shares one, with its sketch."""
    spark = texts.sparkSession

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for lo, hi in runs(batch.column(1)):
                tokens, owner, offsets = token_sets(batch.column(1).slice(lo, hi - lo))
                if len(tokens):
                    yield batch.column(0).slice(lo, hi - lo), tokens, owner, offsets

    def descended(tokens: np.ndarray, owner: np.ndarray, offsets: np.ndarray, n_runs: int, levels: list[tuple]) -> tuple[list, tuple]:
        """Text and bucket where the path ends at each level, and those below the last with the bucket around."""
        text, node = first_buckets(tokens, owner, np.maximum(np.diff(offsets), 1), threshold, n_runs)
        ended, around = [], np.zeros_like(node)
        for shared, crowded in levels:
            kept = holds(shared.value, node)
            text, node = text[kept], node[kept]
            full = holds(crowded.value, node)
            ended.append((text[~full], node[~full]))
            text, node, around = split_buckets(text[full], node[full], tokens, offsets, threshold)
        return ended, (node, around)

    def split_levels(n_runs: int) -> list[tuple]:
        """Filters of the shared and the crowded buckets of every level.  A bucket
        is split until it is small or holds most of the bucket around it."""
        levels: list[tuple] = []
        above = None
        while above is None or not above.isEmpty():

            def reached(batches: Iterator[pa.RecordBatch], levels: tuple = tuple(levels)) -> Iterator[pa.RecordBatch]:
                for _, *found in sets(batches):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in descended(*found, n_runs, levels)[1]], names=["node", "around"])

            sizes = texts.mapInArrow(reached, "node long, around long").groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("around").alias("around"))
            sizes = written(sizes.where("size > 1"), "bucket-sizes")
            crowded = sizes.where(F.col("size") > CROWDED)
            if above is not None:
                crowded = crowded.join(above.select(F.col("node").alias("around"), F.col("size").alias("before")), "around").where("2 * size <= before")
            above = written(crowded.select("node", "size"), "crowded-buckets")
            levels.append(tuple(spark.sparkContext.broadcast(bit_filter(x, "node")) for x in (sizes, above)))
        return levels

    depth, levels = 0, [None] * USUAL_DEPTH
    while len(levels) > depth:
        depth = len(levels)
        n_runs = runs_needed(depth, 0.9 * (1 - recall))
        levels = split_levels(n_runs)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, tokens, owner, offsets in sets(batches):
            ended, _ = descended(tokens, owner, offsets, n_runs, levels)
            text, node = (np.concatenate(x) for x in zip(*ended))
            some = np.zeros(len(keys), dtype=bool)
            some[text] = True
            own, slot = some[owner], np.cumsum(some) - 1
            sketch = sketches(tokens[own], slot[owner[own]], int(some.sum()))[slot[text]]
            columns = [pa.array(node.view(np.int64)), keys.take(pa.array(text)), pa.array(sketch[:, 0]), pa.array(sketch[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "key", "high", "low"])

    return written(texts.mapInArrow(placed, "node long, key binary, high long, low long"), "buckets")


def in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` dealt so that any two rows of one ``group`` meet in one ``place``.

    A group of more than ``BLOCK`` rows is cut into blocks by ``key``, and each
    pair of blocks has a place of its own, where ``cross`` is true and ``second``
    tells the blocks apart.  Rows of one place are next to each other.
    """
    sizes = rows.groupBy(group).count().where(F.col("count") > BLOCK)
    # At most one row per BLOCK rows of the input.
    blocks = F.broadcast(sizes.select(group, F.ceil(F.col("count") / BLOCK).cast("int").alias("_blocks")))
    cut = rows.join(blocks, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    cut = cut.withColumn("_own", F.pmod(F.xxhash64("key"), "_blocks").cast("int"))
    met = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    place = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    kept = [c for c in rows.columns if c != group]
    return met.select(place.alias("place"), (F.col("_own") != F.col("_other")).alias("cross"), (F.col("_own") > F.col("_other")).alias("second"), *kept)


def whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, in tables that do not cut a place in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        place = batch["place"].to_numpy()
        last = int(np.searchsorted(place, place[-1]))
        if rest and (last or rest[-1]["place"][-1].as_py() != place[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)]).combine_chunks()
            rest = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("place").sortWithinPartitions("place")


def candidate_groups(places: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``node, root``: texts that share a bucket and have close sketches, also
    through others, have one root.  All rows of a bucket are compared, and each
    adds at most one link per place."""
    most = most_apart(threshold, (1 - recall) / 10)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_places(batches):
            sketch = np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()])
            first = joined(table.num_rows, *close_pairs(table["place"].to_numpy(), sketch, most))
            row = np.flatnonzero(first != np.arange(len(first)))
            keys = table["key"].combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array(keys.take(pa.array(x)).to_pylist(), pa.binary()) for x in (first[row], row)], names=["a", "b"])

    links = _dealt(in_blocks(places, "node")).mapInArrow(compared, "a binary, b binary")
    return components(links.where("a != b").distinct())


def similar_texts(texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``key, into, n``: how many texts of its group are similar to a text, and
    one that they join it to.  A text has a row for each place with similar ones;
    every two texts of a group are compared exactly, once."""
    groups = written(groups.withColumnRenamed("node", "key"), "candidate-groups")
    needed = texts.sparkSession.sparkContext.broadcast(bit_filter(groups.select(F.xxhash64("key").alias("hash")), "hash"))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["key", "text"]).filter(pa.array(holds(needed.value, batch["hash"].to_numpy().view(np.uint64))))

    some = texts.withColumn("hash", F.xxhash64("key")).mapInArrow(picked, "key binary, text string")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_places(batches):
            column = table["text"].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            sets = []
            for lo, hi in runs(column):
                tokens, _, at = token_sets(column.slice(lo, hi - lo))
                sets += np.split(tokens, at[1:-1])
            size = np.array([len(x) for x in sets])
            cross, second = (table[c].to_numpy() for c in ("cross", "second"))
            n, into = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
            edges = np.flatnonzero(np.diff(table["place"].to_numpy(), prepend=0, append=0))
            edges = np.unique([0, *edges, len(sets)])
            for lo, hi in zip(edges[:-1], edges[1:]):
                rows = np.arange(hi - lo)
                left, right = (rows[~second[lo:hi]], rows[second[lo:hi]]) if cross[lo] else (rows, rows)
                if hi - lo < 2 or not len(left) or not len(right):
                    continue
                same = overlaps(np.concatenate(sets[lo:hi]), np.repeat(rows, size[lo:hi]), left, right)
                total = size[lo + left][:, None] + size[lo + right] - same
                alike = same >= threshold * total - 1e-9
                if not cross[lo]:
                    np.fill_diagonal(alike, False)
                else:
                    n[lo + right] += alike.sum(axis=0)
                n[lo + left] += alike.sum(axis=1)
                x, y = np.nonzero(alike)
                into[lo:hi] = lo + joined(hi - lo, left[x], right[y])
            row = np.flatnonzero(n)
            keys = table["key"].to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in row], pa.binary()), pa.array([keys[i] for i in into[row]], pa.binary()), pa.array(n[row])], names=["key", "into", "n"])

    met = in_blocks(groups, "root").join(some, "key")
    return _dealt(met).mapInArrow(verified, "key binary, into binary, n long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``key``, ``text_key``, ``class_key``, ``class_id`` and ``n_links`` for every row of ``documents``.

    Copies and near duplicates, also through others, have one ``class_id``: the
    smallest ``key`` among them.  ``n_links`` is the number of other texts that
    are similar to this one.  ``text_key`` identifies the text.  Null counts as the empty text;
    texts without words resemble only their copies.  A class whose keys are all
    null has a null id.  ``class_key`` is the ``text_key`` of one text of the class and
    tells classes apart even if keys repeat or are null.  Repeated rows get equal results.
    """
    keyed = documents.select(F.col(key).alias("_id"), F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ids = keyed.select("_id", "key")
    firsts = ids.groupBy("key").agg(F.min("_id").alias("_first"))
    distinct = written(keyed.select("key", "text").dropDuplicates(["key"]), "distinct-texts")
    places = bucket_places(distinct, threshold, recall)
    similar = written(similar_texts(distinct, candidate_groups(places, threshold, recall), threshold), "similar-texts")
    roots = components(similar.select(F.col("key").alias("a"), F.col("into").alias("b")).where("a != b"))
    degrees = similar.groupBy("key").agg(F.sum("n").alias("n_links"))
    texts = firsts.join(roots.withColumnRenamed("node", "key"), "key", "left").join(degrees, "key", "left").withColumn("root", F.coalesce("root", "key"))
    classes = texts.groupBy("root").agg(F.min("_first").alias("class_id"))
    named = texts.join(classes, "root").select("key", F.col("root").alias("class_key"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return ids.join(named, "key").select(F.col("_id").alias(key), F.col("key").alias("text_key"), "class_key", "class_id", "n_links")
