"""SimHash fingerprints of texts, and the search for close ones.

Every run of five words is hashed to 128 bits.  Each hash votes on every bit,
for 1 or for -1, as often as its words occur, and the sign of the sum is the
fingerprint's bit.  Texts that share most of their word runs then differ in few
bits.  Everything here is built from DataFrame functions.

A sum of votes is kept as a count of ones.  Four counts fit into one long, 16
bits apart, so 128 bits take 32 sums and one pass over the words.  Blocks of as
many words as such a count can hold are then added up in wider fields.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
BITS = 128
HALVES = ("high", "low")
BLOCK = (1 << 16) - 1
_QUARTERS = 0x0001000100010001
_WIDE = 0x0000FFFF0000FFFF


def word_hashes(text: Column) -> Column:
    """The hash of every word, in order."""
    found = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with the halves ``high`` and ``low`` of the fingerprint of ``text``.

    ``keys`` must tell rows apart; rows with equal keys are taken as one text.
    Null, empty and blank texts have no words and share the fingerprint of one
    empty word run.  Equal texts have equal fingerprints.
    """
    words = texts.select(*keys, word_hashes(F.col(text)).alias("_words"))
    # The last runs of a text are shorter; a text without words has one run of nothing.
    at = words.withColumn("_at", F.explode(F.sequence(F.lit(0), F.greatest(F.size("_words"), F.lit(1)) - 1)))
    run = [F.get("_words", F.col("_at") + i) for i in range(WORDS)]
    hashed = at.select(*keys, F.floor(F.col("_at") / BLOCK).alias("_block"), *[F.xxhash64(*run, F.lit(half)).alias(half) for half in HALVES])

    ones = [F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(_QUARTERS))).alias(f"{half}{i}") for half in HALVES for i in range(16)]
    blocks = hashed.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_votes"), *ones)
    wider = [
        F.sum(F.shiftrightunsigned(f"{half}{i}", 16 * odd).bitwiseAND(F.lit(_WIDE))).alias(f"{half}{i + 16 * odd}")
        for half in HALVES
        for i in range(16)
        for odd in (0, 1)
    ]
    votes = blocks.groupBy(*keys).agg(F.sum("_votes").alias("_votes"), *wider)

    def half(name: str) -> Column:
        bits = []
        for i in range(32):
            for bit, count in ((i, F.col(f"{name}{i}").bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(f"{name}{i}", 32))):
                bits.append(F.when(2 * count > F.col("_votes"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))
        return reduce(Column.bitwiseOR, bits).alias(name)

    return votes.select(*keys, half("high"), half("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: str, b: str) -> Column:
    """Bits in which the fingerprints in the columns ``a`` and ``b`` (prefixes) differ."""
    return sum((F.bit_count(F.col(f"{a}{half}").bitwiseXOR(F.col(f"{b}{half}"))) for half in HALVES), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of the two texts' word runs, from 0 (unrelated) to 1 (equal)."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * distance(a, b) / BITS))


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = 7, spare: int = 2) -> DataFrame:
    """All stored fingerprints within ``radius`` bits of each query fingerprint.

    Both tables have ``high`` and ``low``; equal fingerprints count once, so
    copies neither enlarge a table nor multiply results.  The result has
    ``query_high``, ``query_low``, ``high``, ``low`` and ``distance``.

    The 128 bits are cut into ``radius + spare`` blocks.  Two fingerprints
    within the radius agree on at least ``spare`` whole blocks, so one table for
    each choice of ``spare`` blocks, keyed by those, finds every pair.
    """
    blocks = radius + spare
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> Column:
        parts = []
        for half, base in (("low", 0), ("high", 64)):
            lo, hi = max(edges[i], base) - base, min(edges[i + 1], base + 64) - base
            if lo < hi:
                mask = (1 << (hi - lo)) - 1
                parts.append(F.shiftrightunsigned(half, lo).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1)))
        return F.struct(*parts)

    tables = F.array(*[F.xxhash64(F.lit(n), *[block(i) for i in chosen]) for n, chosen in enumerate(combinations(range(blocks), spare))])
    keyed = lambda rows: rows.select("high", "low").distinct().withColumn("_table", F.explode(tables))
    asked = keyed(queries).withColumnsRenamed({"high": "query_high", "low": "query_low"})
    found = asked.join(keyed(stored), "_table").withColumn("distance", distance("query_", ""))
    return found.where(F.col("distance") <= radius).drop("_table").distinct()
