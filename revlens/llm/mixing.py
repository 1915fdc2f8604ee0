"""Mixing sources to target weights by repeating and sampling whole documents.

The words of each source are summed, its share of the mix is divided by that
sum, and the result is a repetition rate.  Every document is taken
``floor(rate)`` times, and once more if its hash falls below the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """One row per distinct source, by name with null last; their weights repeat
    ``weights``.  Only source names are ordered, never documents."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.select(source).distinct().withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Targets are in proportion to the weights and add up to all sizes.  No
    target is above ``max_repeats`` times its source's size; what is cut off
    goes to the others by weight, until none is above.
    """
    weight, most = F.coalesce("weight", F.lit(0.0)), max_repeats * F.col("source_size")
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level = (total or 0) / weights if weights else 0.0
    while True:
        full = most <= level * weight
        fixed, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, weight))).first()
        if not free:
            break
        higher = (total - (fixed or 0.0)) / free
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(most, level * weight))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has one row per source with its ``weight``; a source without a
    row gets none.  ``copies`` is how often the mix takes the document.  A few
    dozen long documents can pull a source off its target, so each source uses
    that of several hash seeds which comes nearest.  The choice depends only on
    the key and the size: reruns agree, and repeated rows are taken alike.  An
    empty text has size 0.  Columns that have the name of an added one are
    replaced.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    sizes = written(documents.select(F.col(source).alias("_source"), F.col(key).alias("_key"), word_count(F.col(text)).alias("size")), "document-sizes")
    totals = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col(source).alias("_named"), "weight")
    sources = written(totals.join(weighted, F.col("_source").eqNullSafe(F.col("_named")), "left").drop("_named"), "source-sizes")
    targets = source_targets(sources, max_repeats).withColumn(
        "_rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_repeats))).otherwise(0.0)
    )

    def copies(key: Column, number: Column | int) -> Column:
        part = F.pmod(F.xxhash64(key, F.col("size"), F.lit(seed), F.lit(number) if isinstance(number, int) else number), F.lit(1 << 40)) / float(1 << 40)
        return F.floor("_rate") + (part < F.col("_rate") - F.floor("_rate")).cast("int")

    named = targets.withColumnRenamed("_source", "_named")
    same = lambda column: F.col(column).eqNullSafe(F.col("_named"))
    taken = [F.sum(F.col("size") * copies(F.col("_key"), i)).alias(f"_taken{i}") for i in range(SEEDS)]
    tried = sizes.join(named, same("_source")).groupBy("_named", "source_size", "target", "_rate").agg(*taken)
    off = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_taken{i}") - F.col("target")), F.lit(i).alias("seed")) for i in range(SEEDS)]))
    plan = written(tried.select("_named", "source_size", "target", "_rate", off["seed"].alias("_seed")), "source-rates")
    mixed = documents.withColumn("size", word_count(F.col(text))).join(plan, same(source), "left")
    return mixed.withColumn("copies", copies(F.col(key), F.col("_seed"))).drop("_named", "_rate", "_seed")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("_copy")
