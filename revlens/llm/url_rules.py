"""Allow and block rules for URLs, by host and path prefix.

A host is turned round, label by label, with a full stop after each one:
``www.example.net`` becomes ``net.example.www.``.  A rule then holds for an
interval of such keys, its host and all subdomains, and intervals of different
rules are nested or apart.  Rules and URLs are sorted together and swept once.
Intervals with the same number of labels never overlap, so the stack of active
rules is the last rule passed for each number of labels, as long as the URL lies
inside its interval.  Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.ranges import range_bounds, range_bucket

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROWS_PER_BUCKET = 20_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest rule
    that fits wins, of equally long ones that with the longer host.  Without
    one, ``rule`` is null and the verdict is ``default``, as for a null URL or
    one without ``://``.  Rules with a null part are ignored.  Repeated rows stay,
    and existing columns with the names of the added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    pages = pages.drop(*added).withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    # One host may hold any share of the URLs: a hash after the key spreads them over buckets.
    spread = F.lpad(F.hex(F.xxhash64(*[F.col(c) for c in pages.columns if c in (url, "page_id")])), 16, "0")
    keyed = pages.withColumn("_key", host_key(F.col("host"))).withColumn("_order", F.concat("_key", F.lit(" "), spread))

    by_host = (
        rules.dropna(subset=["host", "path", "verdict"])
        .withColumn("_key", host_key(F.translate("host", UPPER, LOWER)))
        .groupBy("_key")
        .agg(F.collect_set(F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("labels"), "path", F.concat("host", "path").alias("rule"), "verdict")).alias("rules"))
        .withColumn("_depth", F.size(F.split("_key", r"\.")) - 1)
    )
    depths = sorted(r[0] for r in by_host.select("_depth").distinct().collect())
    bounds = range_bounds(keyed, F.col("_order"), -(-keyed.count() // ROWS_PER_BUCKET)) if depths else []

    active = F.struct(F.col("_key").alias("key"), "rules")
    starts = by_host.withColumns({f"_at{d}": F.when(F.col("_depth") == d, active) for d in depths}).withColumn("_order", F.col("_key"))
    starts = starts.withColumn("_bucket", range_bucket(F.col("_order"), bounds))
    # The stack at the beginning of each bucket: the last rule of each depth before it.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = pages.sparkSession.range(len(bounds) + 1).select(F.col("id").cast("int").alias("_bucket"))
    last = starts.groupBy("_bucket").agg(*[F.max_by(f"_at{d}", F.when(F.col("_depth") == d, F.col("_order"))).alias(f"_at{d}") for d in depths]) if depths else None
    if last is None:
        return keyed.drop("_key", "_order").withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    carried = buckets.join(last, "_bucket", "left").select("_bucket", F.lit("").alias("_order"), *[F.last(f"_at{d}", ignorenulls=True).over(before).alias(f"_at{d}") for d in depths])

    events = starts.select("_bucket", "_order", *[f"_at{d}" for d in depths]).unionByName(carried)
    swept = keyed.withColumn("_bucket", range_bucket(F.col("_order"), bounds)).withColumn("_page", F.lit(True)).unionByName(events, allowMissingColumns=True)
    passed = Window.partitionBy("_bucket").orderBy("_order", F.col("_page").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    stack = swept.withColumns({f"_at{d}": F.last(f"_at{d}", ignorenulls=True).over(passed) for d in depths}).where("_page")

    def fitting(depth: int) -> Column:
        """The best rule of the active host with this many labels."""
        at = F.col(f"_at{depth}")
        fits = F.filter(at["rules"], lambda r: F.startswith(F.col("path"), r["path"]))
        return F.when(F.startswith(F.col("_key"), at["key"]), F.array_max(fits))

    best = reduce(lambda a, b: F.greatest(a, b), map(fitting, depths)) if len(depths) > 1 else fitting(depths[0])
    judged = stack.withColumn("_best", best)
    return judged.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop(
        "_best", "_key", "_order", "_bucket", "_page", *[f"_at{d}" for d in depths]
    )
