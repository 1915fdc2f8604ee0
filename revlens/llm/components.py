"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is one node
    of the component, the same for all of them.

    Each round merges every node into the smallest of its neighbours and itself
    and keeps only links between different merged nodes, so a group of many
    links shrinks to nothing in a round or two.  With hashes as nodes, rounds
    grow with the logarithm of the longest path.  Every round is written, and
    neither links nor roots leave the executors.
    """
    links = written(links.select("a", "b"), "links")
    roots = written(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "roots")
    while not links.isEmpty():
        ways = links.union(links.select("b", "a"))
        merged = written(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("into")), "merged")
        roots = written(
            roots.join(merged.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("into", "root").alias("root")), "roots"
        )
        left, right = merged.toDF("a", "left"), merged.toDF("b", "right")
        joined = links.join(left, "a").join(right, "b").where("left != right")
        links = written(joined.select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct(), "links")
    return roots
