"""JSON sinks and sources for report records.

Records are written as UTF-8 with every field present (null fields written
as ``null``).  Two layouts: JSON Lines (one record per line, written in
parallel) and JSON arrays, one per file, which suit the small report the site
loads in one request: a small table is one file, a large one several.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, nulls kept, written by every task."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def _array_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of one JSON array, a record each; none without records."""
    last = None
    for batch in batches:
        records = batch["value"].tolist()
        if records:
            before = ["["] if last is None else [last + ","]
            yield pd.DataFrame({"value": before + [r + "," for r in records[:-1]]})
            last = records[-1]
    if last is not None:
        yield pd.DataFrame({"value": [last, "]"]})


def export_json_array(df: DataFrame, path: str, order: list[str]) -> None:
    """JSON arrays of records in ``order``, one per file.

    Records are sorted across files, and Spark decides by the size of the table
    how many files there are.  An empty table has no array.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.select(record.alias("value")).mapInPandas(_array_lines, "value string").write.mode("errorifexists").text(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType, layout: str = "lines") -> DataFrame:
    """Read JSON records with a declared schema; ``layout`` is ``lines`` or
    ``array`` (one JSON array per file)."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if layout == "array":
        reader = reader.option("multiLine", True)
    return reader.json(path)
