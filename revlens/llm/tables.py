"""Written intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.storage import fresh_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    A later stage then reads files that every executor can reach, whichever
    executors have been lost meanwhile.  Every call writes a new folder.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "llm", name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
