"""A log of model calls, so that no finished call is ever repeated.

Calls are known by the service and a hash of the text they send.  Texts without a
finished call are asked in groups, and each group is written to the log once it is
through.  A job that stops half-way loses the group in progress at most (a
thirty-second of a very large job), and a text that many rows share is asked once.
Failed calls are logged with their error but never count as finished: they are
repeated, here and by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import storage
from revlens.models.services import ERROR, Service, answers

REQUEST = "request"
ATTEMPTS = 3
MOST_GROUPS = 32
FILES_PER_GROUP = 10


def call_log(spark: SparkSession, service: Service) -> DataFrame:
    """All logged calls of a service: ``request``, its answer fields and ``error``."""
    folder = storage.stage_path(spark, "model_calls", service.name)
    schema = T.StructType([T.StructField(REQUEST, T.StringType()), *service.fields, ERROR])
    groups = storage.finished_attempts(spark, folder)
    return spark.read.schema(schema).parquet(*groups) if groups else storage.no_rows(spark, schema)


def _finished(spark: SparkSession, service: Service) -> DataFrame:
    finished = call_log(spark, service).where(F.col("error").isNull()).drop("error")
    return finished.withColumn(REQUEST, F.unhex(REQUEST))


def _waiting_groups(texts: DataFrame, service: Service) -> list[DataFrame]:
    """``texts`` in groups of about ``group_rows``, or in ``MOST_GROUPS`` larger ones.

    They are written, as the log grows meanwhile, in files of a part of ``group_rows``.
    A group is a set of files, so that all groups together read every text once.  With
    fewer files than cores its texts, few bytes for long calls, are dealt to all tasks.
    """
    spark = texts.sparkSession
    path = storage.fresh_path(spark, "waiting_calls")
    texts.write.option("maxRecordsPerFile", max(1, service.group_rows // FILES_PER_GROUP)).parquet(path)
    count = spark.read.schema(texts.schema).parquet(path).count()
    files = [f"{path}/{name}" for name in storage.list_children(spark, path) if name.endswith(".parquet")]
    groups = min(-(-count // service.group_rows), MOST_GROUPS, len(files))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = [(files[group::groups], spark.read.schema(texts.schema).parquet(*files[group::groups])) for group in range(groups)]
    return [part if len(own) >= spark.sparkContext.defaultParallelism else part.repartition(tasks) for own, part in dealt]


def ask_once(
    rows: DataFrame,
    text_col: str,
    service: Service,
    skip_failed: bool = False,
    attempts: int = ATTEMPTS,
) -> DataFrame:
    """``rows`` with the service's answers to their texts, from the log where it has them.

    Failed calls are tried ``attempts`` times in all.  If some still fail, an error is
    raised, after all other answers were saved; with ``skip_failed`` their rows are
    returned with null answers and the ``error`` instead.
    """
    spark = rows.sparkSession
    # Moved as 32 bytes; the log has them as 64 hexadecimal digits.
    keyed = rows.withColumn(REQUEST, F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)))
    texts = keyed.groupBy(REQUEST).agg(F.min(text_col).alias("text"))
    folder = storage.stage_path(spark, "model_calls", service.name)
    failed = None
    for _ in range(attempts):
        groups, written = _waiting_groups(texts.join(_finished(spark, service).select(REQUEST), REQUEST, "left_anti"), service), []
        if not groups:
            failed = None
            break
        for part in groups:
            written.append(f"{folder}/attempt-{uuid.uuid4().hex[:12]}")
            asked = part.withColumn(REQUEST, F.lower(F.hex(REQUEST)))
            answers(asked, [REQUEST], "text", service).write.parquet(written[-1])
        failed = spark.read.parquet(*written).where(F.col("error").isNotNull()).select(F.unhex(REQUEST).alias(REQUEST), "error")
        first = failed.head()
        if first is None:
            failed = None
            break
    if failed is not None and not skip_failed:
        raise RuntimeError(f"{service.kind} calls failed {attempts} times: {first.error}")
    answered = keyed.join(_finished(spark, service).dropDuplicates([REQUEST]), REQUEST, "left")
    if skip_failed:
        errors = failed if failed is not None else spark.createDataFrame([], "request binary, error string")
        answered = answered.join(errors, REQUEST, "left")
    return answered.drop(REQUEST)
