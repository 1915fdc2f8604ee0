"""Where stage outputs live, and how they are written and read back.

Every job that must "write once and let later stages read it" stores its
output under the session's shared checkpoint folder (``spark.checkpoint.dir``),
which on a cluster names a shared file system (HDFS, S3, ...).  A stage's
folder name carries a fingerprint of its inputs, so a changed input never
reuses a stale stage, and a finished stage is recognised by Spark's
``_SUCCESS`` marker, so a job that died half way is simply rebuilt.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"
STAGE_ROOT = "revlens"
# Session setting naming a separate set of stages under the checkpoint folder
# (for example one per benchmark run); runtime-settable, default "shared".
NAMESPACE_CONF = "revlens.stages.namespace"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; it is never invented here, because
    a machine-local default would break as soon as the job runs on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example hdfs:///tmp/checkpoints) before running revlens jobs"
        )
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stage_path(spark: SparkSession, *parts: str) -> str:
    namespace = spark.conf.get(NAMESPACE_CONF, "shared")
    return "/".join([checkpoint_root(spark), STAGE_ROOT, namespace, *parts])


def fingerprint(*items: object) -> str:
    """A short stable hash of the given values (file lists, parameters)."""
    blob = json.dumps(items, sort_keys=True, default=str).encode("utf-8")
    return hashlib.sha1(blob).hexdigest()[:16]


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def file_status(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """``(path, length, modification time)`` of one file."""
    fs, hpath = _fs_and_path(spark, path)
    st = fs.getFileStatus(hpath)
    return (path, int(st.getLen()), int(st.getModificationTime()))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def finished_attempts(spark: SparkSession, path: str) -> list[str]:
    """The finished writes under a stage folder."""
    tried = [f"{path}/{name}" for name in list_children(spark, path) if name.startswith("attempt-")]
    return [attempt for attempt in tried if is_complete(spark, attempt)]


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The first finished write attempt under a stage folder, if any."""
    return next(iter(finished_attempts(spark, path)), None)


def read_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read the finished stage at ``path``; build and write it first if absent.

    Each write goes to its own ``attempt-*`` folder, so a job lost half way
    leaves an unfinished attempt that is ignored (and never deleted), and a
    finished stage is never recomputed.
    """
    done = finished_attempt(spark, path)
    if done is None:
        done = f"{path}/attempt-{uuid.uuid4().hex[:12]}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.parquet(done)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so it leaves out joins with it."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the stage root, for one run's scratch output."""
    return stage_path(spark, *parts, uuid.uuid4().hex[:12])


def write_fresh(rows: DataFrame, *parts: str) -> DataFrame:
    """``rows`` written to a new folder and read back: what later steps read
    several times stays the same, whichever executors are lost meanwhile."""
    path = fresh_path(rows.sparkSession, *parts)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
