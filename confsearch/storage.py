"""Where jobs keep intermediate state: the shared checkpoint folder of the cluster."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from confsearch.session import checkpoint_dir


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's ``spark.checkpoint.dir``.

    When no checkpoint folder is configured and Spark runs in local mode, a new folder under
    the system temporary directory is used; on a cluster a shared folder is required.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="confsearch-")
    return os.path.join(base, "confsearch", name, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame that reads it,
    so iterative jobs keep a short plan and survive lost executors."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        base = checkpoint_dir(spark)
        if not base:
            base = os.path.dirname(work_dir(spark, "checkpoints"))
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _names(spark: SparkSession, folder: str) -> list[str]:
    if not exists(spark, folder):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return sorted(f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path))


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Completely written versions of a table that :func:`publish` keeps in ``folder``, oldest first."""
    return [f"{folder}/{name}" for name in _names(spark, folder) if exists(spark, f"{folder}/{name}/_SUCCESS")]


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and return what was written.

    Earlier versions stay, so readers are never left without a table, and ``df`` may read them."""
    before = _names(df.sparkSession, folder)
    path = f"{folder}/{int(before[-1].split('-')[0]) + 1 if before else 1:06d}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The last published version of the table in ``folder``, if there is one."""
    last = next((name for name in reversed(_names(spark, folder)) if exists(spark, f"{folder}/{name}/_SUCCESS")), None)
    return spark.read.parquet(f"{folder}/{last}") if last else None
