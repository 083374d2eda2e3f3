"""Session settings the jobs rely on, and the shared work area."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: facts are bucketed on UTC hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there, never to a machine-local
    folder.  Only a local-mode session without the setting gets a folder of
    its own, which is then recorded in the session so later calls agree.
    """
    value = spark.conf.get(_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_DIR_KEY} is not set; name a folder that every executor can reach"
        )
    value = tempfile.mkdtemp(prefix="adtally-")
    spark.conf.set(_DIR_KEY, value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/adtally/{name}-{uuid.uuid4().hex[:12]}"


def delete_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_dir`` named in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
