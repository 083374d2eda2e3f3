"""Whole tables replaced without a moment in which readers find half of one.

A new version is written into a folder of its own inside the table's folder, where
plain readers do not look.  Spark marks it when all its files are there; from then
on it is the table.  A writer that dies leaves the version before in place, and the
next one overwrites what it left.  One writer at a time; older versions stay until
somebody deletes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "_version-"


def _complete_versions(spark: SparkSession, path: str) -> list[int]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    marked = lambda name: fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))
    numbered = [n for n in names if n.startswith(_PREFIX) and n.removeprefix(_PREFIX).isdigit()]
    return sorted(int(n.removeprefix(_PREFIX)) for n in numbered if marked(n))


def current_path(spark: SparkSession, path: str) -> str:
    """Where the table's rows are: its newest complete version, or the folder itself without any."""
    complete = _complete_versions(spark, path)
    return f"{path}/{_PREFIX}{complete[-1]}" if complete else path


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table as last written in full."""
    return spark.read.parquet(current_path(spark, path))


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as the table's next version and return it; ``df`` may read the present one."""
    spark = df.sparkSession
    complete = _complete_versions(spark, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(f"{path}/{_PREFIX}{complete[-1] + 1 if complete else 1}")
    return read_current(spark, path)
