"""Table locations: a format, a path or table name, and reader options.

Parquet, CSV, JDBC and Cassandra differ only in this configuration, so every
job takes a location (or an already loaded ``DataFrame``) and never hard-codes
where data lives.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableLocation:
    """Where one table lives."""

    path: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options)
        if schema is not None and self.fmt not in ("jdbc",):
            reader = reader.schema(schema)
        if self.fmt == "jdbc":
            return reader.option("dbtable", self.path).load()
        if self.fmt == "org.apache.spark.sql.cassandra":
            return reader.load()
        return reader.load(self.path)


class TableDir:
    """A folder holding one table per name, such as ``tracking.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        suffix: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = f".{fmt}" if suffix is None else suffix

    def path(self, name: str) -> str:
        suffixed = f"{self.root}/{name}{self.suffix}"
        plain = f"{self.root}/{name}"
        if "://" not in self.root and not os.path.exists(suffixed) and os.path.exists(plain):
            return plain
        return suffixed

    def location(self, name: str) -> TableLocation:
        return TableLocation(self.path(name), self.fmt)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.location(name).read(self.spark, schema)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file-system path exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
