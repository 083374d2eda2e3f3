"""Tables that cut a long job into restartable steps.

A staged table is written to the folder that all executors share, so a lost
executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.session import work_dir


class Staging:
    """The staged tables of one job; each can be dropped once it is used up."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._count = 0

    def write(self, df: DataFrame, partition_by: str | None = None) -> tuple[DataFrame, str]:
        """Write a table and read it back; also returns its path for `drop`."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.write(df)[0]

    def drop(self, path: str) -> None:
        """Delete a table that this object wrote and that nothing reads any more."""
        if not path.startswith(f"{self.root}/"):
            raise ValueError(f"{path} was not staged here")
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
