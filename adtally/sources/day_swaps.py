"""Days of a table replaced in place, so that a crash loses none of them.

The new days are first written in full beside the table and recorded as ready, then
they take the place of the old ones.  A writer that dies before the record leaves the
table as it was.  One that dies after it may leave days half replaced; the prepared
days are still there, and ``finish_swap`` puts them in place.  One writer at a time,
and after a crash ``finish_swap`` comes before any other write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.sources.sinks import PIECE_ROWS, replace_partitions, write_few_partitions
from adtally.tables import path_exists

READY, DONE = "ready", "done"
# Small enough reads for a task to sort its rows in memory.
SORTED_BYTES = "32m"
# Days that one task finds in the files it reads; with more, it sorts its rows by day.
DAYS_IN_TASK = 32
_STEPS_SCHEMA = "step long, status string"


def _last_step(spark: SparkSession, path: str) -> tuple[int, str]:
    if not path_exists(spark, f"{path}_steps"):
        return 0, DONE
    last = spark.read.schema(_STEPS_SCHEMA).parquet(f"{path}_steps").orderBy(F.desc("step")).first()
    return tuple(last) if last else (0, DONE)


def _record(spark: SparkSession, path: str, status: str) -> None:
    step = [(_last_step(spark, path)[0] + 1, status)]
    spark.createDataFrame(step, _STEPS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}_steps")


def _put_in_place(spark: SparkSession, path: str, by: str, schema: StructType, order: Iterable) -> None:
    # The prepared files hold a day each, so their rows need no shuffle.
    ready = spark.read.schema(schema).parquet(f"{path}_ready").select(*schema.names)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, SORTED_BYTES)
    try:
        replace_partitions(ready.sortWithinPartitions(by, *order), path, by)
    finally:
        spark.conf.set(key, before)
    _record(spark, path, DONE)
    # The prepared copy is of no more use, and may hold what a later run has to erase.
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{path}_ready")


def finish_swap(spark: SparkSession, path: str, by: str, schema: StructType, order: Iterable = ()) -> bool:
    """Put days in place that a dead writer had ready; tells whether there were any."""
    if _last_step(spark, path)[1] != READY:
        return False
    _put_in_place(spark, path, by, schema, order)
    return True


def replace_days(df: DataFrame, path: str, by: str, order: Iterable = (), laid_out: bool = False) -> None:
    """Replace the partitions of ``by`` that occur in ``df``; ``df`` may read the table itself.

    Rows within a file are sorted by ``order``.  Rows that come straight from the table's
    own files are ``laid_out`` by day already, and are not shuffled.
    """
    spark = df.sparkSession
    rows = df if laid_out else df.hint("rebalance", by)
    write_few_partitions(rows, f"{path}_ready", by, DAYS_IN_TASK, partitionOverwriteMode="static", maxRecordsPerFile=PIECE_ROWS)
    _record(spark, path, READY)
    _put_in_place(spark, path, by, df.schema, order)
