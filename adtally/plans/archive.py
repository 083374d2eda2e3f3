"""Moving old days of the event log into an archive.

A day goes through three steps: its rows are copied, the copy is compared with the
log in every column and recorded as proven, and only then is the day emptied in the
log and recorded as removed.  The record tells a rerun where a crashed run stopped:
a day that was not proven is copied anew, a proven one is only removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from adtally.schemas import TRACKING_COLUMNS, TRACKING_SCHEMA
from adtally.tables import path_exists

PROVEN, REMOVED = "proven", "removed"
MOVES_SCHEMA = "event_date date, batch int, status string"
_ARCHIVE_SCHEMA = StructType([*TRACKING_SCHEMA.fields, StructField("batch", IntegerType())])


class ArchiveError(RuntimeError):
    """The archive does not hold what the log does; nothing was removed."""


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACKING_SCHEMA).parquet(path).select(*TRACKING_COLUMNS)


def _archive(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], _ARCHIVE_SCHEMA)
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived events, as they were in the log."""
    return _archive(spark, path).select(*TRACKING_COLUMNS)


def _moves(spark: SparkSession, archive_path: str) -> dict[dt.date, dict[int, set[str]]]:
    """For each day, how far each of its moves got."""
    path = f"{archive_path}_moves"
    out: dict[dt.date, dict[int, set[str]]] = {}
    for row in spark.read.schema(MOVES_SCHEMA).parquet(path).collect() if path_exists(spark, path) else []:
        out.setdefault(row["event_date"], {}).setdefault(row["batch"], set()).add(row["status"])
    return out


def _record(spark: SparkSession, archive_path: str, batches: dict[dt.date, int], status: str) -> None:
    rows = [(day, batch, status) for day, batch in batches.items()]
    spark.createDataFrame(rows, MOVES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{archive_path}_moves")


def _fingerprints(rows: DataFrame) -> dict[dt.date, tuple]:
    """Row count and two sums of row hashes for each day; equal for equal rows in any order."""
    # A hash skips NULLs, so which columns are NULL is hashed too.
    own = [*TRACKING_COLUMNS, *(F.isnull(c) for c in TRACKING_COLUMNS)]
    sums = [F.sum(F.xxhash64(F.lit(salt), *own).cast("decimal(38,0)")) for salt in (1, 2)]
    return {r[0]: tuple(r[1:]) for r in rows.groupBy("event_date").agg(F.count("*"), *sums).collect()}


def _empty_day(spark: SparkSession, log_path: str, day: dt.date) -> None:
    none = spark.createDataFrame([], TRACKING_SCHEMA).drop("event_date").coalesce(1)
    none.write.mode("overwrite").parquet(f"{log_path}/event_date={day.isoformat()}")


def archive_days(spark: SparkSession, log_path: str, archive_path: str, before) -> list[dt.date]:
    """Move the stored days before a date from the log to the archive; returns the days moved.

    Both are laid out by ``event_date``.  All rows and columns move as they are.
    Rows that reach an archived day later move with the next run.  Nothing else may
    write to these days during a run.
    """
    cut = F.lit(str(before)).cast("date")
    log = _log(spark, log_path)
    moves = _moves(spark, archive_path)
    stored = [r[0] for r in log.where(F.col("event_date") < cut).select("event_date").distinct().collect()]
    proven = {day: b for day, batches in moves.items() for b, steps in batches.items() if REMOVED not in steps}
    fresh = {day: max(moves.get(day, {-1: set()})) + 1 for day in stored if day not in proven}
    if fresh:
        batch = spark.createDataFrame(list(fresh.items()), "event_date date, batch int")
        moving = log.where(F.col("event_date").isin(list(fresh)))
        (
            moving.join(F.broadcast(batch), "event_date")  # one row a day
            .select(*TRACKING_COLUMNS, "batch")
            .hint("rebalance", "event_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "batch")
            .parquet(archive_path)
        )
        copied = _archive(spark, archive_path).join(F.broadcast(batch), ["event_date", "batch"], "left_semi")
        want, got = _fingerprints(moving), _fingerprints(copied)
        wrong = sorted(day for day in fresh if want.get(day) != got.get(day))
        if wrong:
            raise ArchiveError(f"the archive differs from the log on {', '.join(map(str, wrong))}")
        _record(spark, archive_path, fresh, PROVEN)
    left = [day for day in stored if day in proven]
    if left:
        # A crashed run may have removed part of a day; what is left must be in the archive.
        rest = log.where(F.col("event_date").isin(left)).exceptAll(
            read_archive(spark, archive_path).where(F.col("event_date").isin(left))
        )
        if not rest.isEmpty():
            raise ArchiveError("the log has rows on days under removal that the archive lacks")
    for day in sorted({*fresh, *left}):
        _empty_day(spark, log_path, day)
    done = proven | fresh
    if done:
        _record(spark, archive_path, done, REMOVED)
    return sorted(done)


def stored_days(spark: SparkSession, log_path: str, archive_path: str) -> DataFrame:
    """For each day, its rows in the log and in the archive, and its distinct keys."""
    both = _log(spark, log_path).select("event_date", "create_time", F.lit(True).alias("in_log")).unionByName(
        read_archive(spark, archive_path).select("event_date", "create_time", F.lit(False).alias("in_log"))
    )
    keys = both.groupBy("event_date", "create_time").agg(
        F.count_if("in_log").alias("log_rows"), F.count_if(~F.col("in_log")).alias("archive_rows")
    )
    return keys.groupBy("event_date").agg(
        F.sum("log_rows").alias("log_rows"), F.sum("archive_rows").alias("archive_rows"), F.count("create_time").alias("keys")
    )
