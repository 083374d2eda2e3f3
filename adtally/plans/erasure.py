"""Removing people's traces from the event log on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timeuuid import uuid_unix_micros
from adtally.schemas import TRACKING_COLUMNS, TRACKING_SCHEMA
from adtally.session import ensure_checkpoint_dir
from adtally.sources.day_swaps import finish_swap, replace_days

PERSONAL_COLUMNS = ["id", "uid", "ua", "dl", "rl", "ed"]
# Up to so many users and visitors, every executor gets them all and the log is not shuffled.
MOST_SENT = 4_000_000


def _owner():
    """Whom a row belongs to: its signed-in user, else its visitor."""
    return F.when(F.col("uid").isNotNull(), F.concat(F.lit("user "), "uid")).otherwise(F.concat(F.lit("visitor "), "id"))


def erase_visitors(spark: SparkSession, log_path: str, users: DataFrame) -> DataFrame:
    """Blank the personal columns in every trace of some users; returns the log's state by day.

    ``users`` has their ``uid`` values.  Their traces are the rows with such a ``uid``, and
    the rows without any whose visitor ``id`` occurs in a row with one.  No row is removed
    and no other column changes, so facts stay the same.  ``log_path`` is laid out by
    ``event_date``; days without traces are not written.

    All cleaned days are complete before the first one replaces the old, so a rerun after a
    crash either finds the log as it was, with every link between users and visitors, or
    puts the cleaned days in place.  ``erased`` counts the traces that this run found.
    """
    ensure_checkpoint_dir(spark)
    order = [uuid_unix_micros("create_time"), F.col("create_time")]
    finish_swap(spark, log_path, "event_date", TRACKING_SCHEMA, order)
    log = spark.read.schema(TRACKING_SCHEMA).parquet(log_path).select(*TRACKING_COLUMNS)
    users = users.select("uid").where(F.col("uid").isNotNull()).distinct()
    visitors = log.select("uid", "id").where(F.col("id").isNotNull()).join(users, "uid", "left_semi").select("id", F.lit(None).cast("string").alias("uid"))
    owners = (
        users.select(F.lit(None).cast("string").alias("id"), "uid").unionByName(visitors).select(_owner().alias("owner")).distinct().checkpoint()
    )
    found = log.select("event_date", _owner().alias("owner")).join(owners, "owner", "left_semi").groupBy("event_date").count().collect()
    if found:
        days = log.where(F.col("event_date").isin([r["event_date"] for r in found])).withColumn("owner", _owner())
        few = owners.count() <= MOST_SENT
        traced = owners.withColumn("trace", F.lit(True))
        judged = days.join(F.broadcast(traced) if few else traced, "owner", "left")
        blank = {c: F.when(F.col("trace").isNull(), F.col(c)) for c in PERSONAL_COLUMNS}
        replace_days(judged.withColumns(blank).select(*TRACKING_COLUMNS), log_path, "event_date", order, laid_out=few)
    erased = spark.createDataFrame(found, "event_date date, erased long")
    log = spark.read.schema(TRACKING_SCHEMA).parquet(log_path)
    state = log.groupBy("event_date").agg(
        F.count("*").alias("log_rows"), F.count_distinct("id").alias("visitors"), F.count_distinct("uid").alias("users")
    )
    return state.join(erased, "event_date", "left").select(
        "event_date", "log_rows", F.coalesce("erased", F.lit(0)).cast("long").alias("erased"), "visitors", "users"
    )
