"""Clicks that a visitor repeats on the same job, which are charged only once in 24 hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import bid4
from adtally.functions.timeuuid import DECODED_TRACKING_SQL
from adtally.session import ensure_checkpoint_dir, work_dir

REFUND_COLUMNS = ["custom_track", "id", "job_id", "campaign_id", "bid"]
PAIR = ["id", "job_id"]
_FIRST = ["event_time", "create_time", "event_date"]  # the order of clicks


def _mark_in_turn(clicks: DataFrame) -> DataFrame:
    """Go through the clicks of each visitor on each job in order."""
    rest = [c for c in clicks.columns if c not in [*PAIR, *_FIRST]]
    charged_times = """aggregate(clicks.event_time, slice(clicks.event_time, 1, 0), (charged, t) ->
        if(coalesce(t < get(charged, size(charged) - 1) + interval 24 hours, false), charged, concat(charged, array(t))))"""
    # Of clicks at the same time only the first can be charged.
    first = F.expr("transform(clicks, (c, i) -> array_contains(times, c.event_time) and coalesce(get(clicks, i - 1).event_time < c.event_time, true))")
    return (
        clicks.groupBy(*PAIR)
        .agg(F.sort_array(F.collect_list(F.struct(*_FIRST, *rest))).alias("clicks"))
        .withColumn("times", F.expr(charged_times))
        .select(*PAIR, F.inline(F.arrays_zip("clicks", first.alias("charged"))))
        .select(*[F.col(c) if c in PAIR else F.col("clicks")[c].alias(c) for c in clicks.columns], "charged")
    )


def _mark_by_day(clicks: DataFrame) -> DataFrame:
    """Find the charged clicks day by day, for visitors with very many clicks on a job.

    Charged clicks are 24 hours apart, so a day has at most one, and only the one of
    the day before can delay it.  Each day is thus one aggregate, which never holds
    the clicks of a visitor together.
    """
    spark = clicks.sparkSession
    folder = work_dir(spark, "repeat-clicks")
    clicks.withColumn("day", F.to_date("event_time")).hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/clicks")
    stored = spark.read.parquet(f"{folder}/clicks")
    before = None
    for day in sorted(r[0] for r in stored.select("day").distinct().collect()):
        free = stored.where(F.col("day") == F.lit(day))
        if before == day - dt.timedelta(days=1):
            last = spark.read.parquet(f"{folder}/charged/day={before}").select(*PAIR, F.col("first.event_time").alias("last"))
            free = free.join(last, PAIR, "left").where("last is null or event_time >= last + interval 24 hours")
        free.groupBy(*PAIR).agg(F.min(F.struct(*_FIRST)).alias("first")).write.parquet(f"{folder}/charged/day={day}")
        before = day
    charged = spark.read.parquet(f"{folder}/charged").select("first.create_time", "first.event_date", F.lit(True).alias("charged"))
    marked = stored.join(charged, ["create_time", "event_date"], "left")
    return marked.select(*clicks.columns, F.coalesce("charged", F.lit(False)).alias("charged"))


def mark_repeat_clicks(clicks: DataFrame, busy_from: int = 100_000) -> DataFrame:
    """Add ``charged`` to every click: false if it repeats one charged less than 24 hours before.

    Repeats do not extend the 24 hours.  Clicks without a visitor or job are always
    charged.  ``clicks`` are deduplicated and have the event time, ``id`` and
    ``job_id``; they are read several times.  Visitors with more than ``busy_from``
    clicks on a job are worked off by day, with the same result.
    """
    ensure_checkpoint_dir(clicks.sparkSession)
    known = F.col("id").isNotNull() & F.col("job_id").isNotNull()
    paired = clicks.where(known)
    busy = paired.groupBy(*PAIR).count().where(F.col("count") > busy_from).select(*PAIR).checkpoint()
    marked = clicks.where(~known).withColumn("charged", F.lit(True))
    if busy.isEmpty():
        return marked.unionByName(_mark_in_turn(paired))
    return marked.unionByName(_mark_in_turn(paired.join(busy, PAIR, "left_anti"))).unionByName(
        _mark_by_day(paired.join(busy, PAIR, "left_semi"))
    )


def refunds_by_campaign(marked: DataFrame) -> DataFrame:
    """Each campaign's clicks and spend, and the repeats among them that it gets back."""
    money = lambda bid: F.coalesce(F.sum(bid), F.lit(0)).cast("decimal(28,4)")
    return marked.groupBy("campaign_id").agg(
        F.count("*").alias("clicks"),
        F.count_if(~F.col("charged")).alias("repeats"),
        money(bid4()).alias("spend"),
        money(F.when(~F.col("charged"), bid4())).alias("refund"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


REFUND_REPEAT_CLICKS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT * FROM ({DECODED_TRACKING_SQL}) WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY job_id, bid, custom_track, campaign_id, id) = 1),
c AS (SELECT id, job_id, campaign_id, bid::DECIMAL(18,4) AS bid, event_time,
             row_number() OVER (PARTITION BY id, job_id ORDER BY event_time, create_time, event_date) AS n
      FROM e WHERE custom_track = 'click'),
walk AS (
  SELECT id, job_id, n, campaign_id, bid, event_time AS last, false AS again FROM c WHERE n = 1 AND id IS NOT NULL AND job_id IS NOT NULL
  UNION ALL
  SELECT c.id, c.job_id, c.n, c.campaign_id, c.bid,
         CASE WHEN c.event_time >= w.last + INTERVAL 24 HOUR THEN c.event_time ELSE w.last END,
         c.event_time < w.last + INTERVAL 24 HOUR
  FROM walk w JOIN c ON c.id = w.id AND c.job_id = w.job_id AND c.n = w.n + 1),
m AS (SELECT campaign_id, bid, again FROM walk
      UNION ALL SELECT campaign_id, bid, false FROM c WHERE id IS NULL OR job_id IS NULL)
SELECT campaign_id, count(*)::BIGINT AS clicks, count(CASE WHEN again THEN 1 END)::BIGINT AS repeats,
       CAST(coalesce(sum(bid), 0) AS DECIMAL(28,4)) AS spend,
       CAST(coalesce(sum(CASE WHEN again THEN bid END), 0) AS DECIMAL(28,4)) AS refund
FROM m GROUP BY campaign_id
"""
