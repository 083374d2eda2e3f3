"""Which clicks brought an application, and which events a fact was counted from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import FACT_MEASURES_SQL, bid4, is_type, spend_expr
from adtally.functions.timeuuid import DECODED_TRACKING_SQL
from adtally.operators.facts import ID_COLUMNS, KEPT_EVENTS_SQL, hour_bucket
from adtally.schemas import FACT_KEY

CREDIT_COLUMNS = ["custom_track", "id", "job_id", "publisher_id", "bid"]


def channel_credit(events: DataFrame) -> DataFrame:
    """Clicks, spend and credited applications of every channel.

    An application counts as 1, shared equally by the channels through which its
    visitor had clicked on that job until then.  ``events`` are deduplicated and
    have the event time and ``CREDIT_COLUMNS``.

    Of a visitor's clicks on a job only the first through each channel matters, so
    an application meets at most one row for each channel, not each click.
    """
    routes = (
        events.where(is_type("click"))
        .groupBy("id", "job_id", "publisher_id")
        .agg(F.count("*").alias("clicks"), F.sum(bid4()).alias("spend"), F.min("event_time").alias("since"))
    )
    totals = routes.groupBy("publisher_id").agg(
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,4)").alias("spend")
    )
    channels = (
        routes.where(F.col("id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("id", "job_id")
        .agg(F.collect_list(F.struct("since", "publisher_id")).alias("channels"))
    )
    led = F.filter("channels", lambda c: c["since"] <= F.col("event_time"))
    shares = (
        events.where(is_type("conversion"))
        .join(channels, ["id", "job_id"])
        .select(led.alias("led"))
        .select(F.size("led").alias("among"), F.explode("led.publisher_id").alias("publisher"))
        .groupBy("publisher", "among")
        .agg(F.count("*").alias("applications"))
        .groupBy("publisher")
        .agg(F.sum(F.col("applications") / F.col("among")).alias("credited"))
    )
    return (
        totals.join(shares, F.col("publisher_id").eqNullSafe(F.col("publisher")), "left")
        .select("publisher_id", "clicks", "spend", F.coalesce("credited", F.lit(0.0)).alias("credited"))
        .withColumn("cost_per_application", F.try_divide(F.col("spend").cast("double"), F.col("credited")))
    )


def trace_facts_to_events(events: DataFrame) -> DataFrame:
    """For every hourly fact, the keys of the events it counts and the days that store them.

    ``events`` are those that the facts count (see ``facts.kept_events``).  Keys are
    sorted by code point; one stored under two days is two events and listed twice.
    """
    return (
        events.groupBy(*hour_bucket(), *ID_COLUMNS)
        .agg(
            spend_expr().cast("decimal(28,4)").alias("spend_hour"),
            F.count("*").alias("events"),
            F.array_sort(F.collect_set("event_date")).alias("event_dates"),
            F.array_sort(F.collect_list("create_time")).alias("event_keys"),
        )
        .select(*FACT_KEY, "spend_hour", "events", "event_dates", "event_keys")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


CHANNEL_CREDIT_SQL = f"""
WITH e AS (SELECT * FROM ({DECODED_TRACKING_SQL}) WHERE event_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_date, create_time
                                      ORDER BY job_id, bid, custom_track, publisher_id, id) = 1),
a AS (SELECT row_number() OVER () AS a, * FROM e WHERE custom_track = 'conversion'),
c AS (SELECT * FROM e WHERE custom_track = 'click'),
l AS (SELECT DISTINCT a, c.publisher_id FROM a JOIN c ON c.id = a.id AND c.job_id = a.job_id AND c.event_time <= a.event_time),
s AS (SELECT publisher_id, sum(share) AS credited
      FROM (SELECT publisher_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY a) AS share FROM l) GROUP BY publisher_id),
t AS (SELECT publisher_id, count(*)::BIGINT AS clicks,
             CAST(coalesce(sum(bid::DECIMAL(18,4)), 0) AS DECIMAL(28,4)) AS spend
      FROM c GROUP BY publisher_id)
SELECT t.publisher_id, clicks, spend, coalesce(credited, 0)::DOUBLE AS credited,
       CASE WHEN credited > 0 THEN spend::DOUBLE / credited END AS cost_per_application
FROM t LEFT JOIN s ON s.publisher_id IS NOT DISTINCT FROM t.publisher_id
"""

TRACE_FACTS_TO_EVENTS_SQL = f"""
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id, spend_hour, events, event_dates, event_keys
FROM (SELECT CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours, job_id, publisher_id,
             campaign_id, group_id, {FACT_MEASURES_SQL}, count(*)::BIGINT AS events,
             list_sort(list(DISTINCT event_date)) AS event_dates, list_sort(list(create_time)) AS event_keys
      FROM ({KEPT_EVENTS_SQL}) GROUP BY ALL)
"""
