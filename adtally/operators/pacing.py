"""Alerts and channel quality from single events: daily budgets and time to apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import bid4, is_type
from adtally.functions.timeuuid import DECODED_TRACKING_SQL as _DEC
from adtally.operators.events import COPY_ORDER, clean_events
from adtally.operators.facts import KEPT_EVENTS_SQL, fact_base, kept_events

MONEY = "decimal(28,4)"
HOUR_MS = 3600 * 1000


def campaign_budget_burn_alert(tracking: DataFrame, groups: DataFrame, budgets: DataFrame) -> DataFrame:
    """Campaigns whose click spend on the log's latest day exceeds their budget for it.

    A campaign's budget adds up the periods of its ad groups that cover the day;
    one without a set budget is never listed, while a budget of 0 counts.
    """
    daily = (
        kept_events(fact_base(tracking, "campaign_budget_burn_alert"))
        .groupBy("campaign_id", F.to_date("event_time").alias("day"))
        .agg(F.coalesce(F.sum(F.when(is_type("click"), bid4())), F.lit(0)).cast(MONEY).alias("spend"))
    )
    latest = daily.agg(F.max("day").alias("day"))  # always one row
    spend = daily.join(F.broadcast(latest), "day")
    periods = budgets.where(F.col("daily_budget").isNotNull()).join(
        groups.select(F.col("id").alias("group_id"), "campaign_id"), "group_id"
    )
    covers = (F.col("start_date") <= F.col("day")) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("day")))
    return (
        spend.join(periods, "campaign_id")
        .where(covers)
        .groupBy("campaign_id", "day", "spend")
        .agg(F.sum(F.col("daily_budget").cast("decimal(18,4)")).cast(MONEY).alias("daily_budget"))
        .where("spend > daily_budget")
        .withColumn("over_by", (F.col("spend") - F.col("daily_budget")).cast(MONEY))
    )


def _medians(values: DataFrame, key: str, value: str, width: int = 60 * 1000) -> DataFrame:
    """The exact median of a whole-numbered `value` for each `key`, NULL included.

    Values are first counted in bins of `width`; only the bins that hold the
    middle are then ordered, so no task needs all values of a large key.
    """
    binned = values.select(key, value, F.floor(F.col(value) / width).alias("_bin"))
    whole = Window.partitionBy(key)
    counted = (
        binned.groupBy(key, "_bin")
        .agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(whole.orderBy("_bin")) - F.col("_n"))
        .withColumn("_total", F.sum("_n").over(whole))
        .withColumn("_low", F.expr("(_total + 1) div 2"))
        .withColumn("_high", F.expr("_total div 2 + 1"))
        .where("_before < _high and _before + _n >= _low")
        .select(F.col(key).alias("_key"), F.col("_bin").alias("_middle"), "_before", "_low", "_high")
    )
    middle = binned.join(counted, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bin") == F.col("_middle")))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(key, "_bin").orderBy(value))
    return (
        middle.withColumn("_rank", rank)
        .where("_rank between _low and _high")
        .groupBy(F.col(key).alias("_key"))
        .agg(F.avg(value).alias("median"))
    )


def application_latency_by_publisher(tracking: DataFrame) -> DataFrame:
    """Seconds from a visitor's last click on a job to the application, per channel.

    The last click may have come through any channel.  Applications without one,
    or without a visitor or job, are counted but have no latency.

    Clicks and applications meet within an hour; the latest click of earlier
    hours is carried over from one row an hour.  So a visitor with very many
    events is spread over as many tasks as hours.
    """
    pair = ["id", "job_id"]
    ms = F.unix_millis("event_time")
    events = (
        clean_events(tracking, None, COPY_ORDER)
        .where(is_type("conversion") | (is_type("click") & F.col("id").isNotNull() & F.col("job_id").isNotNull()))
        .select(*pair, "publisher_id", "custom_track", ms.alias("at"), F.when(is_type("click"), ms).alias("click"))
        .withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    )
    within = Window.partitionBy(*pair, "hour").orderBy("at")  # up to and including equal times
    applications = events.withColumn("last", F.max("click").over(within)).where(is_type("conversion"))
    earlier = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.where(F.col("id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy(*pair, "hour")
        .agg(F.max("click").alias("latest"))
        .select(*pair, "hour", F.max("latest").over(earlier).alias("carried"))
    )
    timed = applications.join(carried, [*pair, "hour"], "left").select(
        "publisher_id", (F.col("at") - F.coalesce("last", "carried")).alias("latency")
    )
    totals = timed.groupBy("publisher_id").agg(
        F.count("*").alias("applications"),
        F.count("latency").alias("with_click"),
        (F.avg("latency") / 1000).alias("mean_seconds"),
    )
    medians = _medians(timed.where(F.col("latency").isNotNull()), "publisher_id", "latency")
    return totals.join(medians, F.col("publisher_id").eqNullSafe(F.col("_key")), "left").select(
        "publisher_id", "applications", "with_click", (F.col("median") / 1000).alias("median_seconds"), "mean_seconds"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


CAMPAIGN_BUDGET_BURN_ALERT_SQL = f"""
WITH k AS ({KEPT_EVENTS_SQL}),
latest AS (SELECT max(CAST(event_time AS DATE)) AS day FROM k),
s AS (SELECT campaign_id, day,
             CAST(coalesce(sum(CASE WHEN custom_track = 'click' THEN bid::DECIMAL(18,4) END), 0) AS DECIMAL(28,4)) AS spend
      FROM k JOIN latest ON CAST(event_time AS DATE) = day GROUP BY ALL),
b AS (SELECT campaign_id, CAST(sum(daily_budget::DECIMAL(18,4)) AS DECIMAL(28,4)) AS daily_budget
      FROM group_daily_budget d JOIN ad_group g ON g.id = d.group_id, latest
      WHERE day >= start_date AND (end_date IS NULL OR day <= end_date) AND daily_budget IS NOT NULL
      GROUP BY campaign_id)
SELECT campaign_id, day, spend, daily_budget, CAST(spend - daily_budget AS DECIMAL(28,4)) AS over_by
FROM s JOIN b USING (campaign_id) WHERE spend > daily_budget
"""

APPLICATION_LATENCY_BY_PUBLISHER_SQL = f"""
WITH e AS (SELECT *, epoch_ms(event_time) AS at FROM ({_DEC}) WHERE event_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY {", ".join(COPY_ORDER)}) = 1),
a AS (SELECT a.event_date, a.create_time, a.publisher_id, a.at - max(c.at) AS latency
      FROM (SELECT * FROM e WHERE custom_track = 'conversion') a
      LEFT JOIN (SELECT * FROM e WHERE custom_track = 'click') c
        ON c.id = a.id AND c.job_id = a.job_id AND c.at <= a.at
      GROUP BY a.event_date, a.create_time, a.publisher_id, a.at)
SELECT publisher_id, count(*)::BIGINT AS applications, count(latency)::BIGINT AS with_click,
       median(latency) / 1000 AS median_seconds, avg(latency) / 1000 AS mean_seconds
FROM a GROUP BY publisher_id
"""
