"""Clicks and spend by market: where the visitor was, and on what kind of device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import bid4
from adtally.functions.timeuuid import DECODED_TRACKING_SQL

MARKET_COLUMNS = ["custom_track", "id", "campaign_id", "md", "bid"]


def market_spend(clicks: DataFrame, locations: DataFrame) -> DataFrame:
    """Clicks and spend per campaign, country and device.

    A click's country is that of its visitor's latest row in ``locations`` (``id``,
    ``visitor_id``, ``seen_at``, ``country``) at that time; among rows of one time the
    one with the greatest id counts.  It is NULL without such a row, or where that row
    has none.  ``clicks`` are deduplicated and have the event time and ``MARKET_COLUMNS``.

    Clicks and locations meet within a day, and the last location of earlier days is
    carried over from one row a day, so a very busy visitor is spread over many tasks.
    """
    name = F.upper(F.trim("country"))
    place = F.struct(F.when(name != "", name).alias("country"))
    nowhere = F.lit(None).cast("struct<country: string>")
    measures = ["campaign_id", F.col("md").alias("device"), bid4().alias("bid")]
    known = clicks.where(F.col("id").isNotNull()).select(
        F.col("id").alias("visitor"), F.col("event_time").alias("at"), F.lit(None).cast("long").alias("row"), nowhere.alias("place"), *measures
    )
    seen = locations.select(
        F.col("visitor_id").alias("visitor"), F.col("seen_at").alias("at"), F.col("id").alias("row"), place.alias("place")
    )
    both = known.unionByName(seen, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # At equal times locations come first, the greatest id last of them.
    so_far = Window.partitionBy("visitor", "day").orderBy("at", F.asc_nulls_last("row")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("visitor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy("visitor", "day")
        .agg(F.max_by("place", F.when(F.col("row").isNotNull(), F.struct("at", "row"))).alias("last"))
        .select("visitor", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    )
    placed = (
        both.withColumn("today", F.last("place", ignorenulls=True).over(so_far))
        .where(F.col("row").isNull())
        .join(carried, ["visitor", "day"])
        .select("campaign_id", F.coalesce("today", "carried")["country"].alias("country"), "device", "bid")
    )
    unknown = clicks.where(F.col("id").isNull()).select(F.lit(None).cast("string").alias("country"), *measures)
    return (
        placed.unionByName(unknown)
        .groupBy("campaign_id", "country", "device")
        .agg(F.count("*").alias("clicks"), F.coalesce(F.sum("bid"), F.lit(0)).cast("decimal(28,4)").alias("spend"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


MARKET_SPEND_SQL = f"""
WITH e AS (SELECT * FROM ({DECODED_TRACKING_SQL})
           WHERE event_time IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
           QUALIFY row_number() OVER (PARTITION BY event_date, create_time
                                      ORDER BY bid, custom_track, campaign_id, id, md NULLS FIRST) = 1),
c AS (SELECT row_number() OVER () AS n, * FROM e WHERE custom_track = 'click'),
p AS (SELECT c.n, c.campaign_id, c.md AS device, c.bid, nullif(upper(trim(l.country)), '') AS country
      FROM c LEFT JOIN visitor_location l ON l.visitor_id = c.id AND l.seen_at <= c.event_time
      QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY l.seen_at DESC NULLS LAST, l.id DESC) = 1)
SELECT campaign_id, country, device, count(*)::BIGINT AS clicks,
       CAST(coalesce(sum(bid::DECIMAL(18,4)), 0) AS DECIMAL(28,4)) AS spend
FROM p GROUP BY ALL
"""
