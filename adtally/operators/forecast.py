"""Spend forecasts per campaign, for budget pacing.

The model is a per-campaign least-squares trend over the last
``window_days`` days with an additive day-of-week effect:

    spend(day) = a + b * x + effect[weekday(day)],   x = day - as_of (days)

``effect`` is the mean spend of that weekday minus the mean of the window,
so it sums to zero over a full week.  The trend is fitted to the spend less
its weekday effect, from the sums n, Sx, Sy, Sxx, Sxy and Syy of one
``groupBy``: no per-campaign Python runs, and every step is a built-in
aggregate over a table of campaigns x days, far smaller than the events.
A forecast below zero is cut to zero; the band is plus or minus ``z``
residual standard deviations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import bid4, is_type

DAY_SPEND_COLUMNS = ["campaign_id", "day", "spend"]

FORECAST_COLUMNS = [
    "campaign_id", "as_of", "forecast_date", "horizon_days", "forecast_spend",
    "lower_spend", "upper_spend", "trend_per_day", "fitted_days",
]


def legacy_daily_spend(history: DataFrame) -> DataFrame:
    """Spend per campaign and day from legacy hourly facts.

    Rows that repeat an hour key are parts of one hour written by runs that
    stopped mid-hour, so they are summed, as compaction does.
    """
    return (
        history.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", F.col("dates").alias("day"))
        .agg(F.sum(F.col("spend_hour").cast("decimal(28,4)")).alias("spend"))
    )


def event_daily_spend(kept: DataFrame) -> DataFrame:
    """Click spend per campaign and UTC day from deduplicated, kept events."""
    clicks = kept.where(is_type("click") & F.col("campaign_id").isNotNull())
    return clicks.groupBy("campaign_id", F.to_date("event_time").alias("day")).agg(
        F.sum(bid4()).cast("decimal(28,4)").alias("spend")
    )


def daily_spend_history(legacy: DataFrame, recent: DataFrame, recent_from: dt.date | None) -> DataFrame:
    """Legacy days before ``recent_from``, then the days rebuilt from events."""
    old = legacy if recent_from is None else legacy.where(F.col("day") < F.lit(recent_from))
    return old.select(*DAY_SPEND_COLUMNS).unionByName(recent.select(*DAY_SPEND_COLUMNS))


def fill_days(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Every day from a campaign's first spend day to ``as_of``; no spend is 0."""
    daily = daily.where(F.col("day") <= F.lit(as_of))
    spans = daily.groupBy("campaign_id").agg(F.min("day").alias("first_day"))
    calendar = spans.select(
        "campaign_id", F.explode(F.sequence("first_day", F.lit(as_of))).alias("day")
    )
    summed = daily.groupBy("campaign_id", "day").agg(F.sum("spend").alias("spend"))
    return calendar.join(summed, ["campaign_id", "day"], "left").select(
        "campaign_id", "day", F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("spend")
    )


def forecast_spend(
    filled: DataFrame,
    as_of: dt.date,
    horizon: int = 7,
    window_days: int = 28,
    z: float = 1.96,
) -> DataFrame:
    """Daily spend forecasts for the ``horizon`` days after ``as_of``."""
    recent = filled.where(F.col("day") > F.date_sub(F.lit(as_of), window_days)).withColumns(
        {
            "x": F.datediff("day", F.lit(as_of)).cast("double"),
            "dow": F.dayofweek("day"),
        }
    )
    by_campaign = Window.partitionBy("campaign_id")
    by_weekday = Window.partitionBy("campaign_id", "dow")
    recent = recent.withColumn("effect", F.avg("spend").over(by_weekday) - F.avg("spend").over(by_campaign))
    recent = recent.withColumn("y", F.col("spend") - F.col("effect"))
    x, y = F.col("x"), F.col("y")
    fit = recent.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.sum(y * y).alias("syy"),
        F.map_from_entries(F.collect_set(F.struct("dow", "effect"))).alias("effects"),
    )
    n, sx, sy, sxx, sxy, syy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy", "syy"))
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("b", slope).withColumn("a", (sy - F.col("b") * sx) / n)
    a, b = F.col("a"), F.col("b")
    sse = syy - a * sy - b * sxy
    fit = fit.withColumn(
        "sd", F.when(n > 2, F.sqrt(F.greatest(sse, F.lit(0.0)) / (n - 2))).otherwise(F.lit(0.0))
    )
    ahead = fit.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    date = F.date_add(F.lit(as_of), F.col("horizon_days"))
    effect = F.coalesce(F.element_at("effects", F.dayofweek(date)), F.lit(0.0))
    point = a + b * F.col("horizon_days") + effect
    return ahead.select(
        "campaign_id",
        F.lit(as_of).alias("as_of"),
        date.alias("forecast_date"),
        "horizon_days",
        F.round(F.greatest(point, F.lit(0.0)), 4).alias("forecast_spend"),
        F.round(F.greatest(point - z * F.col("sd"), F.lit(0.0)), 4).alias("lower_spend"),
        F.round(F.greatest(point + z * F.col("sd"), F.lit(0.0)), 4).alias("upper_spend"),
        F.round(b, 6).alias("trend_per_day"),
        F.col("n").cast("int").alias("fitted_days"),
    )
