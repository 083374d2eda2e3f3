"""Report jobs over a table directory (fact table, ledger, raw log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import pacing
from adtally.operators import reports as rp
from adtally.plans.defaults import REPORT_DAY
from adtally.session import use_utc
from adtally.tables import TableDir


def _tables(spark: SparkSession, tables_dir: str) -> TableDir:
    use_utc(spark)
    return TableDir(spark, tables_dir)


def campaign_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much did each campaign spend? Clicks and spend, highest first."""
    return rp.campaign_spend(_tables(spark, tables_dir).fact_history)


def job_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions per hundred clicks for every job, highest first."""
    return rp.job_conversion_rate(_tables(spark, tables_dir).fact_history)


def latest_facts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most recent fact rows."""
    return rp.latest_facts(_tables(spark, tables_dir).fact_history, n)


def company_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and applications per advertiser company, with its name."""
    t = _tables(spark, tables_dir)
    return rp.company_spend_report(t.fact_history, t.company)


def publisher_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, applications and qualification per publisher channel."""
    t = _tables(spark, tables_dir)
    return rp.publisher_funnel(t.fact_history, t.master_publisher)


def group_budget_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-group spend against budget."""
    t = _tables(spark, tables_dir)
    return rp.group_budget_utilization(t.fact_history, t.ad_group)


def publisher_country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and spend per publisher and target country."""
    t = _tables(spark, tables_dir)
    return rp.publisher_country_spend(t.fact_history, t.master_publisher)


def campaign_spend_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign spend with the running total."""
    return rp.campaign_spend_pacing(_tables(spark, tables_dir).fact_history)


def top_jobs_by_spend_per_campaign(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k highest-spending jobs of every campaign."""
    return rp.top_jobs_by_spend_per_campaign(_tables(spark, tables_dir).fact_history, k)


def publisher_share_of_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publisher's share of its campaign's spend."""
    return rp.publisher_share_of_campaign(_tables(spark, tables_dir).fact_history)


def spend_rollup_company_campaign_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend with company, campaign and group subtotals."""
    return rp.spend_rollup_company_campaign_group(_tables(spark, tables_dir).fact_history)


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The latest run-ledger rows."""
    return rp.recent_runs(_tables(spark, tables_dir).events_metadata, n)


def tracking_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct events of the log."""
    return rp.tracking_count(_tables(spark, tables_dir).tracking)


def tracking_day_head(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The first events stored for one day."""
    return rp.tracking_day_head(_tables(spark, tables_dir).tracking, day)


def event_type_counts(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Rows per event type on one day."""
    return rp.event_type_counts(_tables(spark, tables_dir).tracking, day)


def daily_event_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the count of each event type side by side."""
    return rp.daily_event_type_pivot(_tables(spark, tables_dir).tracking)


def jobs_without_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open jobs that received no tracking events."""
    t = _tables(spark, tables_dir)
    return rp.jobs_without_traffic(t.job, t.tracking)


def daily_active_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clicked jobs and publishers per day."""
    return rp.daily_active_jobs(_tables(spark, tables_dir).tracking)


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and applications by hour of day."""
    return rp.hourly_traffic_profile(_tables(spark, tables_dir).tracking)


def unique_visitors_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct clicking visitors and users per campaign."""
    return rp.unique_visitors_per_campaign(_tables(spark, tables_dir).tracking)


def approx_unique_visitors_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct clicking visitors per campaign."""
    return rp.approx_unique_visitors_per_campaign(_tables(spark, tables_dir).tracking)


def approx_bid_quantiles_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate click-bid quantiles per publisher."""
    return rp.approx_bid_quantiles_per_publisher(_tables(spark, tables_dir).tracking)


def campaign_budget_burn_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns that spent more than their daily budget on the latest day."""
    t = _tables(spark, tables_dir)
    return pacing.campaign_budget_burn_alert(t.tracking, t.ad_group, t.group_daily_budget)


def application_latency_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from the last click to the application per publisher."""
    return pacing.application_latency_by_publisher(_tables(spark, tables_dir).tracking)


def forecast_campaign_spend(
    spark: SparkSession, tables_dir: str, horizon: int = 7, window_days: int = 28
) -> DataFrame:
    """Spend forecast per campaign for the days after the history ends.

    History is the legacy facts up to the first day the log stores, then
    click spend rebuilt from the log's kept events.  Events whose key lies
    outside the stored days, such as one of the year 2100, have no part in it.
    The small daily table is checkpointed, so the as-of day and the forecast
    read it once.
    """
    from pyspark.sql import functions as F

    from adtally.operators import forecast as fc
    from adtally.operators.facts import fact_base, kept_events
    from adtally.session import ensure_checkpoint_dir

    t = _tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    recent_from, recent_to = t.tracking.agg(F.min("event_date"), F.max("event_date")).first()
    recent = fc.event_daily_spend(kept_events(fact_base(t.tracking, "forecast_campaign_spend")))
    recent = recent.where(F.col("day").between(F.lit(recent_from), F.lit(recent_to)))
    daily = fc.daily_spend_history(fc.legacy_daily_spend(t.fact_history), recent, recent_from)
    daily = daily.checkpoint(eager=True)
    as_of = daily.agg(F.max("day")).first()[0]
    if as_of is None:
        raise ValueError("no spend history to forecast from")
    return fc.forecast_spend(fc.fill_days(daily, as_of), as_of, horizon, window_days)
