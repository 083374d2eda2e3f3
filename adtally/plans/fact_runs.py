"""Event and fact jobs over a table directory.

Each function takes the session and the folder that holds the tables
(``tracking``, ``job``, ...) and returns a lazy DataFrame; jobs with a
quality gate run that gate before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import events as ev
from adtally.operators import facts as fx
from adtally.plans.defaults import EPOCH, FIXED_NOW, LOCAL_ZONE
from adtally.session import use_utc
from adtally.tables import TableDir


def _tables(spark: SparkSession, tables_dir: str) -> TableDir:
    use_utc(spark)
    return TableDir(spark, tables_dir)


def normalize_event_time(spark: SparkSession, tables_dir: str, precision: str = "millisecond") -> DataFrame:
    """Every tracking row with its key's UTC event time beside the client text."""
    return ev.normalize_event_time(_tables(spark, tables_dir).tracking, precision)


def clean_timestamp_text(spark: SparkSession, tables_dir: str, default=EPOCH) -> DataFrame:
    """The client ``ts`` text of every tracking row, typed."""
    return ev.clean_timestamp_text(_tables(spark, tables_dir).tracking, default)


def assign_event_keys(spark: SparkSession, tables_dir: str, lower_bound: bool = False) -> DataFrame:
    """Event-log keys for application records, from their creation time."""
    return ev.assign_event_keys(_tables(spark, tables_dir).application, lower_bound=lower_bound)


def project_base_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight base event columns of the log, after the column check."""
    return ev.project_base_event(_tables(spark, tables_dir).tracking)


def filter_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the four counted event types; logs how many were dropped."""
    tracking = _tables(spark, tables_dir).tracking
    ev.warn_on_dropped(ev.event_type_audit(tracking).first())
    return ev.filter_event_types(tracking).select(
        "event_date", "create_time", "custom_track", "job_id", "publisher_id", "bid", "ts"
    )


def event_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, kept and dropped rows of the event-type filter."""
    audit = ev.event_type_audit(_tables(spark, tables_dir).tracking)
    ev.warn_on_dropped(audit.first(), "event_type_audit")
    return audit


def event_time_gate(spark: SparkSession, tables_dir: str, ratio: float = 0.1) -> DataFrame:
    """The event-time gate's statistics row; raises when the gate fails."""
    tracking = _tables(spark, tables_dir).tracking.select("create_time")
    gate = ev.event_time_gate(ev.with_event_time(tracking), ratio)
    row = gate.first()
    ev.raise_unless_passed(row["total"], row["invalid"], ratio, "event_time_gate")
    return gate


def drop_invalid_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose event time decodes, with that time."""
    tracking = _tables(spark, tables_dir).tracking.select("create_time", "custom_track", "job_id")
    return ev.drop_invalid_event_time(ev.with_event_time(tracking))


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly measures over every row with an event time, without type filter."""
    return fx.hourly_metrics(_tables(spark, tables_dir).tracking)


def enrich_with_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracking row with its job's company."""
    t = _tables(spark, tables_dir)
    events = t.tracking.select("create_time", "job_id", "campaign_id", "group_id")
    return fx.enrich_with_company(events, t.job)


def stamp_lineage(spark: SparkSession, tables_dir: str, sources: str = "Cassandra", now=FIXED_NOW) -> DataFrame:
    """Hourly measures with the source name and processing time."""
    return fx.stamp_lineage(fx.hourly_metrics(_tables(spark, tables_dir).tracking), sources, now)


def build_hourly_facts(spark: SparkSession, tables_dir: str, ratio: float = 0.1, now=FIXED_NOW) -> DataFrame:
    """Finished hourly spend and funnel facts from the whole log."""
    t = _tables(spark, tables_dir)
    return fx.build_hourly_facts(t.tracking, t.job, ratio=ratio, now=now)


def hourly_facts_in_zone(spark: SparkSession, tables_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Hourly facts on the local days and hours of ``zone``."""
    t = _tables(spark, tables_dir)
    return fx.hourly_facts_in_zone(t.tracking, t.job, zone)


def batch_statistics(spark: SparkSession, tables_dir: str, start=EPOCH) -> DataFrame:
    """Time bounds of the kept events and the fact-row count of one build."""
    t = _tables(spark, tables_dir)
    return fx.batch_statistics(t.tracking, t.job, start)


def stamp_event_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with the batch's latest event time."""
    t = _tables(spark, tables_dir)
    facts = fx.stamp_event_watermark(t.tracking, t.job)
    return facts.select(*fx.FACT_KEY, "event_watermark")


