"""Audit, reconciliation and application jobs over a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import applications as ap
from adtally.operators import audits as au
from adtally.operators import events as ev
from adtally.operators import facts as fx
from adtally.session import ensure_checkpoint_dir, use_utc
from adtally.tables import TableDir


def _tables(spark: SparkSession, tables_dir: str) -> TableDir:
    use_utc(spark)
    return TableDir(spark, tables_dir)


def clock_skew_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drift of client time text against the key's event time."""
    return au.clock_skew_audit(_tables(spark, tables_dir).tracking)


def audit_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy fact rows that break the fact rules."""
    return au.audit_fact_history(_tables(spark, tables_dir).fact_history)


def tracking_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts of the raw log."""
    t = _tables(spark, tables_dir)
    return au.tracking_quality_report(t.tracking, t.job, t.master_publisher)


def unknown_job_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs with traffic that the job dimension lacks."""
    t = _tables(spark, tables_dir)
    return au.unknown_job_events(t.tracking, t.job)


def unknown_publisher_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher ids in the log that the publisher master lacks."""
    t = _tables(spark, tables_dir)
    return au.unknown_publisher_events(t.tracking, t.master_publisher)


def campaign_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose campaign is not their job's current campaign."""
    t = _tables(spark, tables_dir)
    return au.campaign_mismatch_audit(t.tracking, t.job)


def ledger_continuity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger runs that did not move their pipeline's mark forward."""
    return au.ledger_continuity_audit(_tables(spark, tables_dir).events_metadata)


def reconcile_history_with_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy facts against facts rebuilt from the log, key by key.

    Only the history's days are rebuilt, and only once.
    """
    t = _tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    days = [r[0] for r in t.fact_history.select("dates").distinct().collect()]
    events = fx.fact_base(t.tracking, "reconcile_history_with_tracking").where(F.to_date("event_time").isin(days))
    built = fx.facts_from_events(fx.kept_events(events), t.job, sources=None).checkpoint()
    return au.reconcile_history_with_tracking(t.fact_history, built)


def application_funnel_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per job and how far they got."""
    t = _tables(spark, tables_dir)
    return ap.application_funnel_by_job(t.application, t.job)


def dedupe_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per applicant e-mail."""
    return ap.dedupe_applicants(_tables(spark, tables_dir).application)


def application_stage_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per publisher and pipeline stage."""
    return ap.application_stage_by_publisher(_tables(spark, tables_dir).application)


def reconcile_applications_with_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded applications against tracked application events, per job."""
    t = _tables(spark, tables_dir)
    return ap.reconcile_applications_with_tracking(t.application, t.tracking)


def quarantine_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that would be quarantined, with their reason (nothing written)."""
    return ev.quarantine_bad_events(_tables(spark, tables_dir).tracking)
