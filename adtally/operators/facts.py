"""Hourly fact rollup and the end-to-end fact build.

The rollup is one ``groupBy().agg()`` with conditional aggregates: Spark plans
a partial (map-side) and a final hash aggregate around a single shuffle, so a
hot job or channel is combined inside each map task before anything moves.
The company join runs after the rollup, on a table far smaller than the
events; the job dimension grows with the data, so no broadcast is forced and
the planner broadcasts it only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import fact_measures
from adtally.functions.timestamps import micros_literal, ts_literal
from adtally.operators.events import (
    QualityGateError,
    check_columns,
    gate_and_audit,
    one_per_key,
    project_base_event,
    type_allowed,
    with_event_time,
)
from adtally.schemas import (
    ALLOWED_EVENT_TYPES,
    BASE_EVENT_COLUMNS,
    FACT_COLUMNS,
    FACT_KEY,
    JOB_DIMENSION_COLUMNS,
    TRACKING_KEY,
)

ID_COLUMNS = ["job_id", "publisher_id", "campaign_id", "group_id"]


def hour_bucket(time_col: str = "event_time", zone: str | None = None):
    """(dates, hours) of an event time, in UTC or in a named zone."""
    t = F.col(time_col)
    if zone:
        t = F.from_utc_timestamp(t, zone)
    return [F.to_date(t).alias("dates"), F.hour(t).alias("hours")]


def rollup_events(
    events: DataFrame,
    zone: str | None = None,
    with_priced_clicks: bool = False,
    time_col: str = "event_time",
) -> DataFrame:
    """Hourly measures per (dates, hours, job, publisher, campaign, group).

    NULL ids form their own groups.  ``events`` must carry the event time,
    the four ids, ``custom_track`` and ``bid``.
    """
    return events.groupBy(*hour_bucket(time_col, zone), *ID_COLUMNS).agg(
        *fact_measures(with_priced_clicks=with_priced_clicks)
    )


def hourly_metrics(tracking: DataFrame, precision: str = "millisecond") -> DataFrame:
    """The core rollup over every row with an event time, repeats as given."""
    timed = with_event_time(
        tracking.select("create_time", "custom_track", "bid", *ID_COLUMNS), precision
    ).where(F.col("event_time").isNotNull())
    return rollup_events(timed)


def job_dimension(job: DataFrame) -> DataFrame:
    """The job dimension's four columns with ``id`` renamed to ``job_id``."""
    return job.select(
        F.col("id").alias("job_id"), "company_id", "campaign_id", "group_id"
    )


def enrich_with_company(df: DataFrame, job: DataFrame) -> DataFrame:
    """Left-join ``company_id`` from the job row whose id equals ``job_id``.

    Only the company is taken: the event's own campaign and group win.  An
    unknown or NULL job keeps its row with a NULL company.
    """
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    return df.join(companies, "job_id", "left")


def stamp_lineage(df: DataFrame, sources: str = "Cassandra", now=None) -> DataFrame:
    """Add ``sources`` and ``processed_at`` (``now``; the current time if None)."""
    stamp = F.current_timestamp() if now is None else ts_literal(now)
    return df.withColumns({"sources": F.lit(sources), "processed_at": stamp})


def fact_base(tracking: DataFrame, stage: str, precision: str = "millisecond") -> DataFrame:
    """Schema-checked base events with the stored day and decoded event time."""
    return with_event_time(project_base_event(tracking, stage, keep=["event_date"]), precision)


def kept_events(timed: DataFrame, allowed: Iterable[str] | None = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Events the facts count: with an event time, allowed type, one per key."""
    df = timed.where(F.col("event_time").isNotNull())
    if allowed is not None:
        df = df.where(type_allowed(allowed))
    return one_per_key(df)


def facts_from_events(
    events: DataFrame,
    job: DataFrame,
    sources: str | None = "Cassandra",
    now=None,
    zone: str | None = None,
    with_priced_clicks: bool = False,
) -> DataFrame:
    """Roll up kept events, attach the company, stamp lineage; fact columns."""
    facts = enrich_with_company(rollup_events(events, zone, with_priced_clicks), job)
    measures = ["clicks", "priced_clicks"] if with_priced_clicks else ["clicks"]
    cols = FACT_KEY + ["company_id"] + measures + [
        "bid_set",
        "spend_hour",
        "conversion",
        "qualified_application",
        "disqualified_application",
    ]
    facts = facts.select(*cols)
    if sources is None:
        return facts
    return stamp_lineage(facts, sources, now)


def build_hourly_facts(
    tracking: DataFrame,
    job: DataFrame,
    ratio: float = 0.1,
    allowed: Iterable[str] = ALLOWED_EVENT_TYPES,
    sources: str = "Cassandra",
    now=None,
    zone: str | None = None,
    stage: str = "build_hourly_facts",
) -> DataFrame:
    """Raw events and jobs to finished hourly facts.

    Runs the schema check and the event-time gate (with the type audit) as
    one narrow aggregate before returning the lazy fact plan.
    """
    check_columns(job, JOB_DIMENSION_COLUMNS, stage)
    timed = fact_base(tracking, stage)
    gate_and_audit(timed, ratio, stage, allowed)
    facts = facts_from_events(kept_events(timed, allowed), job, sources, now, zone)
    return facts if sources is not None else facts.select(*FACT_COLUMNS[:-2])


def hourly_facts_in_zone(
    tracking: DataFrame, job: DataFrame, zone: str = "Asia/Ho_Chi_Minh", ratio: float = 0.1
) -> DataFrame:
    """Facts bucketed by the local date and hour of ``zone``."""
    check_columns(job, JOB_DIMENSION_COLUMNS, "hourly_facts_in_zone")
    timed = fact_base(tracking, "hourly_facts_in_zone")
    gate_and_audit(timed, ratio, "hourly_facts_in_zone")
    return facts_from_events(kept_events(timed), job, sources=None, zone=zone)


def batch_statistics(
    tracking: DataFrame,
    job: DataFrame,
    start="1970-01-01 00:00:00",
    allowed: Iterable[str] = ALLOWED_EVENT_TYPES,
) -> DataFrame:
    """One row: least and greatest kept event time, and the fact-row count.

    Both times fall back to ``start`` when nothing is kept.  The count is the
    number of hour-key groups, which the company join does not change (job
    ids are unique), so it is taken without building the joined facts.
    """
    events = kept_events(fact_base(tracking, "batch_statistics"), allowed)
    groups = events.groupBy(*hour_bucket(), *ID_COLUMNS).agg(
        F.min("event_time").alias("lo"), F.max("event_time").alias("hi")
    )
    fallback = ts_literal(start)
    return groups.agg(
        F.coalesce(F.min("lo"), fallback).alias("min_event_time"),
        F.coalesce(F.max("hi"), fallback).alias("max_event_time"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def stamp_event_watermark(
    tracking: DataFrame, job: DataFrame, ratio: float = 0.1, stage: str = "stamp_event_watermark"
) -> DataFrame:
    """Fact rows with the batch's latest event time on every row.

    The latest time comes out of the gate's aggregate, so it costs no extra
    pass; the job fails when no row has an event time.
    """
    check_columns(job, JOB_DIMENSION_COLUMNS, stage)
    timed = fact_base(tracking, stage)
    row = gate_and_audit(
        timed, ratio, stage, extra=[F.max(F.unix_micros("event_time")).alias("max_us")]
    )
    if row["max_us"] is None:
        raise QualityGateError(f"[{stage}] no event has a decodable event time")
    facts = facts_from_events(kept_events(timed), job, sources=None)
    return facts.withColumn("event_watermark", micros_literal(row["max_us"]))


__all__ = [
    "BASE_EVENT_COLUMNS",
    "batch_statistics",
    "build_hourly_facts",
    "enrich_with_company",
    "facts_from_events",
    "hourly_facts_in_zone",
    "hourly_metrics",
    "job_dimension",
    "kept_events",
    "rollup_events",
    "stamp_event_watermark",
    "stamp_lineage",
]


def _sql():
    from adtally.functions.measures import FACT_MEASURES_SQL
    from adtally.functions.timeuuid import DECODED_TRACKING_SQL

    return DECODED_TRACKING_SQL, FACT_MEASURES_SQL


_DECODED, _MEASURES = _sql()

# Reference SQL (DuckDB): events kept by the fact build, one copy per key.
KEPT_EVENTS_SQL = f"""
SELECT * FROM ({_DECODED})
WHERE event_time IS NOT NULL
  AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY ts, job_id, bid, custom_track, publisher_id, campaign_id, group_id, id, uid) = 1
"""

# Reference SQL (DuckDB) of the hourly rollup over every decodable row.
HOURLY_METRICS_SQL = f"""
SELECT CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
       job_id, publisher_id, campaign_id, group_id, {_MEASURES}
FROM ({_DECODED}) WHERE event_time IS NOT NULL
GROUP BY ALL
"""

# Reference SQL (DuckDB) of the finished facts.
HOURLY_FACTS_SQL = f"""
WITH f AS (
  SELECT CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
         job_id, publisher_id, campaign_id, group_id, {_MEASURES}
  FROM ({KEPT_EVENTS_SQL}) GROUP BY ALL
)
SELECT f.dates, f.hours, f.job_id, f.publisher_id, f.campaign_id, f.group_id, j.company_id,
       f.clicks, f.bid_set, f.spend_hour, f.conversion, f.qualified_application,
       f.disqualified_application, 'Cassandra' AS sources,
       TIMESTAMP '2026-05-01 00:00:00' AS processed_at
FROM f LEFT JOIN job j ON j.id = f.job_id
"""

# Reference SQL (DuckDB) of the facts on local days and hours seven hours ahead of UTC.
HOURLY_FACTS_AHEAD_SQL = f"""
WITH e AS (SELECT * REPLACE (event_time + INTERVAL 7 HOUR AS event_time) FROM ({KEPT_EVENTS_SQL})),
f AS (SELECT CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours,
             job_id, publisher_id, campaign_id, group_id, {_MEASURES}
      FROM e GROUP BY ALL)
SELECT f.dates, f.hours, f.job_id, f.publisher_id, f.campaign_id, f.group_id, j.company_id,
       f.clicks, f.bid_set, f.spend_hour, f.conversion, f.qualified_application, f.disqualified_application
FROM f LEFT JOIN job j ON j.id = f.job_id
"""
