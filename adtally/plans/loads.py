"""Fact loads: incremental against the run ledger, full, catch-up and backfill.

An incremental run needs four actions: read the mark; one aggregate over the
persisted, decoded batch (emptiness, the event-time gate, the type audit and
the time bounds together); the fact write, which counts its rows through an
``Observation``; and the ledger append.  The ledger row is written last, so
a crash between the writes leaves facts that the retry replaces: the retry
starts from the same mark, gets the same ``run_id`` and overwrites only that
partition.  ``read_committed_facts`` leaves out what such a crash left behind.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import bid_set_from_totals
from adtally.functions.timestamps import micros_literal, micros_to_text, parse_client_ts, to_micros
from adtally.functions.timeuuid import uuid_unix_micros
from adtally.operators.events import (
    QualityGateError,
    check_columns,
    raise_unless_passed,
    type_allowed,
    warn_on_dropped,
)
from adtally.operators.facts import facts_from_events, fact_base, kept_events
from adtally.plans import ledger as ldg
from adtally.plans.defaults import PIPELINE
from adtally.schemas import ALLOWED_EVENT_TYPES, BASE_EVENT_COLUMNS, FACT_KEY, JOB_DIMENSION_COLUMNS
from adtally.sources import sinks
from adtally.sources.tracking import (
    key_or_text_micros,
    open_event_log,
    scan_since_timestamp,
    scan_since_timeuuid,
    without_other_days,
)
from adtally.sources.versions import replace_table
from adtally.session import delete_dir, work_dir
from adtally.tables import path_exists

log = logging.getLogger(__name__)

DAY_US = 86400 * 1000000
SPAN_COLUMN = "_span"
STAGED_FILE_ROWS = 100000


def _open_log(spark: SparkSession, tracking, day_marks: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """The log and its day marks; a log named by its path brings its own marks."""
    if isinstance(tracking, str):
        log_, kept = open_event_log(spark, tracking)
        return log_, kept if day_marks is None else day_marks
    return tracking, day_marks


def make_run_id(pipeline: str, start_us: int) -> str:
    """Stable id of a run: the same pipeline and start mark give the same id.

    However far a run reads, a rerun from its mark replaces what it left.
    """
    return f"{pipeline}-{start_us}"


@dataclass
class RunOutcome:
    """What an incremental run did."""

    run_id: str
    start_us: int
    until_us: int | None
    status: str  # SUCCESS, EMPTY (nothing read or kept) or FAILED
    rows: int = 0
    min_us: int | None = None
    max_us: int | None = None


def _batch(
    tracking: DataFrame,
    start_us: int,
    until_us: int | None,
    day_marks: DataFrame | None = None,
    by_client_time: bool = False,
) -> DataFrame:
    """Projected, decoded rows after the mark, ready to persist."""
    if by_client_time:
        rows = scan_since_timestamp(tracking, start_us)
        if until_us is not None:
            rows = rows.where(F.col("ts") <= F.lit(micros_to_text(until_us)))
    else:
        rows = scan_since_timeuuid(tracking, start_us, until_us, keep_time=None, day_marks=day_marks)
    rows = rows.select("event_date", *BASE_EVENT_COLUMNS)
    return rows.withColumn("event_us", uuid_unix_micros("create_time")).withColumn(
        "event_time", F.timestamp_micros(F.col("event_us") - F.pmod("event_us", F.lit(1000)))
    )


def run_batch(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    facts_path: str,
    start_us: int,
    until_us: int | None = None,
    pipeline: str = PIPELINE,
    ratio: float = 0.1,
    sources: str = "Cassandra",
    now=None,
    day_marks: DataFrame | None = None,
    by_client_time: bool = False,
) -> tuple[RunOutcome, DataFrame | None]:
    """Read, gate, build and write one run's facts; no ledger row.

    Returns the outcome and the gate's failure (None when it passed).
    """
    stage = "incremental_load"
    check_columns(job, JOB_DIMENSION_COLUMNS, stage)
    run_id = make_run_id(pipeline, start_us)
    batch = _batch(tracking, start_us, until_us, day_marks, by_client_time).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = F.col("event_us").isNotNull()
        kept = valid & type_allowed(ALLOWED_EVENT_TYPES)
        s = batch.agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(~valid).alias("invalid"),
            F.count_if(kept).alias("kept"),
            F.min(F.when(kept, F.col("event_us"))).alias("lo"),
            F.max(F.when(kept, F.col("event_us"))).alias("hi"),
        ).first()
        outcome = RunOutcome(run_id, start_us, until_us, "EMPTY")
        if s["total"] == 0:
            log.info("[%s] no new events after mark %d", stage, start_us)
            return outcome, None
        try:
            raise_unless_passed(s["total"], s["invalid"], ratio, stage)
        except QualityGateError as err:
            outcome.status = "FAILED"
            return outcome, err
        valid_rows = s["total"] - s["invalid"]
        warn_on_dropped({"total_rows": valid_rows, "dropped_rows": valid_rows - s["kept"]}, stage)
        if s["kept"] == 0:
            return outcome, None
        events = kept_events(batch)
        lo, hi = s["lo"], s["hi"]
        if by_client_time:
            client = F.unix_micros(parse_client_ts("ts"))
            start = F.lit(start_us)
            lo, hi = events.agg(F.coalesce(F.min(client), start), F.coalesce(F.max(client), start)).first()
        facts = facts_from_events(events, job, sources, now, with_priced_clicks=True)
        outcome.rows = sinks.write_facts(facts, facts_path, run_id)
        outcome.status = "SUCCESS"
        outcome.min_us, outcome.max_us = lo, hi
        return outcome, None
    finally:
        batch.unpersist()


def read_run_facts(spark: SparkSession, facts_path: str, run_ids: list[str]) -> DataFrame:
    """Facts of some runs, read back from the run-partitioned fact table."""
    return spark.read.parquet(facts_path).where(F.col("run_id").isin(run_ids))


def read_committed_facts(spark: SparkSession, facts_path: str, ledger, pipeline: str = PIPELINE) -> DataFrame:
    """The fact table without runs that the ledger does not record as successful."""
    facts = spark.read.parquet(facts_path)
    runs = ldg.read_ledger(spark, ledger)
    if runs is None or "run_id" not in runs.columns:
        return facts.limit(0)
    done = runs.where((F.col("pipeline_name") == pipeline) & (F.col("status") == "SUCCESS"))
    return facts.join(done.select("run_id"), "run_id", "left_semi").select(*facts.columns)


def incremental_load(
    spark: SparkSession,
    tracking: DataFrame | str,
    job: DataFrame,
    ledger,
    facts_path: str,
    pipeline: str = PIPELINE,
    ratio: float = 0.1,
    sources: str = "Cassandra",
    now=None,
    until=None,
    start=None,
    day_marks: DataFrame | None = None,
    by_client_time: bool = False,
) -> tuple[RunOutcome, DataFrame]:
    """One hourly run: mark, read, gate, build, write facts, then the ledger.

    ``tracking`` is the path of a log written by ``write_tracking``, of which only
    the days with new events are opened, or a DataFrame; ``day_marks`` does the
    same for the latter.  ``until`` caps the run's event time (catch-up and trailing
    real time); ``start`` overrides the ledger mark.  With ``by_client_time`` the run reads events whose
    client text is after the mark, whatever their key's time, and moves the mark
    on that clock; one pipeline keeps to one clock.  Returns the outcome and the run's facts as
    stored (no rows when nothing was written).  Any error appends a FAILED
    ledger row carrying the start mark, and is raised.
    """
    tracking, day_marks = _open_log(spark, tracking, day_marks)
    start_us = ldg.watermark_micros(spark, ledger, pipeline) if start is None else to_micros(start)
    until_us = None if until is None else to_micros(until)
    try:
        outcome, err = run_batch(
            spark, tracking, job, facts_path, start_us, until_us, pipeline, ratio, sources, now, day_marks,
            by_client_time,
        )
        if err is not None:
            raise err
    except Exception:
        run_id = make_run_id(pipeline, start_us)
        ldg.record_run(spark, ledger, pipeline, start_us, start_us, 0, "FAILED", now, run_id)
        raise
    if outcome.status == "SUCCESS":
        ldg.record_run(
            spark, ledger, pipeline, outcome.min_us, outcome.max_us, outcome.rows, "SUCCESS", now, outcome.run_id
        )
    if outcome.status == "SUCCESS" and path_exists(spark, facts_path):
        return outcome, read_run_facts(spark, facts_path, [outcome.run_id])
    none = kept_events(_batch(tracking, start_us, until_us, day_marks, by_client_time))
    empty = facts_from_events(none, job, sources, now, with_priced_clicks=True)
    return outcome, empty.withColumn("run_id", F.lit(outcome.run_id)).limit(0)


def sum_run_facts(facts: DataFrame) -> DataFrame:
    """Facts of several runs summed per hour key; ``bid_set`` recomputed exactly."""
    out = facts.groupBy(*FACT_KEY).agg(
        F.max("company_id").alias("company_id"),
        F.sum("clicks").alias("clicks"),
        F.sum("priced_clicks").alias("priced_clicks"),
        F.sum("spend_hour").alias("spend_hour"),
        F.sum("conversion").alias("conversion"),
        F.sum("qualified_application").alias("qualified_application"),
        F.sum("disqualified_application").alias("disqualified_application"),
        F.first("sources").alias("sources"),
    )
    return out.select(
        *FACT_KEY,
        "company_id",
        F.col("clicks").cast("bigint"),
        F.col("priced_clicks").cast("bigint"),
        bid_set_from_totals(F.col("spend_hour"), F.col("priced_clicks")).alias("bid_set"),
        F.col("spend_hour").cast("decimal(28,4)"),
        F.col("conversion").cast("bigint"),
        F.col("qualified_application").cast("bigint"),
        F.col("disqualified_application").cast("bigint"),
        "sources",
    )


def parse_step(step) -> int:
    """A step as microseconds: an int, a ``timedelta`` or text like '1 day'."""
    if isinstance(step, int):
        return step
    if isinstance(step, dt.timedelta):
        return int(step.total_seconds() * 1000000)
    number, unit = str(step).split()
    scale = {"day": 86400, "hour": 3600, "minute": 60, "second": 1}[unit.rstrip("s")]
    return int(float(number) * scale * 1000000)


def stage_backlog(
    spark: SparkSession, tracking: DataFrame, mark_us: int, step_us: int, path: str, day_marks: DataFrame | None = None
) -> DataFrame:
    """Write every event after the mark once, partitioned by run span.

    Span ``i`` holds the events whose time falls in
    (mark + i * step, mark + (i + 1) * step].  Only the columns that facts need
    are written, and each run then reads its own partition, whose files are small
    enough for all cores to share.
    """
    t = key_or_text_micros()
    span = F.call_function("div", t - F.lit(mark_us + 1), F.lit(step_us)).alias(SPAN_COLUMN)
    rows = scan_since_timeuuid(tracking, mark_us, keep_time=None, day_marks=day_marks)
    rows = rows.select("event_date", *BASE_EVENT_COLUMNS, span).hint("rebalance", SPAN_COLUMN)
    rows.write.option("maxRecordsPerFile", STAGED_FILE_ROWS).partitionBy(SPAN_COLUMN).parquet(path)
    schema = rows.schema
    return spark.read.schema(schema).parquet(path)


def catch_up_backlog(
    spark: SparkSession,
    tracking: DataFrame | str,
    job: DataFrame,
    ledger,
    facts_path: str,
    step="1 day",
    pipeline: str = PIPELINE,
    ratio: float = 0.1,
    sources: str = "Cassandra",
    now=None,
    day_marks: DataFrame | None = None,
) -> tuple[list[RunOutcome], DataFrame]:
    """Incremental runs of at most ``step`` of event time until none is left.

    The events after the mark are read once, staged by span (``stage_backlog``)
    and gated together, so the step does not decide whether they pass.  Each
    span that holds facts' events gets one run, which starts at the ledger's
    mark as an incremental run would: one that crashed anywhere is replaced by
    the next run of either kind.  Returns the outcomes and the facts of all runs
    summed per key, which equal one incremental run from the same mark.
    """
    tracking, day_marks = _open_log(spark, tracking, day_marks)
    step_us = parse_step(step)
    mark_us = ldg.watermark_micros(spark, ledger, pipeline)
    path = work_dir(spark, "catch_up_backlog")
    outcomes: list[RunOutcome] = []
    try:
        staged = stage_backlog(spark, tracking, mark_us, step_us, path, day_marks)
        decoded = uuid_unix_micros("create_time").isNotNull()
        spans = (
            staged.groupBy(SPAN_COLUMN)
            .agg(
                F.count(F.lit(1)).alias("total"),
                F.count_if(~decoded).alias("invalid"),
                F.count_if(decoded & type_allowed(ALLOWED_EVENT_TYPES)).alias("kept"),
            )
            .collect()
        )
        if spans:
            try:
                raise_unless_passed(
                    sum(r["total"] for r in spans), sum(r["invalid"] for r in spans), ratio, "catch_up_backlog"
                )
            except QualityGateError:
                run_id = make_run_id(pipeline, mark_us)
                ldg.record_run(spark, ledger, pipeline, mark_us, mark_us, 0, "FAILED", now, run_id)
                raise
        for span in sorted(r[SPAN_COLUMN] for r in spans if r["kept"]):
            rows = staged.where(F.col(SPAN_COLUMN) == span).drop(SPAN_COLUMN)
            outcome, _ = incremental_load(
                spark, rows, job, ledger, facts_path, pipeline, 1.0, sources, now, until=mark_us + (span + 1) * step_us
            )
            outcomes.append(outcome)
    finally:
        delete_dir(spark, path)
    written = [o.run_id for o in outcomes if o.status == "SUCCESS"]
    if not written:
        base = facts_from_events(
            kept_events(_batch(tracking, mark_us, mark_us)), job, sources, now, with_priced_clicks=True
        )
        return outcomes, sum_run_facts(base.limit(0))
    return outcomes, sum_run_facts(read_run_facts(spark, facts_path, written))


def full_load(
    spark: SparkSession,
    tracking: DataFrame,
    job: DataFrame,
    facts_path: str,
    ratio: float = 0.0,
    sources: str = "Cassandra",
    now=None,
) -> DataFrame:
    """Rebuild the whole fact table from the entire log.

    Both inputs are schema-checked first; the gate allows ``ratio`` of rows
    without an event time (none by default) and nothing is written when it
    fails.  Every row carries ``event_watermark``, the latest event time of
    any decodable row, which comes out of the gate's own aggregate.  The
    table is replaced once the new one is complete (see ``sources.versions``), so
    a crash leaves the old table and a rerun gives the same one.
    """
    stage = "full_load"
    check_columns(tracking, BASE_EVENT_COLUMNS, stage)
    check_columns(job, JOB_DIMENSION_COLUMNS, stage)
    timed = fact_base(tracking, stage)
    valid = F.col("event_time").isNotNull()
    s = timed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & type_allowed(ALLOWED_EVENT_TYPES)).alias("kept"),
        F.max(F.unix_micros("event_time")).alias("max_us"),
    ).first()
    raise_unless_passed(s["total"], s["invalid"], ratio, stage)
    valid_rows = s["total"] - s["invalid"]
    warn_on_dropped({"total_rows": valid_rows, "dropped_rows": valid_rows - s["kept"]}, stage)
    facts = facts_from_events(kept_events(timed), job, sources, now)
    facts = facts.withColumn("event_watermark", micros_literal(s["max_us"]))
    return replace_table(facts, facts_path)


def backfill_date_range(
    spark: SparkSession,
    tracking: DataFrame | str,
    job: DataFrame,
    facts_path: str,
    from_date,
    to_date,
    ratio: float = 0.1,
    sources: str = "Cassandra",
    now=None,
) -> DataFrame:
    """Recompute the facts of a range of UTC event dates and replace those dates.

    The fact table is partitioned by ``dates``.  Dates of the range with new
    facts are replaced through dynamic partition overwrite; dates of the
    range left without any fact are overwritten empty.  Other dates are not
    touched, and a rerun leaves the table unchanged.  Events are chosen by
    their own time, on whichever day they are stored; the gate counts the rows
    stored within one day of the range.  Of a log given by its path (see
    ``incremental_load``) only the days that hold such events are opened.
    """
    stage = "backfill_date_range"
    lo = dt.date.fromisoformat(str(from_date))
    hi = dt.date.fromisoformat(str(to_date))
    check_columns(job, JOB_DIMENSION_COLUMNS, stage)
    tracking, day_marks = _open_log(spark, tracking, None)
    near = tracking.where(
        F.col("event_date").between(F.lit(lo - dt.timedelta(days=1)), F.lit(hi + dt.timedelta(days=1)))
    )
    valid = F.col("event_time").isNotNull()
    s = fact_base(near, stage).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~valid).alias("invalid")
    ).first()
    raise_unless_passed(s["total"], s["invalid"], ratio, stage)
    some = without_other_days(tracking, day_marks, to_micros(str(lo)) - 1, to_micros(str(hi + dt.timedelta(days=1))) - 1)
    in_range = fact_base(some, stage).where(F.to_date("event_time").between(F.lit(lo), F.lit(hi)))
    facts = facts_from_events(kept_events(in_range), job, sources, now)
    obs = Observation("backfilled_dates")
    facts = facts.observe(obs, F.collect_set("dates").alias("dates"))
    sinks.replace_partitions(facts, facts_path, "dates")
    written = set(obs.get.get("dates") or [])
    day = lo
    empty = facts_from_events(kept_events(in_range.limit(0)), job, sources, now)
    while day <= hi:
        if day not in written:
            empty.drop("dates").write.mode("overwrite").parquet(f"{facts_path}/dates={day.isoformat()}")
        day += dt.timedelta(days=1)
    return spark.read.parquet(facts_path).where(F.col("dates").between(F.lit(lo), F.lit(hi)))
