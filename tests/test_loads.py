"""Incremental, retried, catch-up and backfill loads against a ledger copy."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from adtally.functions.timeuuid import time_uuid_key
from adtally.operators.facts import build_hourly_facts
from adtally.plans import ledger as ldg
from adtally.plans import loads
from adtally.sources.sinks import write_tracking
from adtally.tables import TableDir

NOW = "2026-05-01 00:00:00"


@pytest.fixture()
def setup(spark, data_root, scratch):
    t = TableDir(spark, f"{data_root}/sf0.001")
    ledger = f"{scratch}/ledger"
    t.events_metadata.write.parquet(ledger)
    return t, ledger, f"{scratch}/facts"


def _totals(df):
    r = df.agg(F.sum("clicks"), F.sum("spend_hour"), F.sum("conversion"), F.count(F.lit(1))).first()
    return tuple(r)


def test_incremental_run_then_nothing_new(spark, setup):
    t, ledger, facts_path = setup
    mark = ldg.watermark_micros(spark, ledger)
    outcome, facts = loads.incremental_load(spark, t.tracking, t.job, ledger, facts_path, now=NOW)
    assert outcome.status == "SUCCESS" and outcome.start_us == mark
    assert facts.count() == outcome.rows > 0
    stored = ldg.read_ledger(spark, ledger)
    last = stored.orderBy(F.desc("id")).first()
    assert last.status == "SUCCESS" and last.row_count == outcome.rows and last.run_id == outcome.run_id
    assert ldg.watermark_micros(spark, ledger) == outcome.max_us > mark

    again, _ = loads.incremental_load(spark, t.tracking, t.job, ledger, facts_path, now=NOW)
    assert again.status == "EMPTY"
    assert ldg.read_ledger(spark, ledger).count() == stored.count()


def test_retry_after_crash_does_not_double(spark, setup):
    t, ledger, facts_path = setup
    mark = ldg.watermark_micros(spark, ledger)
    # The crashed run wrote its facts but never its ledger row.
    crashed, _ = loads.run_batch(spark, t.tracking, t.job, facts_path, mark, now=NOW)
    once = _totals(spark.read.parquet(facts_path))
    retry, _ = loads.incremental_load(spark, t.tracking, t.job, ledger, facts_path, now=NOW)
    assert retry.run_id == crashed.run_id
    assert _totals(spark.read.parquet(facts_path)) == once


def test_catch_up_in_steps_equals_one_run(spark, setup, scratch):
    t, ledger, facts_path = setup
    other_ledger = f"{scratch}/ledger2"
    t.events_metadata.write.parquet(other_ledger)
    _, stepped = loads.catch_up_backlog(spark, t.tracking, t.job, ledger, facts_path, "1 day", now=NOW)
    _, single = loads.incremental_load(spark, t.tracking, t.job, other_ledger, f"{scratch}/facts2", now=NOW)
    one = loads.sum_run_facts(single)
    cols = ["dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id", "clicks", "spend_hour", "bid_set"]
    assert stepped.select(*cols).exceptAll(one.select(*cols)).count() == 0
    assert one.select(*cols).exceptAll(stepped.select(*cols)).count() == 0


def test_backfill_replaces_only_its_dates(spark, data_root, scratch):
    t = TableDir(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/facts"
    full = build_hourly_facts(t.tracking, t.job, now=NOW)
    # Start from a table whose numbers in the range are wrong, to see them replaced.
    damaged = full.withColumn("clicks", F.when(F.col("dates").between("2026-03-10", "2026-03-12"), F.lit(-1))
                              .otherwise(F.col("clicks")))
    damaged.write.partitionBy("dates").parquet(path)
    loads.backfill_date_range(spark, t.tracking, t.job, path, "2026-03-10", "2026-03-12", now=NOW)
    after = spark.read.parquet(path).select(*full.columns)
    assert after.where(F.col("clicks") < 0).count() == 0
    assert after.exceptAll(full).count() == 0 and full.exceptAll(after).count() == 0


def _event(tracking, key, stored, **columns):
    """One made-up click with the time of ``key``, stored on another day."""
    row = tracking.where("custom_track = 'click' and bid > 0 and job_id is not null").limit(1)
    values = {"create_time": F.lit(key), "event_date": F.lit(stored).cast("date"), **columns}
    return row.withColumns(values)


def test_any_error_leaves_a_failed_row(spark, setup, monkeypatch):
    t, ledger, facts_path = setup
    mark = ldg.watermark_micros(spark, ledger)

    def fail(*args, **kwargs):
        raise OSError("no space")

    monkeypatch.setattr(loads.sinks, "write_facts", fail)
    with pytest.raises(OSError):
        loads.incremental_load(spark, t.tracking, t.job, ledger, facts_path, now=NOW)
    last = ldg.read_ledger(spark, ledger).orderBy(F.desc("id")).select("status", F.unix_micros("max_event_time")).first()
    assert tuple(last) == ("FAILED", mark)


def test_an_hourly_run_opens_only_days_with_new_events(spark, setup, scratch):
    t, ledger, facts_path = setup
    log = f"{scratch}/log"
    write_tracking(t.tracking, log)
    after = {"now": NOW, "start": "2026-04-15 00:00:00"}
    want = _totals(loads.incremental_load(spark, t.tracking, t.job, ledger, f"{scratch}/all", **after)[1])
    # Old days are replaced by text, so a run that opens one fails.
    for day in (dt.date(2026, 3, 1) + dt.timedelta(days=n) for n in range(31)):
        spark.createDataFrame([("not parquet",)], "value string").write.mode("overwrite").text(f"{log}/event_date={day}")
    with pytest.raises(Exception):
        spark.read.schema(t.tracking.schema).parquet(log).agg(F.max("ts")).collect()
    assert _totals(loads.incremental_load(spark, log, t.job, ledger, facts_path, **after)[1]) == want
    loads.backfill_date_range(spark, log, t.job, f"{scratch}/days", "2026-04-20", "2026-04-21", now=NOW)


def test_a_late_append_to_an_old_day_is_loaded(spark, setup, scratch):
    t, ledger, facts_path = setup
    log = f"{scratch}/log"
    write_tracking(t.tracking, log)
    first = loads.incremental_load(spark, log, t.job, ledger, facts_path, now=NOW)[0]
    assert loads.incremental_load(spark, log, t.job, ledger, facts_path, now=NOW)[0].status == "EMPTY"
    key = F.lit(first.max_us + 3_600_000_000)
    late = t.tracking.where("custom_track = 'click' and job_id is not null").limit(1)
    write_tracking(late.withColumns({"create_time": time_uuid_key(key, F.lit(7)), "event_date": F.to_date(F.lit("2026-03-02"))}), log)
    second, facts = loads.incremental_load(spark, log, t.job, ledger, facts_path, now=NOW)
    assert (second.status, second.rows, _totals(facts)[0]) == ("SUCCESS", 1, 1)
