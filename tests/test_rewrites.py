"""Table rewrites and moves that crash and are run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally.operators.facts import build_hourly_facts
from adtally.plans import archive, history, loads
from adtally.schemas import FACT_KEY, TRACKING_COLUMNS
from adtally.sources.versions import read_current, replace_table
from adtally.tables import TableDir


class Crash(BaseException):
    """Stands for a process that dies."""


@pytest.fixture(params=["copied", "half removed", "all removed"])
def crashing(request, monkeypatch):
    """Lets the first run die at one of its steps."""
    record, empty, calls = archive._record, archive._empty_day, []

    def dying_record(spark, path, batches, status):
        if (request.param, status) in {("copied", archive.PROVEN), ("all removed", archive.REMOVED)}:
            raise Crash
        record(spark, path, batches, status)

    def dying_empty(spark, path, day):
        calls.append(day)
        if request.param == "half removed" and len(calls) == 10:
            raise Crash
        empty(spark, path, day)

    monkeypatch.setattr(archive, "_record", dying_record)
    monkeypatch.setattr(archive, "_empty_day", dying_empty)
    yield
    monkeypatch.undo()


def _days(spark, log, old):
    return {r[0]: tuple(r[1:]) for r in archive.stored_days(spark, log, old).collect()}


def test_a_crashed_move_is_finished_by_the_next_run(spark, data_root, scratch, crashing, monkeypatch):
    tracking = spark.read.parquet(f"{data_root}/sf0.001/tracking.parquet").select(*TRACKING_COLUMNS)
    log, old = f"{scratch}/log", f"{scratch}/archive"
    tracking.repartition(3, "event_date").write.partitionBy("event_date").parquet(log)
    with pytest.raises(Crash):
        archive.archive_days(spark, log, old, "2026-04-01")
    monkeypatch.undo()
    assert len(archive.archive_days(spark, log, old, "2026-04-01")) >= 31
    both = archive._log(spark, log).unionByName(archive.read_archive(spark, old))
    assert both.exceptAll(tracking).isEmpty() and tracking.exceptAll(both).isEmpty()
    want = {
        day: (0 if day < dt.date(2026, 4, 1) else n, n if day < dt.date(2026, 4, 1) else 0, keys)
        for day, n, keys in tracking.groupBy("event_date").agg(F.count("*"), F.countDistinct("create_time")).collect()
    }
    assert _days(spark, log, old) == want
    assert archive.archive_days(spark, log, old, "2026-04-01") == []
    # Rows that are stored under an archived day later follow.
    late = tracking.where("event_date = '2026-03-05'").limit(2)
    late.write.mode("append").partitionBy("event_date").parquet(log)
    assert archive.archive_days(spark, log, old, "2026-04-01") == [dt.date(2026, 3, 5)]
    assert _days(spark, log, old)[dt.date(2026, 3, 5)][:2] == (0, want[dt.date(2026, 3, 5)][1] + 2)


def test_nothing_is_removed_when_the_copy_differs(spark, data_root, scratch, monkeypatch):
    tracking = spark.read.parquet(f"{data_root}/sf0.001/tracking.parquet").select(*TRACKING_COLUMNS)
    log, old = f"{scratch}/log", f"{scratch}/archive"
    tracking.repartition(3, "event_date").write.partitionBy("event_date").parquet(log)
    read = archive._archive
    monkeypatch.setattr(archive, "_archive", lambda *a: read(*a).withColumn("rl", F.coalesce("rl", F.lit(""))))
    with pytest.raises(archive.ArchiveError, match="2026-03-01"):
        archive.archive_days(spark, log, old, "2026-03-03")
    assert archive._log(spark, log).count() == tracking.count()


def test_a_rewrite_that_dies_leaves_the_table(spark, data_root, scratch):
    t = TableDir(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/facts"
    first = loads.full_load(spark, t.tracking, t.job, path, ratio=0.01, now="2026-05-01 00:00:00")
    n = first.count()
    bad = t.job.withColumn("company_id", F.when(F.col("id") % 2 == 0, F.raise_error(F.lit("lost"))).cast("int"))
    with pytest.raises(Exception, match="lost"):
        loads.full_load(spark, t.tracking, bad, path, ratio=0.01)
    assert read_current(spark, path).count() == n
    assert loads.full_load(spark, t.tracking, t.job, path, ratio=0.01).count() == n


def test_compaction_then_merge(spark, data_root, scratch):
    t = TableDir(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/history"
    t.fact_history.write.partitionBy("dates").parquet(path)
    compacted = history.compact_fact_table(spark, path)
    clicks = t.fact_history.agg(F.sum("clicks")).first()[0]
    assert compacted.agg(F.sum("clicks")).first()[0] == clicks and compacted.count() < t.fact_history.count()
    new = build_hourly_facts(t.tracking, t.job, now="2026-05-01 00:00:00")
    kept = compacted.join(new, [compacted[k].eqNullSafe(new[k]) for k in FACT_KEY], "left_anti")
    want = kept.count() + new.count()
    assert history.merge_into_fact_table(spark, path, new).count() == want
    assert history.merge_into_fact_table(spark, path, new).count() == want  # by day, in place
    assert replace_table(read_current(spark, path), path, ["dates"]).count() == want
