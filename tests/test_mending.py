"""Repairs, erasures, refunds and statements against reference SQL and brute force, also after crashes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adtally.operators import refunds
from adtally.operators.facts import build_hourly_facts
from adtally.plans import erasure, history, repairs, statements
from adtally.schemas import FACT_COLUMNS, TRACKING_COLUMNS
from adtally.sources import day_swaps
from adtally.tables import TableDir

from oracle import assert_same_rows, duck

NOW = "2026-05-01 00:00:00"


class Crash(BaseException):
    """Stands for a process that dies."""


@pytest.fixture(params=["before ready", "ready", "half replaced", "all replaced"])
def crashing(request, monkeypatch):
    """Lets the first replacement of days die at one of its steps."""
    record, replace = day_swaps._record, day_swaps.replace_partitions

    def dying_record(spark, path, status):
        if (request.param, status) in {("before ready", day_swaps.READY), ("all replaced", day_swaps.DONE)}:
            raise Crash
        record(spark, path, status)

    def dying_replace(df, path, by):
        if request.param == "half replaced":
            days = sorted(r[0] for r in df.select(by).distinct().collect())
            replace(df.where(F.col(by) < F.lit(days[len(days) // 2])), path, by)
            # The next day is lost altogether.
            df.sparkSession.createDataFrame([], df.drop(by).schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{by}={days[-1]}")
        if request.param in ("ready", "half replaced"):
            raise Crash
        replace(df, path, by)

    monkeypatch.setattr(day_swaps, "_record", dying_record)
    monkeypatch.setattr(day_swaps, "replace_partitions", dying_replace)
    return monkeypatch


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _files(path):
    import glob

    return set(glob.glob(f"{path}/*/*.parquet"))


def test_repeat_clicks_of_busy_visitors_equal_brute_force(spark):
    draw, start, rows = random.Random(3), dt.datetime(2026, 3, 1), []
    for visitor, job, n, hours in [("a", 1, 400, 300), ("a", 2, 30, 600), ("b", 1, 2, 24), (None, 1, 5, 9), ("b", None, 5, 9), ("c", 3, 200, 2000)]:
        rows += [(visitor, job, start + dt.timedelta(hours=draw.randrange(hours))) for _ in range(n)]
    rows += [("d", 1, start), ("d", 1, start + dt.timedelta(hours=24)), ("d", 1, start + dt.timedelta(hours=47, minutes=59))]
    rows = [(v, j, t, f"key{i:05}", t.date()) for i, (v, j, t) in enumerate(rows)]
    last, want = {}, {}
    for v, j, t, key, _ in sorted(rows, key=lambda r: (r[2], r[3])):
        want[key] = v is None or j is None or (v, j) not in last or t - last[v, j] >= dt.timedelta(hours=24)
        if want[key]:
            last[v, j] = t
    clicks = spark.createDataFrame(rows, "id string, job_id long, event_time timestamp_ntz, create_time string, event_date date")
    clicks = clicks.withColumn("event_time", F.col("event_time").cast("timestamp"))
    for busy_from in (0, 100, 10_000):
        found = refunds.mark_repeat_clicks(clicks, busy_from).select("create_time", "charged").collect()
        assert len(found) == len(rows) and dict(map(tuple, found)) == want
    assert refunds.mark_repeat_clicks(clicks.limit(0)).collect() == []


def test_issued_statements_stay_and_later_events_follow(spark, data_root, scratch):
    t = TableDir(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/statements"
    march = t.tracking.where("event_date < '2026-04-01'")
    assert statements.issue_statements(march, t.job, path, before="2026-04-10") == [dt.date(2026, 3, 1)]
    issued = statements.read_statements(spark, path).checkpoint()
    files = _files(path)
    marks = statements.fact_base(t.tracking, "marks").groupBy("event_date").agg(F.max(F.unix_micros("event_time")).alias("latest_us"))
    assert dt.date(2026, 4, 1) in statements.issue_statements(t.tracking, t.job, path, day_marks=marks)
    assert files < _files(path)
    whole = statements.read_statements(spark, path)
    assert _same(whole.where("statement_month = '2026-03-01'"), issued)
    assert_same_rows(whole, duck(f"{data_root}/sf0.001"), statements.MONTHLY_COMPANY_STATEMENTS_SQL)
    assert statements.issue_statements(t.tracking, t.job, path) == []


def test_a_crashed_repair_is_finished(spark, data_root, scratch, crashing):
    t = TableDir(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/facts"
    # Made up for the test: on some days the loads missed the events of every other job.
    on_time = t.tracking.where((F.col("job_id") % 2 == 0) | (F.col("event_date") > "2026-03-20"))
    build_hourly_facts(on_time, t.job, now="2026-04-30 00:00:00").coalesce(1).write.partitionBy("dates").parquet(path)
    old, files = spark.read.parquet(path).checkpoint(), _files(path)
    with pytest.raises(Crash):
        repairs.repair_missed_events(spark, t.tracking, t.job, path, NOW)
    crashing.undo()
    repairs.repair_missed_events(spark, t.tracking, t.job, path, NOW)
    now, want = spark.read.parquet(path), build_hourly_facts(t.tracking, t.job, now=NOW)
    columns = FACT_COLUMNS[:-1]
    assert _same(now.select(columns), want.select(columns))
    kept = now.where(F.col("processed_at") < NOW)
    assert 0 < kept.count() < now.count() and kept.select(FACT_COLUMNS).exceptAll(old.select(FACT_COLUMNS)).isEmpty()
    assert files & _files(path)  # days that lacked nothing
    files = _files(path)
    assert repairs.repair_missed_events(spark, t.tracking, t.job, path, NOW).isEmpty() and _files(path) == files


@pytest.mark.parametrize("compacted", [False, True])
def test_a_crashed_merge_loses_no_day(spark, data_root, scratch, crashing, compacted):
    t = TableDir(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/history"
    facts = build_hourly_facts(t.tracking, t.job, now=NOW).checkpoint()
    merged = history.merge_facts(t.fact_history, facts)
    merged.coalesce(1).write.partitionBy("dates").parquet(path)
    if compacted:  # the table is a version inside its folder then
        history.replace_table(spark.read.parquet(path), path, ["dates"])
    newer = facts.where("dates < '2026-03-20'").withColumn("clicks", F.col("clicks") + 1)
    with pytest.raises(Crash):
        history.merge_into_fact_table(spark, path, newer)
    crashing.undo()
    columns = merged.columns
    want = facts.where("dates >= '2026-03-20'").unionByName(newer)
    assert _same(history.merge_into_fact_table(spark, path, newer).select(columns), history.merge_facts(t.fact_history, want))


def test_a_crashed_erasure_finds_every_trace(spark, data_root, scratch, crashing):
    t = TableDir(spark, f"{data_root}/odd")
    tracking, log = t.tracking.select(*TRACKING_COLUMNS), f"{scratch}/log"
    tracking.repartition(2, "event_date").write.partitionBy("event_date").parquet(log)
    users = tracking.where(F.col("uid").endswith("7")).select("uid").distinct()
    gone = {r[0] for r in users.collect()}
    rows = tracking.collect()
    linked = {r["id"] for r in rows if r["uid"] in gone} - {None}
    is_trace = lambda r: r["uid"] in gone or (r["uid"] is None and r["id"] in linked)
    cleaned = [
        tuple(None if is_trace(r) and c in erasure.PERSONAL_COLUMNS else r[c] for c in TRACKING_COLUMNS) for r in rows
    ]
    want = spark.createDataFrame(cleaned, tracking.schema)
    with pytest.raises(Crash):
        erasure.erase_visitors(spark, log, users)
    crashing.undo()
    erasure.erase_visitors(spark, log, users).collect()
    read = lambda: spark.read.schema(tracking.schema).parquet(log).select(*TRACKING_COLUMNS)
    assert _same(read(), want)
    assert spark.read.schema(tracking.schema).parquet(f"{log}_ready").isEmpty()
    assert _same(build_hourly_facts(read(), t.job, now=NOW), build_hourly_facts(tracking, t.job, now=NOW))
    files = _files(log)
    assert erasure.erase_visitors(spark, log, users).where("erased > 0").isEmpty() and _files(log) == files


@pytest.mark.parametrize("most_sent", [erasure.MOST_SENT, 0])
def test_erasure_shuffles_whole_rows_only_for_very_many_people(spark, scratch, monkeypatch, most_sent):
    # Made-up visitors: one in ten signs in, as a user who is erased.
    rows = spark.range(600).select(
        F.expr("date'2026-03-01' + cast(id % 3 as int)").alias("event_date"), F.format_string("key%05d", "id").alias("create_time"),
        F.concat(F.lit("v"), F.col("id") % 60).alias("id"), F.when(F.col("id") % 600 < 6, F.lit("u7")).alias("uid"), F.lit("page").alias("dl"),
    )
    log = f"{scratch}/log"
    rows.write.partitionBy("event_date").parquet(log)
    plans, replace = [], erasure.replace_days

    def watched(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace(df, *args, **options)

    monkeypatch.setattr(erasure, "replace_days", watched)
    monkeypatch.setattr(erasure, "MOST_SENT", most_sent, raising=False)
    state = erasure.erase_visitors(spark, log, spark.createDataFrame([("u7",)], "uid string")).collect()
    assert ["Exchange hashpartitioning" in p for p in plans] == [most_sent == 0]
    assert sorted(tuple(r) for r in state) == [(dt.date(2026, 3, d), 200, 20, 18, 0) for d in (1, 2, 3)]
    assert spark.read.parquet(log).where("dl is null").count() == 60
