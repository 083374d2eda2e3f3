"""Streaming jobs on event files built here, with a stop and a restart."""

import datetime as dt
import random
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from adtally.operators.events import quarantine_bad_events
from adtally.operators.facts import build_hourly_facts
from adtally.schemas import FACT_COLUMNS, TRACKING_SCHEMA
from adtally.streaming import jobs as sj

BASE = dt.datetime(2026, 3, 1)
NOW = "2026-05-01 00:00:00"


def _key(t: dt.datetime, node: int) -> str:
    micros = int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1000000 + t.microsecond
    ticks = micros * 10 + 0x01B21DD213814000
    return str(uuid.UUID(fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000,
                                 0x80, 0, node)))


def _row(t, node, kind="click", job=1, bid=0.5, key=None):
    values = {f.name: None for f in TRACKING_SCHEMA.fields}
    values.update(
        event_date=t.date(), create_time=key or _key(t, node), bid=bid, campaign_id=10 + job % 2, custom_track=kind,
        group_id=job % 3, job_id=job, publisher_id=1 + node % 4, ts=t.strftime("%Y-%m-%d %H:%M:%S.000"),
    )
    return tuple(values[f.name] for f in TRACKING_SCHEMA.fields)


def _batches():
    """Three arrival batches over ten days: re-sends, late rows and bad rows."""
    rng = random.Random(3)
    kinds = ["click"] * 7 + ["conversion", "qualified", "unqualified", "alive", "Click", None]
    batches, node = [], 0
    for b in range(3):
        rows = []
        for _ in range(150):
            node += 1
            t = BASE + dt.timedelta(days=b * 3 + rng.random() * 3, microseconds=rng.randrange(10**6))
            row = _row(t, node, rng.choice(kinds), rng.randrange(1, 6), rng.choice([0.25, 1.0, None, 0.0]))
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)  # re-sent in full
        late = BASE + dt.timedelta(days=b * 3 - 1, hours=5)
        if b:
            rows.append(_row(late, 10_000 + b))  # one day late: still counted
        # Made-up broken keys for the test.
        rows.append(_row(BASE + dt.timedelta(days=b * 3), 20_000 + b, key="not-a-uuid"))
        rows.append(_row(BASE + dt.timedelta(days=b * 3), 30_000 + b, key=None))
        batches.append(rows)
    return batches


def _feed(spark, folder, rows):
    spark.createDataFrame(rows, TRACKING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run_with_restart(spark, scratch, start):
    src = f"{scratch}/source"
    batches = _batches()
    _feed(spark, src, batches[0])
    sj.run_available_now(lambda trig: start(sj.read_tracking_stream(spark, src, max_files_per_trigger=1), trig))
    for rows in batches[1:]:
        _feed(spark, src, rows)
    sj.run_available_now(lambda trig: start(sj.read_tracking_stream(spark, src, max_files_per_trigger=1), trig))
    return spark.createDataFrame([r for rows in batches for r in rows], TRACKING_SCHEMA)


def test_hourly_stream_equals_batch_for_final_hours(spark, scratch):
    job = spark.createDataFrame([(i, 100 + i, 10 + i % 2, i % 3) for i in range(1, 5)],
                                "id long, company_id int, campaign_id int, group_id int")
    sink, cp = f"{scratch}/facts", f"{scratch}/cp"
    every = _run_with_restart(
        spark, scratch, lambda s, trig: sj.start_hourly_metrics(s, job, sink, cp, "4 days", NOW, trig)
    )
    streamed = spark.read.parquet(sink).select(*FACT_COLUMNS)
    batch = build_hourly_facts(every, job, ratio=0.5, now=NOW)
    latest = every.select(F.max(F.expr("timestamp_micros(0)"))).first()
    from adtally.functions.timeuuid import uuid_event_time

    limit = every.select(F.max(uuid_event_time("create_time"))).first()[0] - dt.timedelta(days=4)
    final = F.to_timestamp(F.col("dates")) + F.make_dt_interval(F.lit(0), F.col("hours") + 1) <= F.lit(limit)
    assert latest is not None and streamed.count() > 0
    assert streamed.where(~final).count() == 0
    assert streamed.exceptAll(batch.where(final)).count() == 0
    assert batch.where(final).exceptAll(streamed).count() == 0


def test_stream_state_has_no_more_partitions_than_cores(spark, scratch):
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, cores + 3)
    try:
        _feed(spark, f"{scratch}/source", _batches()[0])
        stream = sj.read_tracking_stream(spark, f"{scratch}/source")
        sj.run_available_now(lambda trig: sj.start_daily_campaign_spend(stream, f"{scratch}/spend", f"{scratch}/a", trigger=trig))
        sj.run_available_now(lambda trig: sj.start_event_type_counts(stream, f"{scratch}/counts", f"{scratch}/b", trig))
        assert spark.conf.get(key) == str(cores + 3)
    finally:
        spark.conf.set(key, before)
    for checkpoint in "ab":
        assert sum(p.name.isdigit() for p in Path(scratch, checkpoint, "state", "0").iterdir()) == cores


def test_quarantine_stream_lands_each_row_once(spark, scratch):
    clean, bad, cp = f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/cp"
    every = _run_with_restart(spark, scratch, lambda s, trig: sj.start_quarantine(s, clean, bad, cp, trigger=trig))
    cols = [f.name for f in TRACKING_SCHEMA.fields]
    got_bad = spark.read.parquet(bad).select(*cols, "reason")
    got_clean = spark.read.parquet(clean).select(*cols)
    want_bad = quarantine_bad_events(every)
    assert got_bad.exceptAll(want_bad).count() == 0 and want_bad.exceptAll(got_bad).count() == 0
    assert got_clean.unionByName(got_bad.drop("reason")).exceptAll(every).count() == 0
    assert got_clean.count() + got_bad.count() == every.count()


def test_event_type_counts_stream(spark, scratch):
    table, cp = f"{scratch}/counts", f"{scratch}/cp"
    every = _run_with_restart(spark, scratch, lambda s, trig: sj.start_event_type_counts(s, table, cp, trig))
    got = spark.read.parquet(table)
    want = every.groupBy("event_date", "custom_track").agg(F.count(F.lit(1)).alias("events"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_stream_stores_each_key_once(spark, scratch):
    table, cp = f"{scratch}/events", f"{scratch}/cp"
    every = _run_with_restart(spark, scratch, lambda s, trig: sj.start_tracking_ingest(s, table, cp, trigger=trig))
    stored = spark.read.parquet(table)
    keys = every.where(F.col("create_time").isNotNull()).select("event_date", "create_time").distinct()
    assert stored.count() == keys.count()
    assert stored.select("event_date", "create_time").exceptAll(keys).count() == 0


def test_state_on_disk_looks_no_key_up_only_to_count_it(spark, scratch):
    events = spark.createDataFrame([("2026-03-01", "click")] * 3, "event_date string, custom_track string")
    events.withColumn("event_date", F.col("event_date").cast("date")).write.parquet(f"{scratch}/log")
    sj.keep_state_on_disk(spark)
    query = sj.start_event_type_counts(
        sj.read_tracking_stream(spark, f"{scratch}/log"), f"{scratch}/counts", f"{scratch}/checkpoint", {"availableNow": True}
    )
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, 0)
    assert [r["events"] for r in spark.read.parquet(f"{scratch}/counts").collect()] == [3]
