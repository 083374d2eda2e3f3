"""The synthetic event generator: sizes, mix, determinism and valid ids."""

import math

import pytest
from pyspark.sql import functions as F

from adtally.functions.timestamps import to_micros
from adtally.functions.timeuuid import uuid_unix_micros
from adtally.operators import synthetic
from adtally.session import ensure_checkpoint_dir

START, END = "2026-03-01 00:00:00", "2026-03-08 00:00:00"


@pytest.fixture(scope="module")
def dims(spark):
    ensure_checkpoint_dir(spark)
    job = spark.createDataFrame(
        [(i, 100 + i % 3, 10 + i % 4, None if i % 5 == 0 else i % 7) for i in range(1, 41)],
        "id long, company_id int, campaign_id int, group_id int",
    )
    # Publisher ids with a gap and a repeated id.
    pubs = spark.createDataFrame([(1,), (2,), (5,), (5,), (9,), (None,)], "id int")
    return job, pubs


def test_mix_within_four_standard_errors(spark, dims):
    job, pubs = dims
    n = 20000
    ev = synthetic.synthesize_events(spark, job, pubs, n, 7, START, END).cache()
    assert ev.count() == n
    assert ev.select("create_time").distinct().count() == n
    shares = {"click": 0.7, "conversion": 0.1, "qualified": 0.1, "unqualified": 0.1}
    counts = dict(ev.groupBy("custom_track").count().collect())
    for kind, p in shares.items():
        assert abs(counts.get(kind, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)), kind
    ones = ev.where(F.col("bid") == 1).count()
    assert abs(ones - n / 2) <= 4 * math.sqrt(n / 4)
    per_job = [r[1] for r in ev.groupBy("job_id").count().collect()]
    p = 1 / 40
    assert len(per_job) == 40
    assert all(abs(c - n * p) <= 4 * math.sqrt(n * p * (1 - p)) for c in per_job)
    assert {r[0] for r in ev.select("publisher_id").distinct().collect()} == {1, 2, 5, 9}


def test_rows_follow_the_dimensions_and_window(spark, dims):
    job, pubs = dims
    ev = synthetic.synthesize_events(spark, job, pubs, 3000, 3, START, END)
    dim = job.select(
        F.col("id").alias("job_id"), F.col("campaign_id").alias("job_campaign"), F.col("group_id").alias("job_group")
    )
    checks = ev.join(dim, "job_id").select(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("campaign_id") != F.col("job_campaign")).alias("bad_campaign"),
        F.count_if(F.col("group_id") != F.coalesce("job_group", F.lit(0))).alias("bad_group"),
    ).first()
    assert checks.rows == 3000 and checks.bad_campaign == 0 and checks.bad_group == 0
    t = uuid_unix_micros("create_time")
    bounds = ev.select(F.min(t), F.max(t), F.count_if(F.col("event_date") != F.to_date(F.timestamp_micros(t)))).first()
    assert to_micros(START) <= bounds[0] and bounds[1] < to_micros(END) and bounds[2] == 0


def test_same_seed_same_rows_whatever_the_partitioning(spark, dims, monkeypatch):
    job, pubs = dims
    a = synthetic.synthesize_events(spark, job, pubs, 5000, 11, START, END)
    monkeypatch.setattr(synthetic, "ROWS_PER_PARTITION", 700)
    b = synthetic.synthesize_events(spark, job.repartition(5), pubs.repartition(3), 5000, 11, START, END)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic.synthesize_events(spark, job, pubs, 5000, 12, START, END)
    assert a.exceptAll(c).count() > 0


def test_no_jobs_fails(spark, dims):
    job, pubs = dims
    with pytest.raises(ValueError, match="no rows"):
        synthetic.synthesize_events(spark, job.limit(0), pubs, 10, 1, START, END)


def test_numbering_is_dense_and_ordered(spark):
    ensure_checkpoint_dir(spark)
    df = spark.createDataFrame([(x,) for x in (50, 3, 17, 8, 99, 1, 42)], "v int").repartition(3)
    numbered, n = synthetic.number_rows(df, ["v"], "no")
    assert n == 7
    assert [r.v for r in numbered.orderBy("no").collect()] == [1, 3, 8, 17, 42, 50, 99]
    assert sorted(r.no for r in numbered.collect()) == list(range(7))
