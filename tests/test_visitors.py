"""Suggestions and channel credit against brute force and reference SQL."""

import itertools
import random

import pytest

from adtally.operators import attribution, suggestions


def test_suggestions_with_busy_visitors_equal_brute_force(spark):
    draw = random.Random(4)
    visits = {(f"v{v}", job) for v in range(60) for job in draw.sample(range(80), draw.choice([1, 2, 5, 40]))}
    visits |= {("everyone", job) for job in range(80)} | {(f"hot{v}", 7) for v in range(200)}  # a crawler and a very popular job
    people = {job: {v for v, j in visits if j == job} for job in range(80)}
    status = {job: draw.choice([0, 1, 1, 2]) for job in range(70)}  # ten jobs are unknown
    want = []
    for a in people:
        scored = [
            (-len(people[a] & people[b]) / len(people[a] | people[b]), b, len(people[a] & people[b]))
            for b in people
            if b != a and status.get(b) == 1 and people[a] & people[b]
        ]
        want += [(a, rank, b, shared, -score) for rank, (score, b, shared) in enumerate(sorted(scored)[:10], 1)]
    table = spark.createDataFrame(sorted(visits), "id string, job_id long")
    job = spark.createDataFrame(list(status.items()), "id long, status int")
    for busy_from, block_jobs in itertools.product((2, 6, 1000), (9, 100)):
        found = suggestions.also_clicked_jobs(table, job, busy_from=busy_from, block_jobs=block_jobs)
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert suggestions.also_clicked_jobs(table.limit(0), job).collect() == []


def test_credit_of_a_visitor_with_very_many_clicks(spark):
    schema = "custom_track string, id string, job_id long, publisher_id int, bid float, event_time timestamp_ntz"
    many = spark.range(100_000).selectExpr(
        "if(id % 10 = 9, 'conversion', 'click')", "'v'", "1L", "cast(id % 4 as int)", "0.5f", "timestamp_ntz'2026-03-01' + make_dt_interval(0, 0, 0, id)"
    )
    few = spark.sql(
        "select 'click', null, 1L, null, null, timestamp_ntz'2026-03-01'"
        " union all select 'conversion', null, 1L, 0, 1f, timestamp_ntz'2026-03-02'"
        " union all select 'conversion', 'v', 2L, 0, 1f, timestamp_ntz'2026-03-02'"
    )
    events = many.union(few).toDF(*[c.split()[0] for c in schema.split(", ")])
    found = {r.publisher_id: r for r in attribution.channel_credit(events).collect()}
    assert sum(r.credited for r in found.values()) == pytest.approx(10_000)
    assert all(found[p].credited == pytest.approx(2_500) for p in range(4))
    assert (found[None].clicks, found[None].spend, found[None].credited, found[None].cost_per_application) == (1, 0, 0.0, None)
