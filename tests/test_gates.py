"""Schema checks, the event-time gate, the type filter and source names."""

import pytest
from pyspark.sql import functions as F

from adtally.operators import events as ev
from adtally.operators.facts import build_hourly_facts


def _tracking(spark, rows):
    schema = "event_date date, create_time string, job_id long, ts string, custom_track string, bid float, " \
             "campaign_id int, group_id int, publisher_id int"
    return spark.createDataFrame(rows, schema)


GOOD = "c1b0a8e2-1880-11f1-8000-000000000001"


def test_schema_check_names_stage_and_columns(spark):
    df = spark.createDataFrame([(1, "x")], "job_id long, ts string")
    with pytest.raises(ev.SchemaCheckError) as err:
        ev.project_base_event(df, stage="load")
    msg = str(err.value)
    assert msg.startswith("[load]")
    assert "['bid', 'campaign_id', 'create_time', 'custom_track', 'group_id', 'publisher_id']" in msg
    assert "['job_id', 'ts']" in msg


def test_gate_counts_and_verdict(spark):
    import datetime as dt

    day = dt.date(2026, 3, 5)
    rows = [(day, GOOD, 1, None, "click", 1.0, 1, 1, 1)] * 9 + [(day, "bad", 1, None, "alive", 1.0, 1, 1, 1)]
    timed = ev.with_event_time(_tracking(spark, rows))
    row = ev.event_time_gate(timed, 0.1).first()
    assert (row.total, row.invalid, row.passed) == (10, 1, True)
    assert ev.event_time_gate(timed, 0.05).first().passed is False
    empty = ev.event_time_gate(timed.where(F.lit(False)), 0.5).first()
    assert empty.total == 0 and empty.passed is False


def test_fact_build_fails_on_too_many_bad_times(spark):
    import datetime as dt

    day = dt.date(2026, 3, 5)
    rows = [(day, GOOD, 1, None, "click", 1.0, 1, 1, 1), (day, "0", 1, None, "click", 1.0, 1, 1, 1)]
    job = spark.createDataFrame([(1, 7, 1, 1)], "id long, company_id int, campaign_id int, group_id int")
    with pytest.raises(ev.QualityGateError, match="1 of 2 rows"):
        build_hourly_facts(_tracking(spark, rows), job, ratio=0.1)
    with pytest.raises(ev.QualityGateError, match="empty"):
        build_hourly_facts(_tracking(spark, rows).where(F.lit(False)), job)


def test_type_filter_is_exact(spark):
    import datetime as dt

    day = dt.date(2026, 3, 5)
    kinds = ["click", "Click", " click", "click ", "", None, "conversion", "alive"]
    rows = [(day, GOOD, 1, None, k, 1.0, 1, 1, 1) for k in kinds]
    df = _tracking(spark, rows)
    assert sorted(r[0] for r in ev.filter_event_types(df).select("custom_track").collect()) == ["click", "conversion"]
    audit = ev.event_type_audit(df).first()
    assert (audit.total_rows, audit.kept_rows, audit.dropped_rows) == (8, 2, 6)


def test_copies_of_a_key_keep_a_fixed_row(spark):
    import datetime as dt

    day = dt.date(2026, 3, 5)
    rows = [
        (day, GOOD, 2, "2026-03-05 10:00:00.000", "click", 1.0, 1, 1, 1),
        (day, GOOD, 1, "2026-03-05 10:00:00.000", "click", 1.0, 1, 1, 1),
        (day, GOOD, 1, None, "click", 1.0, 1, 1, 1),
        (day, None, 1, None, "click", 1.0, 1, 1, 1),
    ]
    for parts in (1, 3):
        df = _tracking(spark, rows).repartition(parts)
        out = ev.dedupe_events(df).collect()
        assert len(out) == 1 and out[0].job_id == 1 and out[0].ts is not None
