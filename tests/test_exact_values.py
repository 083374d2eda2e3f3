"""Money, mean bids and keys at the values where rounding or matching can slip."""

import pytest
from pyspark.sql import functions as F

from adtally.functions.measures import fact_measures
from adtally.functions.timeuuid import uuid_unix_micros
from adtally.operators import reports
from adtally.operators.events import QualityGateError
from adtally.plans import fact_runs


def test_tenths_add_up_exactly(spark):
    rows = [(1, 1, 2, 0.1), (1, 1, 2, 0.2), (1, 2, 1, 0.3)]
    facts = spark.createDataFrame(rows, "campaign_id int, group_id int, job_id long, spend_hour double")
    top = reports.top_jobs_by_spend_per_campaign(facts).orderBy("rank").collect()
    assert [(r["rank"], r.job_id) for r in top] == [(1, 1), (2, 2)]
    groups = spark.createDataFrame([(1, 1, 1, 0.3)], "id int, company_id int, campaign_id int, budget_group double")
    assert reports.group_budget_utilization(facts, groups).first().over_budget is False


def test_mean_bid_just_under_half_a_cent(spark):
    clicks = spark.range(30_008).select(
        F.lit("click").alias("custom_track"), F.when(F.col("id") < 15_005, 0.12).otherwise(0.13).alias("bid")
    )
    assert float(clicks.agg(*fact_measures()).first().bid_set) == 0.12


def test_key_with_a_line_break_has_no_time(spark):
    key = "2b1f1000-2499-11f1-8000-000000000001"
    df = spark.createDataFrame([(key,), (key + "\n",), (key.replace("-", "") + "\n",)], "k string")
    assert [r[0] is None for r in df.select(uuid_unix_micros("k")).collect()] == [False, True, True]


def test_gate_raises_and_audit_warns(spark, data_root, caplog):
    folder = f"{data_root}/sf0.001"
    with pytest.raises(QualityGateError, match="event_time_gate"):
        fact_runs.event_time_gate(spark, folder, ratio=0.0)
    fact_runs.event_type_audit(spark, folder)
    assert any("dropped" in r.getMessage() for r in caplog.records)
