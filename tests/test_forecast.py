"""The spend forecast against a brute-force numpy fit on rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.functions.timestamps import to_micros
from adtally.functions.timeuuid import time_uuid_key
from adtally.operators import forecast as fc
from adtally.plans import report_runs
from adtally.tables import TableDir

AS_OF = dt.date(2026, 4, 30)


def _history():
    rng = np.random.default_rng(5)
    rows = []
    for day in range(60):
        d = AS_OF - dt.timedelta(days=59 - day)
        # campaign 1: trend plus a weekend bump; campaign 2: sparse, with gaps
        rows.append((1, d, float(round(10 + 0.3 * day + (4 if d.weekday() >= 5 else 0) + rng.normal(), 4))))
        if day % 3 == 0 and day > 40:
            rows.append((2, d, float(round(2 + rng.random(), 4))))
    # a repeated (campaign, day) pair sums; a campaign that starts on the as-of day
    rows.append((2, AS_OF - dt.timedelta(days=1), 1.5))
    rows.append((3, AS_OF, 7.0))
    return rows


def _brute(rows, horizon, window):
    out = {}
    for c in sorted({r[0] for r in rows}):
        first = min(r[1] for r in rows if r[0] == c)
        spend = {}
        for cc, d, s in rows:
            if cc == c:
                spend[d] = spend.get(d, 0.0) + s
        days = [first + dt.timedelta(days=i) for i in range((AS_OF - first).days + 1)]
        days = [d for d in days if d > AS_OF - dt.timedelta(days=window)]
        y = np.array([spend.get(d, 0.0) for d in days])
        x = np.array([(d - AS_OF).days for d in days], dtype=float)
        dow = [d.isoweekday() % 7 + 1 for d in days]
        effect = {k: y[[i for i, w in enumerate(dow) if w == k]].mean() - y.mean() for k in set(dow)}
        adj = y - np.array([effect[w] for w in dow])
        b = np.polyfit(x, adj, 1)[0] if len(x) > 1 else 0.0
        a = adj.mean() - b * x.mean()
        for h in range(1, horizon + 1):
            d = AS_OF + dt.timedelta(days=h)
            out[(c, d)] = max(a + b * h + effect.get(d.isoweekday() % 7 + 1, 0.0), 0.0)
    return out


def test_forecast_matches_brute_force(spark):
    rows = _history()
    df = spark.createDataFrame(rows, "campaign_id int, day date, spend double")
    filled = fc.fill_days(df.selectExpr("campaign_id", "day", "CAST(spend AS DECIMAL(28,4)) AS spend"), AS_OF)
    got = fc.forecast_spend(filled, AS_OF, horizon=7, window_days=28).collect()
    want = _brute(rows, 7, 28)
    assert len(got) == len(want)
    for r in got:
        assert r.forecast_spend == pytest.approx(want[(r.campaign_id, r.forecast_date)], abs=1e-3)
        assert r.lower_spend <= r.forecast_spend <= r.upper_spend


def test_history_prefers_rebuilt_days(spark):
    legacy = spark.createDataFrame(
        [(1, dt.date(2026, 2, 27), 5.0), (1, dt.date(2026, 3, 1), 99.0)], "campaign_id int, day date, spend double"
    ).selectExpr("campaign_id", "day", "CAST(spend AS DECIMAL(28,4)) AS spend")
    recent = spark.createDataFrame([(1, dt.date(2026, 3, 1), 3.0)], "campaign_id int, day date, spend double") \
        .selectExpr("campaign_id", "day", "CAST(spend AS DECIMAL(28,4)) AS spend")
    got = sorted((r.day, float(r.spend)) for r in fc.daily_spend_history(legacy, recent, dt.date(2026, 3, 1)).collect())
    assert got == [(dt.date(2026, 2, 27), 5.0), (dt.date(2026, 3, 1), 3.0)]


def test_stray_keys_change_no_forecast(spark, data_root, scratch):
    t = TableDir(spark, f"{data_root}/sf0.001")
    want = report_runs.forecast_campaign_spend(spark, f"{data_root}/sf0.001")
    t.fact_history.write.parquet(f"{scratch}/fact_history.parquet")
    click = t.tracking.where("custom_track = 'click' and campaign_id is not null and bid > 0").limit(1)
    strays = [click.withColumn("create_time", time_uuid_key(F.lit(to_micros(day)), F.lit(1))) for day in ("1990-01-01", "2100-01-01")]
    t.tracking.union(strays[0]).union(strays[1]).write.parquet(f"{scratch}/tracking.parquet")
    got = report_runs.forecast_campaign_spend(spark, scratch)
    assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
