"""Estimates stay within their error of the exact results."""

import bisect
import math

import pytest

from adtally.operators.facts import HOURLY_FACTS_AHEAD_SQL, KEPT_EVENTS_SQL
from adtally.plans import fact_runs, report_runs

from oracle import assert_same_rows, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_visitor_estimates_are_near_the_exact_counts(spark, data_root, name):
    path = f"{data_root}/{name}"
    exact = {r.campaign_id: r for r in report_runs.unique_visitors_per_campaign(spark, path).collect()}
    got = {r.campaign_id: r for r in report_runs.approx_unique_visitors_per_campaign(spark, path).collect()}
    assert got.keys() == exact.keys()
    for campaign, row in got.items():
        visitors = exact[campaign].visitors
        assert row.clicks == exact[campaign].clicks
        assert abs(row.visitors_estimate - visitors) <= (2 if visitors < 40 else 0.05 * visitors)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bid_quantiles_have_nearly_the_exact_rank(spark, data_root, name):
    path = f"{data_root}/{name}"
    bids = {}
    clicks = f"SELECT publisher_id, bid::DECIMAL(18,4)::DOUBLE FROM ({KEPT_EVENTS_SQL}) WHERE custom_track = 'click' AND bid IS NOT NULL"
    for publisher, bid in duck(path).execute(f"{clicks} ORDER BY 2").fetchall():
        bids.setdefault(publisher, []).append(bid)
    found = {r.publisher_id: r for r in report_runs.approx_bid_quantiles_per_publisher(spark, path).collect()}
    assert found.keys() == bids.keys()
    for publisher, own in bids.items():
        row = found[publisher]
        assert abs(row.clicks - len(own)) <= (0 if name != "odd" else 2)  # copies of a key may differ there
        for share, bid in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank, slack = math.ceil(share * len(own)), 0.01 * len(own) + (name == "odd")
            assert bisect.bisect_left(own, bid) + 1 - slack <= rank <= bisect.bisect_right(own, bid) + slack


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_facts_on_local_days(spark, data_root, name):
    path = f"{data_root}/{name}"
    assert_same_rows(fact_runs.hourly_facts_in_zone(spark, path, "Asia/Ho_Chi_Minh"), duck(path), HOURLY_FACTS_AHEAD_SQL)
