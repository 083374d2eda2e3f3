"""Reports on small rows built here, odd rows included."""

import pytest

from adtally.operators.reports import publisher_country_spend


def test_publisher_country_spend_keeps_the_whole_spend(spark):
    facts = spark.createDataFrame(
        [(1, 10, 5.0), (1, 2, 1.0), (2, 4, 2.0), (3, 1, None), (4, 3, 3.0), (None, 1, 0.5)],
        "publisher_id int, clicks bigint, spend_hour double",
    )
    publishers = spark.createDataFrame(
        [(1, "VN, TH,VN,", None), (2, None, None), (3, "", None), (5, "SG", None)],
        "id int, countries string, data_sharing string",
    )
    rows = publisher_country_spend(facts, publishers).collect()
    got = {(r.publisher_id, r.country): (r.countries_targeted, r.clicks, r.spend, r.spend_share) for r in rows}
    assert got == {
        (1, "VN"): (2, 12, 6.0, 3.0),
        (1, "TH"): (2, 12, 6.0, 3.0),
        (2, None): (0, 4, 2.0, 2.0),
        (3, None): (0, 1, 0.0, 0.0),
        (4, None): (0, 3, 3.0, 3.0),  # not in the publisher master
        (None, None): (0, 1, 0.5, 0.5),
    }
    assert sum(r.spend_share for r in rows) == pytest.approx(11.5)
