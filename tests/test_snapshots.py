"""The change between two fact snapshots built here."""

from adtally.operators.snapshots import hourly_fact_delta

SCHEMA = (
    "dates string, hours int, job_id long, publisher_id int, campaign_id int, group_id int, clicks long,"
    " conversion long, qualified_application long, disqualified_application long, spend_hour double"
)


def _facts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("to_date(dates) AS dates", "* EXCEPT (dates)")


def test_added_removed_changed_and_swapped(spark):
    key = lambda job, group=None: ("2026-03-01", 5, job, 1, 10, group)
    before = _facts(spark, [
        (*key(1), 1, 0, 0, 0, 0.1), (*key(1), 1, 0, 0, 0, 0.2),  # a repeated key is summed
        (*key(2), 3, 1, 0, 0, 1.5),
        (*key(3), None, None, None, None, None),
        (*key(5), 4, 0, 0, 0, 2.0),
    ])
    after = _facts(spark, [
        (*key(1), 2, 0, 0, 0, 0.3),
        (*key(2), 2, 1, 1, 0, 1.5),
        (*key(4, 7), None, None, None, None, None),
        (*key(5), 4, 0, 0, 0, 2.0),
    ])
    found = {r["job_id"]: r for r in hourly_fact_delta(before, after).collect()}
    assert {job: r["change"] for job, r in found.items()} == {2: "changed", 3: "removed", 4: "added"}
    assert (found[2]["clicks_delta"], found[2]["qualified_application_delta"], found[2]["spend_delta"]) == (-1, 1, 0)
    back = {r["job_id"]: r for r in hourly_fact_delta(after, before).collect()}
    assert {job: r["change"] for job, r in back.items()} == {2: "changed", 3: "added", 4: "removed"}
    assert back[2]["clicks_delta"] == 1
    assert hourly_fact_delta(before, before).count() == 0
