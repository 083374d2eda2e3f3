"""Application reports on small rows built here, odd rows included."""

import pytest

from adtally.operators.applications import application_stage_by_publisher


def test_application_stage_by_publisher_counts_people_once(spark):
    # Made-up applicants for the test: one person with cased and padded
    # e-mail variants, a blank and a missing e-mail, a NULL stage and a NULL
    # publisher.
    rows = [
        (1, 0, 0, 80, "a@x.io"),
        (1, 0, 1, None, "  A@X.io"),
        (1, 0, 0, 60, "A@x.IO "),
        (1, 0, 0, 40, ""),
        (1, 2, 1, 90, None),
        (1, None, 0, 10, "b@x.io"),
        (None, 0, 0, 50, "c@x.io"),
    ]
    app = spark.createDataFrame(
        rows, "publisher_id int, status int, is_rejected int, score int, email string"
    )
    got = {
        (r.publisher_id, r.stage): (r.applications, r.applicants, r.rejected, r.mean_score, r.stage_share)
        for r in application_stage_by_publisher(app).collect()
    }
    assert got == {
        (1, 0): (4, 1, 1, 60.0, pytest.approx(4 / 6)),
        (1, 2): (1, 0, 1, 90.0, pytest.approx(1 / 6)),
        (1, None): (1, 1, 0, 10.0, pytest.approx(1 / 6)),
        (None, 0): (1, 1, 0, 50.0, 1.0),
    }
