"""Every job that has reference SQL returns the rows DuckDB computes.

Runs on the small tables and on the odd copy (nulls, repeated rows and
repeated keys).
"""

import pytest

from adtally.operators import applications
from adtally.plans import  io_runs

from oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


def test_full_load_matches_reference_sql(spark, data_root):
    path = f"{data_root}/sf0.001"
    assert_same_rows(io_runs.full_load(spark, path), duck(path), io_runs.FULL_LOAD_SQL)


def test_full_load_refuses_too_many_bad_keys(spark, data_root):
    from adtally.operators.events import QualityGateError

    # The odd copy has about 2% undecodable keys, over the 1% allowed here.
    with pytest.raises(QualityGateError, match="event-time gate failed"):
        io_runs.full_load(spark, f"{data_root}/odd", ratio=0.01)
    rows = io_runs.full_load(spark, f"{data_root}/odd", ratio=0.05)
    assert_same_rows(rows, duck(f"{data_root}/odd"), io_runs.FULL_LOAD_SQL)
