"""Run reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = [
    "tracking", "job", "application", "fact_history", "events_metadata",
    "master_publisher", "company", "ad_group", "group_daily_budget", "visitor_location",
]


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def assert_same_rows(spark_df, con, sql):
    """Rows of a Spark result equal those of the SQL, as multisets."""
    cols = spark_df.columns
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    assert [c.lower() for c in cols] == [c.lower() for c in want_cols]
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    assert got == want, f"only in Spark: {only_got}; only in SQL: {only_want}"
