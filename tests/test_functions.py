"""Column functions on small rows built here, odd rows included."""

import datetime as dt
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtally.functions.timestamps import parse_client_ts, to_micros
from adtally.functions.timeuuid import time_uuid_key, uuid_event_time, uuid_unix_micros

EPOCH = dt.datetime(1970, 1, 1)


def v1_key(micros: int, node: int, clock_seq: int = 0x2345) -> str:
    """A version-1 key built with Python's uuid module (100 ns ticks)."""
    ticks = micros * 10 + 0x01B21DD213814000
    return str(
        uuid.UUID(
            fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000,
                    0x80 | (clock_seq >> 8) & 0x3F, clock_seq & 0xFF, node),
        )
    )


def test_decode_matches_python_uuid(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        micros = rng.randrange(0, 4_000_000_000_000_000)
        key = v1_key(micros, rng.randrange(1 << 48), rng.randrange(1 << 14))
        rows.append((key, micros))
    df = spark.createDataFrame(rows, "k string, micros long")
    got = df.select("micros", uuid_unix_micros("k").alias("decoded")).collect()
    assert all(r.micros == r.decoded for r in got)


def test_hyphenated_fast_path_agrees_with_normalised_decode(spark):
    """Keys cut by position and keys normalised first decode alike."""
    rng = random.Random(11)
    rows = []
    for _ in range(200):
        key = v1_key(rng.randrange(0, 4_000_000_000_000_000), rng.randrange(1 << 48), rng.randrange(1 << 14))
        bent = rng.choice([key, key.upper(), key[:19] + rng.choice("0c7f") + key[20:], key[:14] + "4" + key[15:]])
        rows.append((bent,))
    df = spark.createDataFrame(rows, "k string")
    both = df.select(
        uuid_unix_micros("k").alias("plain"),
        uuid_unix_micros(F.concat(F.lit("{"), F.col("k"), F.lit("}"))).alias("braced"),
    ).collect()
    assert all(r.plain == r.braced for r in both)
    assert any(r.plain is None for r in both) and any(r.plain is not None for r in both)


def test_dirty_but_valid_and_invalid_keys(spark):
    key = v1_key(to_micros("2026-03-05 10:20:30.123456"), 0xABCDEF)
    hexkey = key.replace("-", "")
    # Made-up keys for the test: the same key written in accepted forms, then broken ones.
    valid = [key, key.upper(), "{" + key + "}", "urn:uuid:" + key, hexkey]
    invalid = [
        str(uuid.UUID(int=uuid.UUID(key).int & ~(0xF << 76) | (4 << 76))),  # version 4
        key[:14] + "1" + key[15:19] + "-c" + key[21:],  # wrong variant
        key[:-2],  # truncated
        "not-a-uuid",
        "",
        "0",
        None,
    ]
    df = spark.createDataFrame([(k,) for k in valid + invalid], "k string")
    got = [r[0] for r in df.select(uuid_event_time("k")).collect()]
    want = dt.datetime(2026, 3, 5, 10, 20, 30, 123000)
    assert got[: len(valid)] == [want] * len(valid)
    assert got[len(valid):] == [None] * len(invalid)


def test_encode_round_trips_and_lower_bound(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(0, 3_000_000_000_000_000), i) for i in range(200)]
    df = spark.createDataFrame(rows, "micros long, node long")
    out = df.select(
        "micros",
        "node",
        time_uuid_key(F.col("micros"), F.col("node")).alias("key"),
        time_uuid_key(F.col("micros"), lower_bound=True).alias("low"),
    ).collect()
    for r in out:
        u = uuid.UUID(r.key)
        assert u.version == 1 and u.variant == uuid.RFC_4122
        assert (u.time - 0x01B21DD213814000) // 10 == r.micros
        assert u.node == r.node
        assert r.low.endswith("-0000-000000000000")
    decoded = df.select(uuid_unix_micros(time_uuid_key(F.col("micros"), F.col("node")))).collect()
    assert [d[0] for d in decoded] == [r[0] for r in rows]


@pytest.mark.parametrize(
    "text, want",
    [
        ("2026-03-05 10:20:30.123", dt.datetime(2026, 3, 5, 10, 20, 30, 123000)),
        ("2026-03-05 10:20:30.123456", dt.datetime(2026, 3, 5, 10, 20, 30, 123000)),
        ("2026-03-05 10:20:30", dt.datetime(2026, 3, 5, 10, 20, 30)),
        ("2026-03-05 10:20:30.", dt.datetime(2026, 3, 5, 10, 20, 30)),
        ("2026-03-05 10:20:30.5", dt.datetime(2026, 3, 5, 10, 20, 30, 500000)),
        ("2026-03-05T10:20:30.123Z", None),
        ("NaN", None),
        ("0000-00-00 00:00:00", None),
        ("13/03/2026 10:22", None),
        ("", dt.datetime(1970, 1, 1)),
        (None, dt.datetime(1970, 1, 1)),
    ],
)
def test_client_timestamp_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "ts string")
    assert df.select(parse_client_ts("ts", "1970-01-01 00:00:00")).first()[0] == want


def test_fact_measures_edge_cases(spark):
    from adtally.operators.facts import rollup_events

    t = dt.datetime(2026, 3, 5, 10, 0, 0)
    rows = [
        # job 1: priced clicks, a zero bid, a click without bid, and one of each application type
        (t, 1, "click", 0.105), (t, 1, "click", 0.0), (t, 1, "click", None),
        (t, 1, "conversion", 9.0), (t, 1, "qualified", 1.0), (t, 1, "unqualified", 1.0),
        # job 2: no clicks at all -> spend 0, bid_set NULL
        (t, 2, "conversion", 1.0),
        # job 3: only clicks without bid -> spend NULL
        (t, 3, "click", None), (t, 3, "click", None),
        # job 4: half-up rounding of the mean bid (0.125 -> 0.13)
        (t, 4, "click", 0.12), (t, 4, "click", 0.13),
    ]
    df = spark.createDataFrame(rows, "event_time timestamp, job_id long, custom_track string, bid float")
    df = df.withColumns({"publisher_id": F.lit(1), "campaign_id": F.lit(1), "group_id": F.lit(None).cast("int")})
    got = {r.job_id: r for r in rollup_events(df).collect()}
    assert got[1].clicks == 3 and got[1].conversion == 1
    assert got[1].qualified_application == 1 and got[1].disqualified_application == 1
    assert got[1].spend_hour == Decimal("0.1050")
    assert got[1].bid_set == Decimal("0.05")
    assert got[2].clicks == 0 and got[2].spend_hour == Decimal("0") and got[2].bid_set is None
    assert got[3].clicks == 2 and got[3].spend_hour is None and got[3].bid_set is None
    assert got[4].bid_set == Decimal("0.13")
    assert got[1].hours == 10 and got[1].dates == dt.date(2026, 3, 5)
