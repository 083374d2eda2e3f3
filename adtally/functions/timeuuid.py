"""Version-1 (time-based) UUID keys as Spark column expressions.

A version-1 UUID holds a 60-bit count of 100 ns ticks since 1582-10-15 (RFC
4122).  The tracker keys every event with one, so the key carries the true
event time even when the client clock is wrong.  Decoding and encoding are
pure column arithmetic, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tick count of 1970-01-01 00:00:00 UTC in the UUID time base.
UNIX_EPOCH_TICKS = 122192928000000000
# The same offset in microseconds.
UNIX_EPOCH_MICROS = 12219292800000000

# 32 hex digits, version digit 1, RFC 4122 variant (8, 9, a or b).
_V1_HEX = r"^[0-9a-fA-F]{12}1[0-9a-fA-F]{3}[89abAB][0-9a-fA-F]{15}\z"
# The same key in its usual hyphenated 8-4-4-4-12 form.
_V1_CANONICAL = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"

PRECISION_MICROS = {"microsecond": 1, "millisecond": 1000, "second": 1000000}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_uuid_hex(c: str | Column) -> Column:
    """Key text without ``urn:``/``uuid:``, outer braces and hyphens."""
    s = F.regexp_replace(_col(c), "urn:|uuid:", "")
    s = F.regexp_replace(s, r"^[{}]+|[{}]+$", "")
    return F.regexp_replace(s, "-", "")


def _ticks(low: Column, mid: Column, high: Column) -> Column:
    """The 60-bit tick count from the hex time fields (high digits first)."""
    return F.conv(F.concat(high, mid, low), 16, 10).cast("bigint")


def uuid_ticks(c: str | Column) -> Column:
    """The tick count of a version-1 key, else NULL.

    Keys in the usual hyphenated form are checked with one pattern and cut
    by position; only other spellings pay for the normalisation.  Both
    branches accept exactly the same keys.
    """
    c = _col(c)
    h = normalized_uuid_hex(c)
    other = F.when(h.rlike(_V1_HEX), _ticks(F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 14, 3)))
    canonical = _ticks(F.substring(c, 1, 8), F.substring(c, 10, 4), F.substring(c, 16, 3))
    return F.when(c.rlike(_V1_CANONICAL), canonical).otherwise(other)


def uuid_unix_micros(c: str | Column) -> Column:
    """Microseconds since 1970 held in a version-1 key, else NULL.

    Upper case, braces, a ``urn:uuid:`` prefix and missing hyphens are
    accepted; anything that is not a version-1, RFC-variant key gives NULL.
    Integer division keeps all 60 bits (a double would lose digits).
    """
    return F.call_function("div", uuid_ticks(c), F.lit(10)) - F.lit(UNIX_EPOCH_MICROS)


def truncate_micros(micros: Column, precision: str = "millisecond") -> Column:
    """Cut a microsecond count down (never round) to a precision."""
    unit = PRECISION_MICROS[precision]
    if unit == 1:
        return micros
    return micros - F.pmod(micros, F.lit(unit))


def uuid_event_time(c: str | Column, precision: str = "millisecond") -> Column:
    """UTC event time of a version-1 key as a timestamp, cut to a precision.

    The cut is a ``date_trunc`` of the decoded time (a floor, as
    ``truncate_micros``), so the decode appears once in the expression.
    """
    t = F.timestamp_micros(uuid_unix_micros(c))
    return t if precision == "microsecond" else F.date_trunc(precision, t)


def time_uuid_key(
    micros: str | Column, node: str | Column | None = None, lower_bound: bool = False
) -> Column:
    """Lower-case version-1 key text for a time in Unix microseconds.

    The node group holds ``node`` modulo 2**48 (a row id keeps keys unique);
    ``lower_bound`` gives the smallest key of that tick instead, ending in
    ``-0000-000000000000``.
    """
    ticks = _col(micros) * F.lit(10) + F.lit(UNIX_EPOCH_TICKS)
    low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    high = F.shiftright(ticks, 48).bitwiseAND(F.lit(0xFFF))
    if lower_bound or node is None:
        return F.format_string("%08x-%04x-1%03x-0000-000000000000", low, mid, high)
    node_bits = F.pmod(_col(node).cast("bigint"), F.lit(1 << 48))
    return F.format_string("%08x-%04x-1%03x-8000-%012x", low, mid, high, node_bits)


# Reference SQL (DuckDB) of the decode above, for tests: the tracking table
# with ``event_us`` (microseconds since 1970, NULL when the key is not a
# version-1 key) and ``event_time`` (cut to milliseconds) added.
DECODED_TRACKING_SQL = r"""
SELECT * EXCLUDE (_h, _ticks),
       _ticks // 10 - 12219292800000000 AS event_us,
       make_timestamp((_ticks // 10 - 12219292800000000)
                      - ((_ticks // 10 - 12219292800000000) % 1000)) AS event_time
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(_h, '[0-9a-fA-F]{12}1[0-9a-fA-F]{3}[89abAB][0-9a-fA-F]{15}')
              THEN ('0x' || lower(substr(_h, 14, 3) || substr(_h, 9, 4) || substr(_h, 1, 8)))::BIGINT
         END AS _ticks
  FROM (
    SELECT *,
           replace(regexp_replace(replace(replace(create_time, 'urn:', ''), 'uuid:', ''),
                                  '^[{}]+|[{}]+$', '', 'g'), '-', '') AS _h
    FROM tracking
  )
)
"""
