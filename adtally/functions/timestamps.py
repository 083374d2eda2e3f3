"""Client timestamp text and timestamp literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# What the tracker's clock text must look like once cut and stripped.
_CLIENT_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?$"

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value) -> int:
    """Unix microseconds of a datetime, date or ``yyyy-MM-dd HH:mm:ss[.f]`` text.

    Naive values and text are taken as UTC.
    """
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86400 + delta.seconds) * 1000000 + delta.microseconds


def micros_to_text(micros: int, digits: int = 3) -> str:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text of Unix microseconds, cut not rounded."""
    value = _EPOCH + dt.timedelta(microseconds=micros)
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return text[: len(text) - (6 - digits)] if digits < 6 else text


def micros_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(int(micros)))


def ts_literal(value) -> Column:
    """A timestamp literal that does not depend on the session zone."""
    return micros_literal(to_micros(value))


def parse_client_ts(c: str | Column, default=None) -> Column:
    """Type client timestamp text, as the tracker writes it.

    NULL or empty text gives ``default`` (a literal value or ``None``).
    Other text is cut to 23 characters, trailing dots are dropped, and it must
    then read ``yyyy-MM-dd HH:mm:ss`` with an optional 1-3 digit fraction; the
    result is that calendar time in UTC.  Anything else (a ``T`` separator, a
    zone, other layouts, impossible dates, spaces) gives NULL.  Relies on a
    UTC session (see ``adtally.session.use_utc``).
    """
    col = F.col(c) if isinstance(c, str) else c
    cut = F.regexp_replace(F.substring(col, 1, 23), r"\.+$", "")
    parsed = F.when(
        cut.rlike(_CLIENT_TS), F.try_to_timestamp(cut, F.lit("yyyy-MM-dd HH:mm:ss[.SSS]"))
    )
    default_col = ts_literal(default) if default is not None else F.lit(None).cast("timestamp")
    return F.when(col.isNull() | (col == ""), default_col).otherwise(parsed)


# Reference SQL (DuckDB) of ``parse_client_ts`` on the column ``ts`` without a
# default: cut to 23 characters, strip trailing dots, strict layout, UTC.
PARSED_TS_SQL = r"""
(CASE WHEN ts IS NULL OR ts = '' THEN NULL
      WHEN regexp_full_match(rtrim(substr(ts, 1, 23), '.'),
                             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
      THEN try_strptime(substr(ts, 1, 19), '%Y-%m-%d %H:%M:%S')
           + to_milliseconds(coalesce(rpad(nullif(substr(rtrim(substr(ts, 1, 23), '.'), 21), ''), 3, '0'), '0')::INTEGER)
 END)
"""
