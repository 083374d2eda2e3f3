"""Event-level transforms and quality gates of the raw tracking log."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.timestamps import parse_client_ts
from adtally.functions.timeuuid import uuid_event_time
from adtally.schemas import (
    ALLOWED_EVENT_TYPES,
    BASE_EVENT_COLUMNS,
    TRACKING_COLUMNS,
    TRACKING_KEY,
)

log = logging.getLogger(__name__)


class SchemaCheckError(ValueError):
    """Required columns are missing from an input."""


class QualityGateError(RuntimeError):
    """Too many events lack a decodable event time, or there are none."""


def with_event_time(
    df: DataFrame, precision: str = "millisecond", key_col: str = "create_time", out: str = "event_time"
) -> DataFrame:
    """Add the UTC event time decoded from each row's version-1 key."""
    return df.withColumn(out, uuid_event_time(key_col, precision))


def normalize_event_time(tracking: DataFrame, precision: str = "millisecond") -> DataFrame:
    """Every row with its client text ``ts`` set beside the key's event time."""
    return tracking.select(
        "event_date",
        "create_time",
        F.col("ts").alias("ts_text"),
        uuid_event_time("create_time", precision).alias("event_time"),
    )


def clean_timestamp_text(tracking: DataFrame, default="1970-01-01 00:00:00") -> DataFrame:
    """The client's ``ts`` text next to its typed value (``default`` when missing)."""
    return tracking.select("ts", parse_client_ts("ts", default).alias("ts_parsed"))


def check_columns(df: DataFrame, required: Iterable[str], stage: str = "unknown") -> None:
    """Raise naming the stage and the sorted missing and actual columns."""
    actual = set(df.columns)
    missing = sorted(set(required) - actual)
    if missing:
        raise SchemaCheckError(
            f"[{stage}] missing required columns {missing}; actual columns {sorted(actual)}"
        )


def project_base_event(df: DataFrame, stage: str = "project_base_event", keep: Iterable[str] = ()) -> DataFrame:
    """Check the required columns, then narrow to the eight base columns.

    ``keep`` names extra columns to carry (such as ``event_date`` for the key).
    """
    check_columns(df, BASE_EVENT_COLUMNS, stage)
    return df.select(*keep, *BASE_EVENT_COLUMNS)


def type_allowed(allowed: Iterable[str] = ALLOWED_EVENT_TYPES, c: str = "custom_track"):
    """Exact membership test; NULL type is never allowed."""
    return F.coalesce(F.col(c).isin(list(allowed)), F.lit(False))


def filter_event_types(df: DataFrame, allowed: Iterable[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Keep rows whose ``custom_track`` equals an allowed type exactly."""
    return df.where(type_allowed(allowed))


def event_type_audit(df: DataFrame, allowed: Iterable[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """One row: total, kept and dropped rows of the event-type filter."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(type_allowed(allowed)).alias("kept_rows"),
    ).withColumn("dropped_rows", F.col("total_rows") - F.col("kept_rows"))


def warn_on_dropped(audit_row, stage: str = "filter_event_types") -> None:
    dropped = audit_row["dropped_rows"]
    if dropped:
        log.warning(
            "[%s] event-type filter dropped %d of %d rows", stage, dropped, audit_row["total_rows"]
        )


def event_time_gate(df: DataFrame, ratio: float = 0.1, time_col: str = "event_time") -> DataFrame:
    """One row: total rows, rows without event time, their share, and the verdict.

    The input never passes when it is empty.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(time_col).isNull()).alias("invalid"),
    )
    return stats.select(
        "total",
        "invalid",
        F.try_divide(F.col("invalid").cast("double"), F.col("total").cast("double")).alias("invalid_ratio"),
    ).withColumn(
        "passed",
        (F.col("total") > 0) & F.coalesce(F.col("invalid_ratio") <= F.lit(float(ratio)), F.lit(False)),
    )


def raise_unless_passed(total: int, invalid: int, ratio: float, stage: str) -> None:
    """Raise the gate error, naming the stage, the bad rows and the total."""
    if total == 0:
        raise QualityGateError(f"[{stage}] event-time gate failed: input is empty")
    if invalid / total > ratio:
        raise QualityGateError(
            f"[{stage}] event-time gate failed: {invalid} of {total} rows have no "
            f"decodable event time (ratio {invalid / total:.4f} > {ratio})"
        )


def gate_and_audit(
    timed: DataFrame,
    ratio: float,
    stage: str,
    allowed: Iterable[str] = ALLOWED_EVENT_TYPES,
    extra: Iterable = (),
):
    """Run the event-time gate and the type audit in one aggregate action.

    Returns the statistics row (``total``, ``invalid``, ``kept`` and any
    ``extra`` aggregates); raises when the gate fails and logs a warning when
    the type filter drops rows.
    """
    valid = F.col("event_time").isNotNull()
    row = timed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & type_allowed(allowed)).alias("kept"),
        *extra,
    ).first()
    raise_unless_passed(row["total"], row["invalid"], ratio, stage)
    warn_on_dropped(
        {"total_rows": row["total"] - row["invalid"], "dropped_rows": row["total"] - row["invalid"] - row["kept"]},
        stage,
    )
    return row


def drop_invalid_event_time(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Remove rows whose event time could not be decoded."""
    return df.where(F.col(time_col).isNotNull())


# Columns that decide which copy of a repeated key stays (least first).
COPY_ORDER = ("ts", "job_id", "bid", "custom_track", "publisher_id", "campaign_id", "group_id", "id", "uid")


def one_per_key(df: DataFrame, key: Iterable[str] = TRACKING_KEY, order: Iterable[str] = COPY_ORDER) -> DataFrame:
    """One row per key: the copy with the least ``order`` values, NULLs last.

    Re-sends are normally identical; when copies differ the choice is still
    fixed (the rest of the row breaks remaining ties), so reruns agree.  It is
    one aggregate with a map-side partial step, like ``dropDuplicates``.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.dropDuplicates(key)
    first = [c for c in order if c in rest]
    # One struct is both the order and the row, so each column is shuffled once.
    places = [x for c in first for x in (F.col(c).isNull().alias(f"{c} is null"), F.col(c))]
    copy = F.struct(*places, *[c for c in rest if c not in first])
    best = df.groupBy(*key).agg(F.min(copy).alias("_copy"))
    return best.select(*[F.col(c) if c in key else F.col("_copy")[c].alias(c) for c in df.columns])


def dedupe_events(df: DataFrame, key: Iterable[str] = TRACKING_KEY, order: Iterable[str] = COPY_ORDER) -> DataFrame:
    """One row per stored key, as the source store's primary key would keep.

    A NULL key text is not a key: such rows are dropped.  Copies of a key are
    normally identical re-sends; when they differ ``one_per_key`` decides.
    """
    return one_per_key(df.where(F.col("create_time").isNotNull()), key, order)


def clean_events(
    tracking: DataFrame,
    allowed: Iterable[str] | None = ALLOWED_EVENT_TYPES,
    columns: Iterable[str] | None = None,
    precision: str = "millisecond",
) -> DataFrame:
    """Deduplicated events with an event time, optionally of allowed types.

    The type filter runs before the key deduplication so the shuffle carries
    only rows that can count; among copies of a key that differ, one that
    passes the filter is kept.
    """
    df = tracking
    if columns is not None:
        df = df.select(*dict.fromkeys(["event_date", "create_time", *columns]))
    df = with_event_time(df, precision).where(F.col("event_time").isNotNull())
    if allowed is not None:
        df = filter_event_types(df, allowed)
    return one_per_key(df)


def quarantine_reason(
    allowed: Iterable[str] = ALLOWED_EVENT_TYPES, key_col: str = "create_time"
):
    """``bad_key`` when the key has no event time, else ``bad_type`` for a
    type outside the allowed set, else NULL (a clean row)."""
    return (
        F.when(uuid_event_time(key_col).isNull(), F.lit("bad_key"))
        .when(~type_allowed(allowed), F.lit("bad_type"))
    )


def split_quarantine(tracking: DataFrame, allowed: Iterable[str] = ALLOWED_EVENT_TYPES):
    """(clean rows, quarantined rows with ``reason``): each input row lands once."""
    judged = tracking.withColumn("reason", quarantine_reason(allowed))
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    bad = judged.where(F.col("reason").isNotNull())
    return clean, bad


def quarantine_bad_events(tracking: DataFrame, allowed: Iterable[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Rows that fail validation, all 30 columns unchanged, plus ``reason``."""
    return split_quarantine(tracking.select(*TRACKING_COLUMNS), allowed)[1]


def assign_event_keys(
    df: DataFrame, time_col: str = "created_date", id_col: str = "id", lower_bound: bool = False
) -> DataFrame:
    """Key timestamped records for the event log.

    ``create_time`` is a version-1 key of the record's time with the id as
    node (or the lower-bound key of that time), ``event_date`` its UTC date and
    ``ts`` its millisecond text.  A NULL time gives NULL in all three.
    Relies on a UTC session.
    """
    from adtally.functions.timeuuid import time_uuid_key

    t = F.col(time_col)
    key = time_uuid_key(F.unix_micros(t), None if lower_bound else F.col(id_col), lower_bound)
    return df.select(
        F.col(id_col).alias("id"),
        F.when(t.isNotNull(), key).alias("create_time"),
        F.to_date(t).alias("event_date"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss.SSS").alias("ts"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


_ALLOWED_SQL = ", ".join(f"'{t}'" for t in ALLOWED_EVENT_TYPES)

FILTER_EVENT_TYPES_SQL = f"""
SELECT event_date, create_time, custom_track, job_id, publisher_id, bid, ts
FROM tracking WHERE custom_track IN ({_ALLOWED_SQL})
"""

EVENT_TYPE_AUDIT_SQL = f"""
SELECT count(*)::BIGINT AS total_rows,
       count(CASE WHEN custom_track IN ({_ALLOWED_SQL}) THEN 1 END)::BIGINT AS kept_rows,
       (count(*) - count(CASE WHEN custom_track IN ({_ALLOWED_SQL}) THEN 1 END))::BIGINT AS dropped_rows
FROM tracking
"""
