"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from adtally.functions.measures import bid4, fact_measures, spend_expr
from adtally.functions.timestamps import parse_client_ts, ts_literal, micros_literal
from adtally.functions.timeuuid import (
    normalized_uuid_hex,
    time_uuid_key,
    uuid_event_time,
    uuid_unix_micros,
)

__all__ = [
    "bid4",
    "fact_measures",
    "spend_expr",
    "parse_client_ts",
    "ts_literal",
    "micros_literal",
    "normalized_uuid_hex",
    "time_uuid_key",
    "uuid_event_time",
    "uuid_unix_micros",
]
