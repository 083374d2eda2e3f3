"""Declared schemas and column lists shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw event log, in stored column order.
TRACKING_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("bid", T.FloatType()),
        T.StructField("bn", T.StringType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("cd", T.IntegerType()),
        T.StructField("custom_track", T.StringType()),
        T.StructField("de", T.StringType()),
        T.StructField("dl", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("ed", T.StringType()),
        T.StructField("ev", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("md", T.StringType()),
        T.StructField("publisher_id", T.IntegerType()),
        T.StructField("rl", T.StringType()),
        T.StructField("sr", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("tz", T.IntegerType()),
        T.StructField("ua", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_term", T.StringType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("vp", T.StringType()),
    ]
)
TRACKING_COLUMNS = [f.name for f in TRACKING_SCHEMA.fields]

# Primary key of the event log: one event per stored day and key text.
TRACKING_KEY = ["event_date", "create_time"]

# The eight columns the fact jobs use.
BASE_EVENT_COLUMNS = [
    "create_time",
    "job_id",
    "ts",
    "custom_track",
    "bid",
    "campaign_id",
    "group_id",
    "publisher_id",
]

# Event types counted by the fact jobs.
ALLOWED_EVENT_TYPES = ("click", "conversion", "qualified", "unqualified")

# Columns the job dimension must provide.
JOB_DIMENSION_COLUMNS = ["id", "company_id", "campaign_id", "group_id"]

# Grain of the hourly fact table.
FACT_KEY = ["dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id"]

FACT_MEASURES = [
    "clicks",
    "bid_set",
    "spend_hour",
    "conversion",
    "qualified_application",
    "disqualified_application",
]

FACT_COLUMNS = FACT_KEY + ["company_id"] + FACT_MEASURES + ["sources", "processed_at"]

# Run ledger, one row per finished run.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("max_event_time", T.TimestampType()),
        T.StructField("min_event_time", T.TimestampType()),
        T.StructField("row_count", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

_AUDIT_FIELDS = [
    T.StructField("id", T.IntegerType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("last_modified_by", T.StringType()),
    T.StructField("last_modified_date", T.TimestampType()),
    T.StructField("is_active", T.IntegerType()),
]

# Advertising channels.
MASTER_PUBLISHER_SCHEMA = T.StructType(
    _AUDIT_FIELDS
    + [
        T.StructField("publisher_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("access_token", T.StringType()),
        T.StructField("publisher_type", T.IntegerType()),
        T.StructField("publisher_status", T.IntegerType()),
        T.StructField("publisher_frequency", T.IntegerType()),
        T.StructField("curency", T.IntegerType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("cpc_increment", T.DoubleType()),
        T.StructField("bid_reading", T.IntegerType()),
        T.StructField("min_bid", T.DoubleType()),
        T.StructField("max_bid", T.DoubleType()),
        T.StructField("countries", T.StringType()),
        T.StructField("data_sharing", T.StringType()),
    ]
)

# Shape of a data_sharing cell once parsed.
PARTNERS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("companyName", T.StringType()),
        ]
    )
)
