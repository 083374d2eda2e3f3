"""Reader and writer jobs over a table directory.

Jobs that write take an output folder; without one they write below the
shared work area (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import events as ev
from adtally.plans import ledger, loads
from adtally.plans.defaults import FIXED_NOW, PIPELINE, REFERENCE_MARK
from adtally.schemas import TRACKING_COLUMNS, TRACKING_SCHEMA
from adtally.session import use_utc, work_dir
from adtally.sources import dimensions as dims
from adtally.sources import tracking as trk
from adtally.sources.sinks import write_few_partitions, write_partitioned
from adtally.tables import TableDir
from adtally.functions.timeuuid import DECODED_TRACKING_SQL as _DEC
from adtally.operators.facts import HOURLY_FACTS_SQL as _FACTS


def _tables(spark: SparkSession, tables_dir: str) -> TableDir:
    use_utc(spark)
    return TableDir(spark, tables_dir)


def scan_tracking(spark: SparkSession, tables_dir: str, source: str = "parquet") -> DataFrame:
    """The whole log with its declared types."""
    t = _tables(spark, tables_dir)
    df = trk.scan_tracking(spark, t.path("tracking"), source)
    return df.select(
        "event_date", "create_time", "bid", "custom_track", "job_id", "publisher_id", "campaign_id", "group_id", "ts"
    )


def scan_since_timestamp(spark: SparkSession, tables_dir: str, mark=REFERENCE_MARK) -> DataFrame:
    """Rows whose stored client text is after the mark (the text cursor)."""
    df = trk.scan_since_timestamp(_tables(spark, tables_dir).tracking, mark)
    return df.select("event_date", "create_time", "ts", "custom_track", "job_id")


def scan_since_timeuuid(spark: SparkSession, tables_dir: str, mark=REFERENCE_MARK) -> DataFrame:
    """Rows whose key time (or client time, for bad keys) is after the mark."""
    df = trk.scan_since_timeuuid(_tables(spark, tables_dir).tracking, mark)
    return df.select("event_date", "create_time", "ts", "custom_track", "job_id", "key_time")


def scan_job_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job dimension's four columns."""
    return dims.scan_job_dimension(_tables(spark, tables_dir).job)


def scan_publisher_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct publisher ids."""
    return dims.scan_publisher_ids(_tables(spark, tables_dir).master_publisher)


def parse_publisher_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed country and data-sharing lists of every publisher."""
    return dims.parse_publisher_settings(_tables(spark, tables_dir).master_publisher)


DEDUPED_COLUMNS = [
    "event_date", "create_time", "custom_track", "job_id", "publisher_id", "campaign_id", "group_id", "bid", "ts",
]


def dedupe_tracking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with one row per stored key, partitioned by day."""
    t = _tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "dedupe_tracking")
    deduped = ev.dedupe_events(t.tracking.select(*DEDUPED_COLUMNS))
    write_partitioned(deduped, out, "event_date")
    schema = TRACKING_SCHEMA
    read_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name in DEDUPED_COLUMNS)
    return spark.read.schema(read_schema).parquet(out).select(*DEDUPED_COLUMNS)


def quarantine_bad_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the log into a clean table and a quarantine table with reasons.

    One pass over the log writes both, as the folders ``outcome=clean`` and
    ``outcome=quarantine``; the quarantine is returned as stored.
    """
    t = _tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "quarantine")
    judged = t.tracking.select(*TRACKING_COLUMNS, ev.quarantine_reason().alias("reason"))
    judged = judged.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    write_few_partitions(judged, out, "outcome", 2)
    return spark.read.schema(judged.schema).parquet(out).where("outcome = 'quarantine'").drop("outcome")


def full_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, ratio: float = 0.01, now=FIXED_NOW
) -> DataFrame:
    """Rebuild the fact table from the whole log, stamped with its watermark.

    The tables here carry a fraction of a percent of undecodable keys, so
    this run allows 1%; the job itself allows none unless told.
    """
    t = _tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "full_load")
    return loads.full_load(spark, t.tracking, t.job, out, ratio=ratio, now=now)


def read_watermark(spark: SparkSession, tables_dir: str, pipeline: str = PIPELINE) -> DataFrame:
    """The mark the pipeline's next incremental run starts from (one row)."""
    t = _tables(spark, tables_dir)
    return ledger.watermark(t.events_metadata, pipeline, spark)


def tracking_row_count(spark: SparkSession, tables_dir: str) -> int:
    return _tables(spark, tables_dir).tracking.agg(F.count(F.lit(1))).first()[0]


# ---------------------------------------------------------------- reference SQL (DuckDB)


DEDUPE_TRACKING_SQL = """
SELECT event_date, create_time, custom_track, job_id, publisher_id, campaign_id, group_id, bid, ts
FROM tracking WHERE create_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY ts, job_id, bid, custom_track, publisher_id, campaign_id, group_id, id, uid) = 1
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT * EXCLUDE (event_us, event_time),
       CASE WHEN event_time IS NULL THEN 'bad_key' ELSE 'bad_type' END AS reason
FROM ({_DEC})
WHERE event_time IS NULL OR custom_track IS NULL
   OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified')
"""

FULL_LOAD_SQL = f"""
SELECT *, (SELECT max(event_time) FROM ({_DEC})) AS event_watermark FROM ({_FACTS})
"""

READ_WATERMARK_SQL = """
SELECT coalesce(max(max_event_time) FILTER (WHERE pipeline_name = 'tracking_etl' AND status = 'SUCCESS'),
                TIMESTAMP '1970-01-01 00:00:00') AS watermark
FROM events_metadata
"""
