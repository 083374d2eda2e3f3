"""The run ledger: one row per finished run, read to find where to start.

Marks move through Python as integer microseconds, never as ``datetime``
values, so no precision is lost and no local zone is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timestamps import micros_literal, to_micros
from adtally.plans.defaults import EPOCH, PIPELINE
from adtally.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from adtally.tables import TableLocation, path_exists


def _location(ledger) -> TableLocation:
    return ledger if isinstance(ledger, TableLocation) else TableLocation(ledger)


def read_ledger(spark: SparkSession, ledger) -> DataFrame | None:
    """The ledger, or None when it does not exist yet (a first run).

    Any other read error propagates: a broken ledger must not look empty
    and trigger a full reload.
    """
    loc = _location(ledger)
    if loc.fmt == "parquet":
        if not path_exists(spark, loc.path):
            return None
        return spark.read.option("mergeSchema", "true").parquet(loc.path)
    return loc.read(spark)


def watermark(ledger: DataFrame | None, pipeline: str = PIPELINE, spark: SparkSession | None = None) -> DataFrame:
    """One row: the latest ``max_event_time`` of the pipeline's SUCCESS runs.

    The name and status compare exactly; with no such run it is the epoch.
    """
    epoch = micros_literal(to_micros(EPOCH))
    if ledger is None:
        return spark.range(1).select(epoch.alias("watermark"))
    ok = ledger.where((F.col("pipeline_name") == pipeline) & (F.col("status") == "SUCCESS"))
    return ok.agg(F.coalesce(F.max("max_event_time"), epoch).alias("watermark"))


def watermark_micros(spark: SparkSession, ledger, pipeline: str = PIPELINE) -> int:
    """The start mark of the next run, in microseconds."""
    df = watermark(read_ledger(spark, ledger), pipeline, spark)
    return int(df.select(F.unix_micros("watermark")).first()[0])


def ledger_row(
    spark: SparkSession,
    run_no: int,
    pipeline: str,
    max_us: int | None,
    min_us: int | None,
    row_count: int,
    status: str,
    now,
    run_id: str | None,
) -> DataFrame:
    """A one-row ledger frame built from scalars, in the ledger's schema."""
    def ts(us):
        return micros_literal(us) if us is not None else F.lit(None).cast("timestamp")

    row = spark.range(1).select(
        F.lit(run_no).cast("int").alias("id"),
        F.lit(pipeline).alias("pipeline_name"),
        ts(max_us).alias("max_event_time"),
        ts(min_us).alias("min_event_time"),
        F.lit(row_count).cast("int").alias("row_count"),
        F.lit(status).alias("status"),
        (F.current_timestamp() if now is None else micros_literal(to_micros(now))).alias("created_at"),
        F.lit(run_id).cast("string").alias("run_id"),
    )
    return row.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def record_run(
    spark: SparkSession,
    ledger,
    pipeline: str,
    min_us: int | None,
    max_us: int | None,
    row_count: int,
    status: str = "SUCCESS",
    now=None,
    run_id: str | None = None,
) -> DataFrame:
    """Append one ledger row and return it as stored.

    Its id follows every earlier id; earlier rows are never rewritten.
    """
    loc = _location(ledger)
    current = read_ledger(spark, loc)
    last = None if current is None else current.agg(F.max("id")).first()[0]
    run_no = (last or 0) + 1
    row = ledger_row(spark, run_no, pipeline, max_us, min_us, row_count, status, now, run_id)
    if loc.fmt == "parquet":
        row.coalesce(1).write.mode("append").parquet(loc.path)
    else:
        row.write.format(loc.fmt).mode("append").options(**loc.options).option("dbtable", loc.path).save()
    stored = read_ledger(spark, loc)
    return stored.where(F.col("id") == run_no).select(*LEDGER_COLUMNS[:-1])
