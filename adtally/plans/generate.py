"""Synthetic event logs for load tests, drawn from the real dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.synthetic import SYNTHETIC_COLUMNS, synthesize_events
from adtally.plans.defaults import EVENTS_PER_JOB, SYNTH_END, SYNTH_START
from adtally.session import use_utc, work_dir
from adtally.sources.sinks import write_tracking
from adtally.tables import TableDir

SYNTHETIC_SCHEMA = (
    "event_date date, create_time string, bid int, campaign_id int, custom_track string, "
    "group_id int, job_id bigint, publisher_id int, ts string"
)


def synthesize_tracking(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = 42,
    start=SYNTH_START,
    end=SYNTH_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate ``n`` events and append them to a day-partitioned event table.

    Without ``n`` the log gets ``EVENTS_PER_JOB`` events per job row, so its
    size follows the job table.  Returns the table as stored.
    """
    use_utc(spark)
    t = TableDir(spark, tables_dir)
    job = t.job
    if n is None:
        n = EVENTS_PER_JOB * job.agg(F.count(F.lit(1))).first()[0]
    out = out_dir or work_dir(spark, "synthetic_tracking")
    events = synthesize_events(spark, job, t.master_publisher, n, seed, start, end)
    write_tracking(events.select(*SYNTHETIC_COLUMNS), out)
    return spark.read.schema(SYNTHETIC_SCHEMA).parquet(out).select(*SYNTHETIC_COLUMNS)
