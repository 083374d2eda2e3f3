"""Structured Streaming jobs over the tracking log.

Every job reads the log as a file stream with its declared schema, keeps its
progress in a checkpoint folder, and is exactly-once across stops and
restarts:

* The windowed rollups (hourly facts, daily campaign spend) run in append
  mode with an event-time watermark: a window is written once, when the
  watermark passes its end, through the file sink, whose commit log makes a
  replayed micro-batch invisible.  Re-sent keys collapse with
  ``dropDuplicatesWithinWatermark``; state older than the lateness allowance
  is evicted, so state stays bounded however long the stream runs.
* The other jobs write each micro-batch with ``foreachBatch`` in a way a
  replay of the same batch id cannot double: a partition per batch id
  replaced by dynamic overwrite, or an append that skips keys already stored.

``run_available_now`` drives any of them over what the source holds and
returns when it is processed; production deployments start them with a
``processingTime`` trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.functions.measures import bid4, fact_measures, is_type
from adtally.functions.timeuuid import uuid_event_time
from adtally.operators.events import quarantine_reason, type_allowed
from adtally.operators.facts import ID_COLUMNS, stamp_lineage
from adtally.plans.defaults import LATENESS
from adtally.schemas import (
    ALLOWED_EVENT_TYPES,
    BASE_EVENT_COLUMNS,
    FACT_COLUMNS,
    TRACKING_COLUMNS,
    TRACKING_KEY,
    TRACKING_SCHEMA,
)
from adtally.sources.sinks import write_tracking

BATCH_COLUMN = "batch_id"
COUNTED = "_counted"


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold the state of streams in RocksDB on the executors' disks, not in their heap.

    Days of event keys outgrow the heap.  A checkpoint keeps the store it began with.
    The store does not count its keys, as it would look each one up again to do so.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _start(writer: DataStreamWriter, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def _start_with_state(writer: DataStreamWriter, spark: SparkSession, trigger: dict | None) -> StreamingQuery:
    """Start a query whose state has a partition for each core.

    A micro-batch opens and commits the store of every partition, however few rows it
    holds, so the many partitions of a batch job would take longer than the rows do.
    The query copies the session's settings as it starts; a checkpoint keeps the number
    it began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return _start(writer, trigger)
    finally:
        spark.conf.set(key, before)


def read_tracking_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The event log as a stream of new files in ``source``, oldest first."""
    reader = spark.readStream.format(fmt).schema(TRACKING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select(*TRACKING_COLUMNS)


def kept_event_stream(
    stream: DataFrame,
    lateness: str = LATENESS,
    allowed: Iterable[str] = ALLOWED_EVENT_TYPES,
) -> DataFrame:
    """Events the facts count, with a watermark ``lateness`` behind the latest.

    Rows without an event time or of other types are dropped, as in the
    batch build; a key seen again within the allowance counts once.  The
    watermark follows the latest event time of every decodable row, of any
    type, so it does not lag when the newest rows are heartbeats.
    """
    timed = stream.select("event_date", *BASE_EVENT_COLUMNS).withColumn(
        "event_time", uuid_event_time("create_time")
    )
    marked = timed.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    # The type test is a column carried through the deduplication and applied
    # after it: a filter directly above the watermark would be pushed below it
    # by the optimizer, and the watermark would then ignore other types.
    # Keying the deduplication on the flag as well keeps one counted row per
    # key, as the batch build does, whatever other rows share the key.
    flagged = marked.withColumn(COUNTED, type_allowed(allowed))
    deduped = flagged.dropDuplicatesWithinWatermark([*TRACKING_KEY, COUNTED])
    return deduped.where(F.col(COUNTED)).drop(COUNTED)


def hourly_fact_stream(
    stream: DataFrame,
    job: DataFrame,
    lateness: str = LATENESS,
    sources: str = "Cassandra",
    now=None,
) -> DataFrame:
    """Hourly facts, each emitted once its hour can no longer change.

    The rollup runs on the deduplicated events; the company is joined to the
    finished hour rows (a stream-static left join), so the job table is read
    against a few rows per hour rather than against every event.
    """
    kept = kept_event_stream(stream, lateness)
    hours = kept.groupBy(F.window("event_time", "1 hour").alias("w"), *ID_COLUMNS).agg(*fact_measures())
    facts = hours.select(
        F.to_date(F.col("w.start")).alias("dates"),
        F.hour(F.col("w.start")).alias("hours"),
        *ID_COLUMNS,
        "clicks",
        "bid_set",
        "spend_hour",
        "conversion",
        "qualified_application",
        "disqualified_application",
    )
    companies = job.select(F.col("id").alias("job_id"), "company_id")
    return stamp_lineage(facts.join(companies, "job_id", "left"), sources, now).select(*FACT_COLUMNS)


def daily_campaign_spend_stream(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Clicks and click spend per UTC day and campaign, emitted once final."""
    kept = kept_event_stream(stream, lateness)
    days = kept.groupBy(F.window("event_time", "1 day").alias("w"), "campaign_id").agg(
        F.count_if(is_type("click")).alias("clicks"),
        F.sum(F.when(is_type("click"), bid4())).cast("decimal(28,4)").alias("spend"),
    )
    return days.select(F.to_date(F.col("w.start")).alias("day"), "campaign_id", "clicks", "spend")


def start_file_sink(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    partition_by: Iterable[str] = (),
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a streaming frame to a Parquet folder, exactly once."""
    keep_state_on_disk(df.sparkSession)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _start_with_state(writer, df.sparkSession, trigger)


def start_hourly_metrics(
    stream: DataFrame, job: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS,
    now=None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the hourly fact table at ``sink`` current, partitioned by day."""
    facts = hourly_fact_stream(stream, job, lateness, now=now)
    return start_file_sink(facts, sink, checkpoint, ["dates"], trigger, "hourly_metrics")


def start_daily_campaign_spend(
    stream: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the daily campaign spend table at ``sink`` current."""
    return start_file_sink(daily_campaign_spend_stream(stream, lateness), sink, checkpoint, (), trigger)


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replay replaces it."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    keeps_state: bool = False,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if keeps_state:
        return _start_with_state(writer, df.sparkSession, trigger)
    return _start(writer, trigger)


def start_event_type_counts(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-day, per-type row counts current.

    ``table`` holds one row per day and type.  It is as small as the stream's
    state, so each micro-batch writes it anew, and a replayed one repairs it.
    """
    counts = stream.groupBy("event_date", "custom_track").agg(F.count(F.lit(1)).alias("events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A row per day and type fits one file, however many partitions the state has.
        batch.repartition(1).write.mode("overwrite").parquet(table)

    return start_foreach_batch(counts, handle, checkpoint, "complete", trigger, keeps_state=True)


def start_quarantine(
    stream: DataFrame,
    clean: str,
    quarantine: str,
    checkpoint: str,
    allowed: Iterable[str] = ALLOWED_EVENT_TYPES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route every row to the clean sink or, with its reason, to the quarantine.

    Each sink reads the micro-batch anew, which costs less than holding its whole
    rows, and replaces that batch's partition, so each input row lands once even when
    the batch is replayed after a failure.
    """
    judged = stream.withColumn("reason", quarantine_reason(allowed))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch.where(F.col("reason").isNull()).drop("reason"), clean, batch_id)
        _replace_batch(batch.where(F.col("reason").isNotNull()), quarantine, batch_id)

    return start_foreach_batch(judged, handle, checkpoint, "append", trigger)


def start_tracking_ingest(
    stream: DataFrame, table: str, checkpoint: str, columns: Iterable[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land rows in a day-partitioned event table, each key once.

    Rows without a key are rejected.  Each micro-batch is appended with the
    batch writer, which drops copies inside the batch and keys already stored
    on the days it touches; a replayed batch therefore adds nothing, and a
    re-send arriving any time later is still dropped.
    """
    cols = list(columns) if columns is not None else TRACKING_COLUMNS
    rows = stream.select(*cols)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_tracking(batch, table)

    return start_foreach_batch(rows, handle, checkpoint, "append", trigger)


def run_available_now(start: Callable[[dict], StreamingQuery], timeout_s: float | None = None) -> None:
    """Start a job with the ``availableNow`` trigger and wait until it is done."""
    query = start({"availableNow": True})
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
