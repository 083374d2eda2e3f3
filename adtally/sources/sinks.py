"""Writers of the fact table and the event log.

A run's facts carry its ``run_id`` and land in that run's partition through
dynamic partition overwrite: a retried run replaces its own rows and touches
nothing else.  Event-log appends skip keys already stored, reading only the
days the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timeuuid import uuid_unix_micros
from adtally.operators.events import COPY_ORDER, dedupe_events
from adtally.schemas import TRACKING_KEY
from adtally.sources.tracking import day_marks_path, stored_day_marks
from adtally.tables import path_exists

DEFAULT_BATCH_ROWS = 10000
# Rows of one day that are written together; larger days are split.
PIECE_ROWS = 250000
# Rows of one day that an append sorts together: few enough to share out evenly among cores.
SORTED_ROWS = 50000


def write_facts(
    facts: DataFrame,
    path: str,
    run_id: str | None = None,
    batch_rows: int = 1000000,
) -> int:
    """Write a run's facts to a Parquet fact table partitioned by ``run_id``.

    Only the partitions present in ``facts`` are replaced, so a retry of the
    same run replaces its own output and other runs stay; an empty input
    replaces nothing.  Files hold at most ``batch_rows`` rows.  Returns the
    number of rows written; errors propagate.
    """
    if run_id is not None:
        facts = facts.withColumn("run_id", F.lit(run_id))
    obs = Observation("facts_written")
    facts = facts.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        facts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", batch_rows)
        .partitionBy("run_id")
        .parquet(path)
    )
    return int(obs.get.get("rows", 0))


def delete_run_jdbc(spark: SparkSession, url: str, table: str, run_id: str, properties: dict | None = None) -> None:
    """Remove a run's earlier rows from a JDBC fact table before a retry."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        tables = meta.getTables(None, None, table.upper(), None)
        exists = tables.next() or meta.getTables(None, None, table, None).next()
        if exists:
            stmt = conn.prepareStatement(f'DELETE FROM {table} WHERE "run_id" = ?')
            stmt.setString(1, run_id)
            stmt.executeUpdate()
            stmt.close()
    finally:
        conn.close()


def write_facts_jdbc(
    facts: DataFrame,
    url: str,
    table: str,
    run_id: str,
    properties: dict | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    isolation: str = "READ_COMMITTED",
    num_partitions: int = 8,
) -> int:
    """Append a run's facts over JDBC in batches, replacing the run's earlier rows.

    Empty input writes nothing.  ``num_partitions`` caps concurrent
    connections to the database.
    """
    spark = facts.sparkSession
    obs = Observation("facts_written_jdbc")
    rows = facts.withColumn("run_id", F.lit(run_id)).observe(obs, F.count(F.lit(1)).alias("rows"))
    if rows.isEmpty():
        return 0
    delete_run_jdbc(spark, url, table, run_id, properties)
    (
        rows.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("isolationLevel", isolation)
        .option("numPartitions", num_partitions)
        .options(**(properties or {}))
        .save()
    )
    return int(obs.get.get("rows", 0))


def stored_keys(spark: SparkSession, path: str, days: list) -> DataFrame | None:
    """Keys already stored on some days of a day-partitioned event table."""
    if not days or not path_exists(spark, path):
        return None
    stored = spark.read.parquet(path).select(*TRACKING_KEY)
    return stored.where(F.col("event_date").isin(days))


def write_tracking(events: DataFrame, path: str, sort_by_time: bool = True) -> int:
    """Append events to a day-partitioned event table, each key once.

    Rows without a key are rejected, copies within the batch collapse, and
    keys already stored are skipped; only the days this batch touches are
    read back (partition pruning on a short, bounded list of dates).
    Within each file rows are ordered by event time.  Returns rows appended.

    The event times of each day (see ``stored_day_marks``) are recorded before
    the append: a crash in between makes readers open a day too many, never
    too few.
    """
    spark = events.sparkSession
    keyed = events.where(F.col("create_time").isNotNull())
    marks = stored_day_marks(keyed).collect()
    days = [r["event_date"] for r in marks]
    rows = keyed.withColumn("_new", F.lit(True))
    stored = stored_keys(spark, path, days)
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    # Whole rows are shuffled once: the pieces of the days serve the search for copies and
    # the files.  A stored key comes before its copies.  Keys are decoded after the search,
    # the stored ones not at all.
    pieces = 1 + max((r["rows"] for r in marks), default=0) // SORTED_ROWS
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64("create_time"), F.lit(pieces))).repartition("event_date", "_piece")
    new = dedupe_events(rows, ["create_time", "event_date", "_piece"], ["_new", *COPY_ORDER]).where("_new")
    if sort_by_time:
        new = new.withColumn("_time", uuid_unix_micros("create_time")).sortWithinPartitions("event_date", "_time", "create_time")
    new = new.select(*events.columns)
    if marks:
        kept = spark.createDataFrame(marks, "event_date date, earliest_us long, latest_us long, rows long").drop("rows")
        kept.coalesce(1).write.mode("append").parquet(day_marks_path(path))
    obs = Observation("events_appended")
    new = new.observe(obs, F.count(F.lit(1)).alias("rows"))
    new.write.mode("append").partitionBy("event_date").parquet(path)
    return int(obs.get.get("rows", 0))


def write_few_partitions(df: DataFrame, path: str, by: str, at_most: int, **options) -> None:
    """Write a table anew, partitioned by ``by``, which has ``at_most`` values.

    Each task keeps a file open for every value, so whole rows need no sorting by it.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, at_most)
    try:
        df.write.mode("overwrite").options(**options).partitionBy(by).parquet(path)
    finally:
        conf.set(setting, before)


def write_partitioned(df: DataFrame, path: str, by: str | list, mode: str = "overwrite") -> None:
    """Write a table partitioned by ``by``; overwrite replaces the whole table."""
    by = [by] if isinstance(by, str) else by
    df.write.mode(mode).partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str | list) -> None:
    """Replace only the partitions present in ``df``."""
    by = [by] if isinstance(by, str) else by
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def evolve_fact_schema(spark: SparkSession, table: str, column: str = "processed_at", dtype: str = "TIMESTAMP") -> None:
    """Add a nullable column to a catalog table in place; old rows read NULL.

    Only the table's schema changes: no data file is rewritten.
    """
    if column not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {dtype})")
