"""Synthetic tracking events whose ids exist in the given dimensions.

Every random choice is a seeded 64-bit hash of the row number and a per-draw
salt, so the same size, seed and time window give the same rows however the
work is partitioned.  Jobs and publishers are drawn by position: each table
is numbered 0..n-1 in id order (one sort, then per-partition offsets; no
single-task window), and events join on the drawn number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.timestamps import to_micros
from adtally.functions.timeuuid import time_uuid_key

# Event-type mix of the generator: click 70%, the three application types 10% each.
TYPE_WEIGHTS = (("click", 7), ("conversion", 1), ("qualified", 1), ("unqualified", 1))

SYNTHETIC_COLUMNS = [
    "event_date", "create_time", "bid", "campaign_id", "custom_track", "group_id", "job_id", "publisher_id", "ts",
]

# Rows generated per task.
ROWS_PER_PARTITION = 2_000_000

_SALT_JOB, _SALT_PUBLISHER, _SALT_BID, _SALT_TYPE, _SALT_TIME = 1, 2, 3, 4, 5


def number_rows(df: DataFrame, order_by: list[str], out: str = "row_no") -> tuple[DataFrame, int]:
    """``df`` with ``out`` = 0-based position in ``order_by`` order, and the row count.

    Sorting range-partitions the rows; each partition's rows are counted
    (one small row per partition reaches the driver), and a row's number is
    its partition's offset plus its place within the partition.  The
    numbered frame is checkpointed so the numbering is computed once.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order_by).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ).checkpoint(eager=True)
    counts = sorted(tuple(r) for r in ordered.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    if not offsets:
        return ordered.drop("_part", "_mono").withColumn(out, F.lit(None).cast("bigint")), 0
    offset_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    # Partition ids start at bit 33 of monotonically_increasing_id.
    numbered = ordered.join(F.broadcast(offset_df), "_part").withColumn(
        out, F.col("_offset") + F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    )
    return numbered.drop("_part", "_mono", "_offset"), total


def _draw(seed: int, salt: int, modulus: int | F.Column) -> F.Column:
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(salt))
    m = modulus if isinstance(modulus, F.Column) else F.lit(modulus)
    return F.pmod(h, m)


def synthesize_events(
    spark: SparkSession,
    job: DataFrame,
    publisher_ids: DataFrame,
    n: int,
    seed: int,
    start,
    end,
) -> DataFrame:
    """``n`` events with time in [start, end), keyed by unique version-1 keys.

    Job: uniform over ``job`` rows, carrying its campaign and its group (0
    when NULL).  Publisher: uniform over the distinct ids of
    ``publisher_ids``.  Bid: 0 or 1 with equal chance.  Type: 70/10/10/10.
    The key's node field is the row number, so keys never repeat.
    """
    start_us, end_us = to_micros(start), to_micros(end)
    if end_us <= start_us:
        raise ValueError("the time window [start, end) is empty")
    jobs, n_jobs = number_rows(
        job.select(F.col("id").alias("job_id"), "campaign_id", F.coalesce("group_id", F.lit(0)).alias("group_id")),
        ["job_id"],
        "job_no",
    )
    if n_jobs == 0:
        raise ValueError("the job table has no rows to draw events from")
    pubs, n_pubs = number_rows(
        publisher_ids.select(F.col("id").alias("publisher_id")).where(F.col("publisher_id").isNotNull()).distinct(),
        ["publisher_id"],
        "pub_no",
    )
    if n_pubs == 0:
        raise ValueError("the publisher table has no ids to draw events from")

    parts = max(1, -(-n // ROWS_PER_PARTITION))
    u = _draw(seed, _SALT_TYPE, sum(w for _, w in TYPE_WEIGHTS))
    kind, bound = None, 0
    for name, weight in TYPE_WEIGHTS:
        bound += weight
        kind = F.when(u < bound, F.lit(name)) if kind is None else kind.when(u < bound, F.lit(name))
    micros = F.lit(start_us) + _draw(seed, _SALT_TIME, end_us - start_us)
    rows = spark.range(0, n, 1, parts).select(
        "id",
        _draw(seed, _SALT_JOB, n_jobs).alias("job_no"),
        _draw(seed, _SALT_PUBLISHER, n_pubs).alias("pub_no"),
        _draw(seed, _SALT_BID, 2).cast("int").alias("bid"),
        kind.alias("custom_track"),
        micros.alias("event_us"),
    )
    t = F.timestamp_micros("event_us")
    events = rows.join(jobs, "job_no").join(pubs, "pub_no").select(
        F.to_date(t).alias("event_date"),
        time_uuid_key(F.col("event_us"), F.col("id")).alias("create_time"),
        "bid",
        "campaign_id",
        "custom_track",
        "group_id",
        "job_id",
        "publisher_id",
        F.date_format(t, "yyyy-MM-dd HH:mm:ss.SSS").alias("ts"),
    )
    return events
