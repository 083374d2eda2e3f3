"""Maintenance of the legacy fact table, laid out by day: compaction and merge.

Compaction writes a new version of the table beside the old one (see
``sources.versions``).  A merge replaces only the days that receive new rows, once
their new content is complete beside the table (see ``sources.day_swaps``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.audits import compact_facts, merge_facts
from adtally.session import ensure_checkpoint_dir
from adtally.sources.day_swaps import finish_swap, replace_days
from adtally.sources.versions import current_path, read_current, replace_table


def compact_fact_table(spark: SparkSession, path: str, by: str = "dates") -> DataFrame:
    """Replace a fact table with one row per hour key, and return it."""
    compacted = compact_facts(read_current(spark, path)).hint("rebalance", by)
    return replace_table(compacted, path, [by])


def merge_into_fact_table(spark: SparkSession, path: str, new_facts: DataFrame, by: str = "dates") -> DataFrame:
    """Upsert new facts into a table partitioned by ``by``, in place.

    Only the partitions that receive new rows are read and rewritten: their
    old rows without a new row for the same hour key stay, the rest are
    replaced.  Other partitions are not touched, and none is lost in a crash: run the
    merge again then.  A table with other columns or
    types, such as a compacted one, is written anew in the merged layout; its rows
    have no ``id`` or source then.  Returns the whole table.
    """
    ensure_checkpoint_dir(spark)
    new_facts = new_facts.checkpoint(eager=True)
    current = current_path(spark, path)
    finish_swap(spark, current, by, spark.read.parquet(current).schema)
    old = spark.read.parquet(current)
    layout = {(f.name, f.dataType) for f in old.schema}
    for column, kind in (("id", "bigint"), ("sources", "string")):
        if column not in old.columns:
            old = old.withColumn(column, F.lit(None).cast(kind))
    merged = merge_facts(old, new_facts)
    if layout != {(f.name, f.dataType) for f in merged.schema}:
        return replace_table(merged.hint("rebalance", by), path, [by])
    touched = [r[0] for r in new_facts.select(by).distinct().collect()]
    if touched:
        replace_days(merge_facts(old.where(F.col(by).isin(touched)), new_facts), current, by)
    return read_current(spark, path)
