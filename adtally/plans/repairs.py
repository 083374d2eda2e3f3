"""Mending hourly facts that lack events, such as those stored after their hour was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.facts import build_hourly_facts
from adtally.schemas import FACT_KEY, FACT_MEASURES
from adtally.session import ensure_checkpoint_dir
from adtally.sources.day_swaps import finish_swap, replace_days


def _counted():
    """How many events a fact was counted from: every kept event is of exactly one kind."""
    kinds = ["clicks", "conversion", "qualified_application", "disqualified_application"]
    return sum((F.coalesce(c, F.lit(0)) for c in kinds[1:]), F.coalesce(kinds[0], F.lit(0)))


def _same_key(a: DataFrame, b: DataFrame) -> list:
    return [a[k].eqNullSafe(b[k]) for k in FACT_KEY]


def repair_missed_events(spark: SparkSession, tracking: DataFrame, job: DataFrame, facts_path: str, now=None) -> DataFrame:
    """Add or replace the facts that were counted from fewer events than the log holds.

    The fact table at ``facts_path`` is laid out by ``dates``.  Only days with such facts
    are written; their other facts keep their values, processing time included.  Returns a
    row for each fact added or replaced, with the number of events it had missed.  A rerun
    after a crash first finishes what the crashed run had ready.
    """
    ensure_checkpoint_dir(spark)
    finish_swap(spark, facts_path, "dates", spark.read.parquet(facts_path).schema)
    stored = spark.read.parquet(facts_path)
    had = stored.groupBy(*FACT_KEY).agg(F.sum(_counted()).alias("had"))
    facts = build_hourly_facts(tracking, job, now=now, stage="repair_missed_events")
    missed = _counted() - F.coalesce("had", F.lit(0))
    lacking = (
        facts.join(had, _same_key(facts, had), "left")
        .select(
            *[facts[c] for c in facts.columns],
            F.when(F.col("had").isNull(), "added").otherwise("replaced").alias("change"),
            missed.alias("missed_events"),
        )
        .where("missed_events > 0")
        .checkpoint()
    )
    days = [r[0] for r in lacking.select("dates").distinct().collect()]
    if days:
        whole = stored.where(F.col("dates").isin(days))
        kept = whole.join(lacking, _same_key(whole, lacking), "left_anti")
        mended = kept.unionByName(lacking.drop("change", "missed_events"), allowMissingColumns=True)
        replace_days(mended.select(*stored.columns), facts_path, "dates")
    return lacking.select(*FACT_KEY, "change", "missed_events", *FACT_MEASURES)
