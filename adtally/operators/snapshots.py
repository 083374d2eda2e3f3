"""What changed between two snapshots of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.schemas import FACT_KEY

COUNTERS = ["clicks", "conversion", "qualified_application", "disqualified_application"]


def _signed(facts: DataFrame, sign: int) -> DataFrame:
    """Measures counted up or down, NULL as 0, with the side the row is from."""
    spend = F.coalesce(F.col("spend_hour").cast("decimal(18,4)"), F.lit(0))
    return facts.select(
        *FACT_KEY,
        F.lit(sign).alias("side"),
        *[(F.coalesce(F.col(c), F.lit(0)) * sign).cast("bigint").alias(c) for c in COUNTERS],
        (spend * sign).cast("decimal(18,4)").alias("spend"),
    )


def hourly_fact_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per hour key that was added, removed or changed, with after minus before.

    Rows that repeat a key are summed, and a NULL id equals a NULL id.  Both
    snapshots go through one aggregate, so the keys are shuffled once and no
    join has to match NULLs.  Swapping the snapshots flips every sign.
    """
    sums = (
        _signed(before, -1)
        .unionByName(_signed(after, 1))
        .groupBy(*FACT_KEY)
        .agg(
            F.min("side").alias("first"),
            F.max("side").alias("last"),
            *[F.sum(c).alias(f"{c}_delta") for c in COUNTERS],
            F.sum("spend").cast("decimal(28,4)").alias("spend_delta"),
        )
    )
    deltas = [f"{c}_delta" for c in COUNTERS] + ["spend_delta"]
    differs = F.greatest(*[F.abs(F.col(c)).cast("decimal(28,4)") for c in deltas]) > 0
    change = F.when(F.col("first") == 1, "added").when(F.col("last") == -1, "removed").when(differs, "changed")
    return sums.withColumn("change", change).where("change IS NOT NULL").select(*FACT_KEY, "change", *deltas)
