"""Monthly statements for advertisers, which never change once issued.

Each month is a folder of its own.  Spark marks it when it is complete, and from then
on it counts as issued; what a crashed run left without the mark is written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import bid4, is_type
from adtally.operators.facts import KEPT_EVENTS_SQL, enrich_with_company, fact_base, kept_events
from adtally.session import ensure_checkpoint_dir, use_utc, work_dir
from adtally.tables import TableDir, path_exists

_ROW = "company_id int, campaign_id int, spend_month date, clicks long, spend decimal(28,4), applications long"


def company_statements(events: DataFrame, job: DataFrame) -> DataFrame:
    """Spend and applications per statement month, company, campaign and month of the spend.

    An event belongs to the statement of the month it happened in, or of the month it
    was stored in if that is later.  ``events`` are those that hourly facts count.
    """
    spend_month = F.trunc("event_time", "month")
    months = [F.greatest(spend_month, F.trunc("event_date", "month")).alias("statement_month"), spend_month.alias("spend_month")]
    by_job = (
        events.where(is_type("click") | is_type("conversion"))
        .groupBy(*months, "job_id", "campaign_id")
        .agg(
            F.count_if(is_type("click")).alias("clicks"),
            F.sum(F.when(is_type("click"), bid4())).alias("spend"),
            F.count_if(is_type("conversion")).alias("applications"),
        )
    )
    return (
        enrich_with_company(by_job, job)
        .groupBy("statement_month", "company_id", "campaign_id", "spend_month")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,4)").alias("spend"),
            F.sum("applications").alias("applications"),
        )
    )


def _folder(path: str, month: dt.date) -> str:
    return f"{path}/statement_month={month.isoformat()}"


def issued_months(spark: SparkSession, path: str) -> list[dt.date]:
    """The months whose statements are complete."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    months = [dt.date.fromisoformat(s.getPath().getName().split("=")[1]) for s in found if "=" in s.getPath().getName()]
    return sorted(m for m in months if path_exists(spark, f"{_folder(path, m)}/_SUCCESS"))


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """All issued statements."""
    schema = f"statement_month date, {_ROW}"
    months = [_folder(path, m) for m in issued_months(spark, path)]
    if not months:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", path).parquet(*months)
    return stored.select("statement_month", "company_id", "campaign_id", "spend_month", "clicks", "spend", "applications")


def issue_statements(tracking: DataFrame, job: DataFrame, path: str, before=None, day_marks: DataFrame | None = None) -> list[dt.date]:
    """Write the statements of all months not issued yet; returns these months.

    Issue a month when all its days are stored: ``before`` leaves out the months from
    that date's on.  Events of issued months that are stored later enter the statement
    of the month they are stored in.  With the log's ``day_marks`` (see
    ``sources.tracking.open_event_log``), days that issued statements cover are not opened.
    """
    spark = tracking.sparkSession
    ensure_checkpoint_dir(spark)
    issued = issued_months(spark, path)
    if issued and day_marks is not None:
        month = F.trunc("event_date", "month")
        covered = month.isin(issued) & (F.col("latest_us") < F.unix_micros(F.add_months(month, 1).cast("timestamp")))
        days = [r[0] for r in day_marks.where(covered).select("event_date").collect()]
        tracking = tracking.where(~F.col("event_date").isin(days)) if days else tracking
    due = company_statements(kept_events(fact_base(tracking, "issue_statements")), job).where(~F.col("statement_month").isin(issued))
    if before is not None:
        due = due.where(F.col("statement_month") < F.trunc(F.lit(str(before)).cast("date"), "month"))
    due = due.checkpoint()
    months = sorted(r[0] for r in due.select("statement_month").distinct().collect())
    for month in months:
        one = due.where(F.col("statement_month") == F.lit(month)).drop("statement_month")
        one.coalesce(1).write.mode("overwrite").parquet(_folder(path, month))
    return months


def monthly_company_statements(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Issue the statements that are due and return all; ``path`` holds those issued before."""
    use_utc(spark)
    t = TableDir(spark, tables_dir)
    path = path or work_dir(spark, "statements")
    issue_statements(t.tracking, t.job, path)
    return read_statements(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)


MONTHLY_COMPANY_STATEMENTS_SQL = f"""
SELECT CAST(greatest(date_trunc('month', e.event_time), date_trunc('month', e.event_date)) AS DATE) AS statement_month,
       j.company_id, e.campaign_id, CAST(date_trunc('month', e.event_time) AS DATE) AS spend_month,
       count(CASE WHEN e.custom_track = 'click' THEN 1 END)::BIGINT AS clicks,
       CAST(coalesce(sum(CASE WHEN e.custom_track = 'click' THEN e.bid::DECIMAL(18,4) END), 0) AS DECIMAL(28,4)) AS spend,
       count(CASE WHEN e.custom_track = 'conversion' THEN 1 END)::BIGINT AS applications
FROM ({KEPT_EVENTS_SQL}) e LEFT JOIN job j ON j.id = e.job_id
WHERE e.custom_track IN ('click', 'conversion')
GROUP BY ALL
"""
