"""Applications received, as recorded by the application system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally.operators.events import clean_events
from adtally.functions.timeuuid import DECODED_TRACKING_SQL as _DEC


def application_funnel_by_job(application: DataFrame, job: DataFrame) -> DataFrame:
    """Per job: applications and how far they got."""
    def flagged(c):
        return F.count_if(F.col(c) == 1)

    per = application.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("applications"),
        flagged("is_review").alias("reviewed"),
        flagged("is_match").alias("matched"),
        flagged("is_contacted").alias("contacted"),
        flagged("is_rejected").alias("rejected"),
        F.avg("score").alias("mean_score"),
    )
    known = job.select(F.col("id").alias("job_id"), F.lit(True).alias("known"))
    out = per.join(known, "job_id", "left")
    return out.select(
        "job_id", "applications", "reviewed", "matched", "contacted", "rejected", "mean_score",
        F.coalesce(F.col("known"), F.lit(False)).alias("known_job"),
    )


def email_key(c: str = "email"):
    """E-mail without surrounding white space (Unicode), lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def dedupe_applicants(application: DataFrame) -> DataFrame:
    """One row per applicant e-mail, however it was cased or padded."""
    keyed = application.select(email_key().alias("email_key"), "job_id", "user_id", "created_date")
    keyed = keyed.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("user_id").alias("user_ids"),
        F.min("created_date").alias("first_applied"),
        F.max("created_date").alias("last_applied"),
    )


def application_stage_by_publisher(application: DataFrame) -> DataFrame:
    """Per publisher and pipeline stage: applications, distinct applicants and scores.

    Compares channels by how far their applicants get.  Applicants are
    counted by normalised e-mail; blank e-mails count as applications but
    not as applicants.  ``stage_share`` is the stage's part of the
    publisher's applications.  The share is taken over the aggregated rows
    (at most one per stage), so a publisher that brings most applications
    adds no extra load to one task.
    """
    key = email_key()
    per = application.groupBy("publisher_id", F.col("status").alias("stage")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct(F.when(key != "", key)).alias("applicants"),
        F.count_if(F.col("is_rejected") == 1).alias("rejected"),
        F.avg("score").alias("mean_score"),
    )
    total = F.sum("applications").over(Window.partitionBy("publisher_id"))
    return per.withColumn("stage_share", F.col("applications") / total)


def reconcile_applications_with_tracking(application: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per job: recorded applications against tracked application events."""
    apps = application.where(F.col("job_id").isNotNull()).select(
        "job_id",
        F.lit(1).alias("a"),
        F.lit(0).alias("c"),
        F.lit(0).alias("s"),
    )
    events = clean_events(tracking, ["conversion", "qualified", "unqualified"], ["job_id", "custom_track"])
    ct = F.col("custom_track")
    tracked = events.where(F.col("job_id").isNotNull()).select(
        "job_id",
        F.lit(0).alias("a"),
        F.when(ct == "conversion", 1).otherwise(0).alias("c"),
        F.when(ct != "conversion", 1).otherwise(0).alias("s"),
    )
    out = apps.unionByName(tracked).groupBy("job_id").agg(
        F.sum("a").cast("bigint").alias("applications"),
        F.sum("c").cast("bigint").alias("tracked_conversions"),
        F.sum("s").cast("bigint").alias("tracked_screened"),
    )
    return out.withColumn("gap", F.col("applications") - F.col("tracked_conversions"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


APPLICATION_FUNNEL_BY_JOB_SQL = """
SELECT a.job_id, count(*)::BIGINT AS applications,
       count(CASE WHEN is_review = 1 THEN 1 END)::BIGINT AS reviewed,
       count(CASE WHEN is_match = 1 THEN 1 END)::BIGINT AS matched,
       count(CASE WHEN is_contacted = 1 THEN 1 END)::BIGINT AS contacted,
       count(CASE WHEN is_rejected = 1 THEN 1 END)::BIGINT AS rejected,
       avg(score)::DOUBLE AS mean_score,
       bool_or(j.id IS NOT NULL) AS known_job
FROM application a LEFT JOIN job j ON j.id = a.job_id
GROUP BY a.job_id
"""

DEDUPE_APPLICANTS_SQL = r"""
SELECT email_key, count(*)::BIGINT AS applications, count(DISTINCT job_id)::BIGINT AS jobs,
       count(DISTINCT user_id)::BIGINT AS user_ids, min(created_date) AS first_applied,
       max(created_date) AS last_applied
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, job_id, user_id, created_date
      FROM application)
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key
"""

APPLICATION_STAGE_BY_PUBLISHER_SQL = r"""
SELECT publisher_id, status AS stage, count(*)::BIGINT AS applications,
       count(DISTINCT CASE WHEN k <> '' THEN k END)::BIGINT AS applicants,
       count(CASE WHEN is_rejected = 1 THEN 1 END)::BIGINT AS rejected,
       avg(score)::DOUBLE AS mean_score,
       count(*) / sum(count(*)) OVER (PARTITION BY publisher_id) AS stage_share
FROM (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM application)
GROUP BY publisher_id, status
"""

RECONCILE_APPLICATIONS_WITH_TRACKING_SQL = f"""
WITH ev AS (
  SELECT * FROM ({_DEC})
  WHERE event_time IS NOT NULL AND custom_track IN ('conversion', 'qualified', 'unqualified')
  QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY ts, job_id) = 1),
u AS (SELECT job_id, 1 AS a, 0 AS c, 0 AS s FROM application WHERE job_id IS NOT NULL
      UNION ALL
      SELECT job_id, 0, CASE WHEN custom_track = 'conversion' THEN 1 ELSE 0 END,
             CASE WHEN custom_track <> 'conversion' THEN 1 ELSE 0 END FROM ev WHERE job_id IS NOT NULL)
SELECT job_id, sum(a)::BIGINT AS applications, sum(c)::BIGINT AS tracked_conversions,
       sum(s)::BIGINT AS tracked_screened, (sum(a) - sum(c))::BIGINT AS gap
FROM u GROUP BY job_id
"""
