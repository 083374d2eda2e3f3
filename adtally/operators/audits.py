"""Data-quality audits of the raw log, the legacy fact table and the ledger.

Joins against the job and publisher dimensions always run on pre-aggregated
rows (one per key and day), never on raw events, so a job with a tenth of the
log contributes one row per map task to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import bid4
from adtally.functions.timestamps import parse_client_ts
from adtally.functions.timeuuid import uuid_event_time
from adtally.operators.events import clean_events, type_allowed
from adtally.schemas import ALLOWED_EVENT_TYPES, FACT_KEY
from adtally.functions.timestamps import PARSED_TS_SQL as _TS
from adtally.functions.timeuuid import DECODED_TRACKING_SQL as _DEC
from adtally.operators.facts import HOURLY_FACTS_SQL as _FACTS


def clock_skew_audit(tracking: DataFrame) -> DataFrame:
    """Per UTC day: how far client time text strays from the key's time."""
    events = clean_events(tracking, None, ["ts"])
    skew = F.unix_millis(parse_client_ts("ts")) - F.unix_millis("event_time")
    per = events.select(F.to_date("event_time").alias("day"), F.abs(skew).alias("abs_skew"))
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("abs_skew").alias("compared"),
        F.count_if(F.col("abs_skew") > 1000).alias("over_1s"),
        F.count_if(F.col("abs_skew") > 3600000).alias("over_1h"),
        F.max("abs_skew").alias("max_abs_skew_ms"),
    )


_COUNTERS = ["clicks", "conversion", "qualified_application", "disqualified_application"]


def audit_fact_history(facts: DataFrame) -> DataFrame:
    """Fact rows that break the fact rules, with the failed checks in order."""
    c = F.col
    null_counters = F.greatest(*[c(x).isNull() for x in _COUNTERS])
    missing_spend = (c("clicks") > 0) & c("spend_hour").isNull()
    mismatch = (
        (c("clicks") > 0)
        & c("bid_set").isNotNull()
        & c("spend_hour").isNotNull()
        & (F.abs(c("spend_hour") - c("bid_set") * c("clicks")) > F.lit(0.005) * c("clicks") + F.lit(0.01))
    )
    negative = F.greatest(*[F.coalesce(c(x) < 0, F.lit(False)) for x in _COUNTERS + ["spend_hour"]])
    bad_hour = (c("hours") < 0) | (c("hours") > 23)
    repeated = F.count(F.lit(1)).over(Window.partitionBy(*FACT_KEY)) > 1
    checks = [
        ("null_counters", null_counters),
        ("missing_spend", missing_spend),
        ("spend_mismatch", mismatch),
        ("negative", negative),
        ("bad_hour", bad_hour),
        ("repeated_key", repeated),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    out = facts.select("id", reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


def tracking_quality_report(tracking: DataFrame, job: DataFrame, publishers: DataFrame) -> DataFrame:
    """Daily data-quality counts of the raw log."""
    event_time = uuid_event_time("create_time")
    ts = F.col("ts")
    missing_ts = ts.isNull() | (ts == "")
    flags = tracking.select(
        "event_date",
        "job_id",
        "publisher_id",
        F.when(F.col("create_time").isNull(), 1).otherwise(0).alias("null_key"),
        F.when(event_time.isNull(), 1).otherwise(0).alias("bad_key"),
        F.when(~missing_ts & parse_client_ts(ts).isNull(), 1).otherwise(0).alias("bad_ts"),
        F.when(missing_ts, 1).otherwise(0).alias("missing_ts"),
        F.when(~type_allowed(ALLOWED_EVENT_TYPES), 1).otherwise(0).alias("bad_type"),
        F.when(F.to_date(event_time) != F.col("event_date"), 1).otherwise(0).alias("date_mismatch"),
    )
    sums = ["null_key", "bad_key", "bad_ts", "missing_ts", "bad_type", "date_mismatch"]
    per = flags.groupBy("event_date", "job_id", "publisher_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(x) for x in sums]
    )
    jobs = job.select(F.col("id").alias("job_id"), F.lit(True).alias("job_known"))
    pubs = publishers.select(F.col("id").alias("publisher_id"), F.lit(True).alias("pub_known")).distinct()
    per = per.join(jobs, "job_id", "left").join(pubs, "publisher_id", "left")
    n = F.col("n")
    daily = per.groupBy("event_date").agg(
        F.sum(n).alias("row_count"),
        *[F.sum(x).alias(x) for x in sums],
        F.sum(F.when(F.col("job_id").isNull(), n).otherwise(0)).alias("null_job"),
        F.sum(F.when(F.col("job_id").isNotNull() & F.col("job_known").isNull(), n).otherwise(0)).alias("unknown_job"),
        F.sum(F.when(F.col("publisher_id").isNotNull() & F.col("pub_known").isNull(), n).otherwise(0)).alias(
            "unknown_publisher"
        ),
    )
    keys = (
        tracking.where(F.col("create_time").isNotNull())
        .groupBy("event_date", "create_time")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("event_date")
        .agg(F.sum(F.col("copies") - 1).alias("extra_copies"))
    )
    out = daily.join(keys, "event_date", "left")
    return out.select(
        "event_date",
        F.col("row_count").cast("bigint"),
        F.coalesce(F.col("extra_copies"), F.lit(0)).cast("bigint").alias("repeat_rows"),
        *[F.col(x).cast("bigint") for x in ["bad_key", "bad_ts", "missing_ts", "bad_type", "null_job", "unknown_job", "unknown_publisher", "date_mismatch"]],
    )


def unknown_job_events(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Jobs with counted events that the job dimension does not know."""
    events = clean_events(tracking, ALLOWED_EVENT_TYPES, ["job_id", "custom_track", "bid"])
    is_click = F.col("custom_track") == "click"
    per = events.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_click).alias("clicks"),
        F.coalesce(F.sum(F.when(is_click, bid4())), F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)").alias("spend"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return per.join(job.select(F.col("id").alias("job_id")), "job_id", "left_anti")


def unknown_publisher_events(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Publisher ids in the log that the publisher master does not know."""
    events = clean_events(tracking, None, ["publisher_id", "custom_track"])
    per = events.where(F.col("publisher_id").isNotNull()).groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("custom_track") == "click").alias("clicks")
    )
    return per.join(publishers.select(F.col("id").alias("publisher_id")), "publisher_id", "left_anti")


def campaign_mismatch_audit(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Events whose campaign differs from their job's current campaign."""
    events = clean_events(tracking, None, ["job_id", "campaign_id", "custom_track"])
    per = events.where(F.col("job_id").isNotNull()).groupBy("job_id", F.col("campaign_id").alias("event_campaign_id")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("custom_track") == "click").alias("clicks")
    )
    jobs = job.select(F.col("id").alias("job_id"), F.col("campaign_id").alias("job_campaign_id"))
    out = per.join(jobs, "job_id", "inner").where(
        F.col("event_campaign_id").isNull() | ~F.col("event_campaign_id").eqNullSafe(F.col("job_campaign_id"))
    )
    return out.select("job_id", "event_campaign_id", "job_campaign_id", "events", "clicks")


def ledger_continuity_audit(ledger: DataFrame) -> DataFrame:
    """Successful runs that did not move their pipeline's mark forward."""
    ok = ledger.where(F.col("status") == "SUCCESS")
    w = Window.partitionBy("pipeline_name").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    out = ok.select("id", "pipeline_name", "max_event_time", F.max("max_event_time").over(w).alias("prior_max"))
    return out.where(F.col("prior_max").isNotNull() & (F.col("max_event_time") <= F.col("prior_max")))


def compact_facts(facts: DataFrame) -> DataFrame:
    """One row per hour key: repeated rows summed, ``bid_set`` recomputed.

    ``bid_set`` is spend / clicks of the merged row, never an average of
    averages; NULL keys match each other as grouping keys do.
    """
    sums = ["clicks", "spend_hour", "conversion", "qualified_application", "disqualified_application", "impressions"]
    out = facts.groupBy(*FACT_KEY).agg(
        F.max("company_id").alias("company_id"),
        F.count(F.lit(1)).alias("rows_merged"),
        *[F.sum(x).alias(x) for x in sums],
    )
    clicks, spend = F.col("clicks"), F.col("spend_hour")
    # Exact money: spend to 4 places as a decimal, then half-up to cents.
    exact = F.try_divide(spend.cast("decimal(28,4)"), clicks.cast("decimal(20,0)"))
    bid_set = F.when((clicks != 0) & spend.isNotNull(), F.round(exact, 2))
    return out.select(
        *FACT_KEY,
        "company_id",
        "rows_merged",
        clicks.cast("bigint").alias("clicks"),
        bid_set.cast("double").alias("bid_set"),
        spend.cast("double").alias("spend_hour"),
        F.col("conversion").cast("bigint"),
        F.col("qualified_application").cast("bigint"),
        F.col("disqualified_application").cast("bigint"),
        F.col("impressions").cast("bigint"),
    )


def reconcile_history_with_tracking(history: DataFrame, built: DataFrame) -> DataFrame:
    """Legacy facts against facts rebuilt from the log, on days both cover.

    Both sides go through one union and one grouping on the hour key, which
    matches NULL keys with each other and needs a single shuffle.
    """
    common = history.select("dates").distinct().intersect(built.select("dates").distinct())
    h = history.join(common, "dates", "left_semi").select(
        *FACT_KEY,
        F.col("clicks").cast("bigint").alias("h_clicks"),
        F.col("spend_hour").cast("double").alias("h_spend"),
        F.lit(1).alias("h_rows"),
        F.lit(None).cast("bigint").alias("b_clicks"),
        F.lit(None).cast("double").alias("b_spend"),
        F.lit(0).alias("b_rows"),
    )
    b = built.join(common, "dates", "left_semi").select(
        *FACT_KEY,
        F.lit(None).cast("bigint").alias("h_clicks"),
        F.lit(None).cast("double").alias("h_spend"),
        F.lit(0).alias("h_rows"),
        F.col("clicks").cast("bigint").alias("b_clicks"),
        F.col("spend_hour").cast("double").alias("b_spend"),
        F.lit(1).alias("b_rows"),
    )
    out = h.unionByName(b).groupBy(*FACT_KEY).agg(
        F.sum("h_clicks").alias("history_clicks"),
        F.sum("b_clicks").alias("built_clicks"),
        F.sum("h_spend").alias("history_spend"),
        F.sum("b_spend").alias("built_spend"),
        F.sum("h_rows").alias("h_rows"),
        F.sum("b_rows").alias("b_rows"),
    )
    status = (
        F.when((F.col("h_rows") > 0) & (F.col("b_rows") > 0), "both")
        .when(F.col("h_rows") > 0, "history_only")
        .otherwise("built_only")
    )
    return out.select(
        *FACT_KEY, "history_clicks", "built_clicks", "history_spend", "built_spend", status.alias("status")
    )


def merge_facts(history: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Upsert: new rows replace every old row with the same hour key.

    Old rows without a new row stay unchanged; the anti-join matches NULL
    keys with each other.
    """
    keys = new_facts.select(*FACT_KEY).distinct()
    cond = [history[k].eqNullSafe(keys[k]) for k in FACT_KEY]
    kept = history.join(keys, cond, "left_anti")
    old = kept.select(
        "id",
        *FACT_KEY,
        "company_id",
        F.col("clicks").cast("bigint"),
        F.col("bid_set").cast("double"),
        F.col("spend_hour").cast("double"),
        F.col("conversion").cast("bigint"),
        F.col("qualified_application").cast("bigint"),
        F.col("disqualified_application").cast("bigint"),
        F.col("impressions").cast("int"),
        "sources",
        F.lit(None).cast("timestamp").alias("processed_at"),
    )
    new = new_facts.select(
        F.lit(None).cast("bigint").alias("id"),
        *FACT_KEY,
        "company_id",
        F.col("clicks").cast("bigint"),
        F.col("bid_set").cast("double"),
        F.col("spend_hour").cast("double"),
        F.col("conversion").cast("bigint"),
        F.col("qualified_application").cast("bigint"),
        F.col("disqualified_application").cast("bigint"),
        F.lit(None).cast("int").alias("impressions"),
        "sources",
        "processed_at",
    )
    return old.unionByName(new)


# ---------------------------------------------------------------- reference SQL (DuckDB)


_DEDUPED_TIMED_SQL = f"""
SELECT * FROM ({_DEC}) WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY ts, job_id, bid, custom_track, publisher_id, campaign_id, group_id, id, uid) = 1
"""

CLOCK_SKEW_AUDIT_SQL = f"""
SELECT day, count(*)::BIGINT AS events, count(a)::BIGINT AS compared,
       count(CASE WHEN a > 1000 THEN 1 END)::BIGINT AS over_1s,
       count(CASE WHEN a > 3600000 THEN 1 END)::BIGINT AS over_1h,
       max(a)::BIGINT AS max_abs_skew_ms
FROM (SELECT CAST(event_time AS DATE) AS day, abs(epoch_ms({_TS}) - epoch_ms(event_time)) AS a
      FROM ({_DEDUPED_TIMED_SQL}))
GROUP BY day
"""

AUDIT_FACT_HISTORY_SQL = """
SELECT id, reasons FROM (
  SELECT id, list_filter([
    CASE WHEN clicks IS NULL OR conversion IS NULL OR qualified_application IS NULL
              OR disqualified_application IS NULL THEN 'null_counters' END,
    CASE WHEN clicks > 0 AND spend_hour IS NULL THEN 'missing_spend' END,
    CASE WHEN clicks > 0 AND bid_set IS NOT NULL AND spend_hour IS NOT NULL
              AND abs(spend_hour - bid_set * clicks) > 0.005 * clicks + 0.01 THEN 'spend_mismatch' END,
    CASE WHEN clicks < 0 OR conversion < 0 OR qualified_application < 0
              OR disqualified_application < 0 OR spend_hour < 0 THEN 'negative' END,
    CASE WHEN hours < 0 OR hours > 23 THEN 'bad_hour' END,
    CASE WHEN count(*) OVER (PARTITION BY dates, hours, job_id, publisher_id, campaign_id, group_id) > 1
         THEN 'repeated_key' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM fact_history)
WHERE len(reasons) > 0
"""

TRACKING_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT * FROM ({_DEC})),
daily AS (
  SELECT event_date, count(*)::BIGINT AS row_count,
         count(CASE WHEN event_time IS NULL THEN 1 END)::BIGINT AS bad_key,
         count(CASE WHEN ts IS NOT NULL AND ts <> '' AND {_TS} IS NULL THEN 1 END)::BIGINT AS bad_ts,
         count(CASE WHEN ts IS NULL OR ts = '' THEN 1 END)::BIGINT AS missing_ts,
         count(CASE WHEN custom_track IS NULL OR custom_track NOT IN
                    ('click', 'conversion', 'qualified', 'unqualified') THEN 1 END)::BIGINT AS bad_type,
         count(CASE WHEN job_id IS NULL THEN 1 END)::BIGINT AS null_job,
         count(CASE WHEN job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job) THEN 1 END)::BIGINT AS unknown_job,
         count(CASE WHEN publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT id FROM master_publisher)
               THEN 1 END)::BIGINT AS unknown_publisher,
         count(CASE WHEN CAST(event_time AS DATE) <> event_date THEN 1 END)::BIGINT AS date_mismatch,
         count(CASE WHEN create_time IS NULL THEN 1 END) AS null_keys
  FROM d GROUP BY event_date),
keys AS (SELECT event_date, count(*) AS k FROM (SELECT DISTINCT event_date, create_time FROM tracking
                                               WHERE create_time IS NOT NULL) GROUP BY event_date)
SELECT daily.event_date, row_count, (row_count - coalesce(k, 0) - null_keys)::BIGINT AS repeat_rows,
       bad_key, bad_ts, missing_ts, bad_type, null_job, unknown_job, unknown_publisher, date_mismatch
FROM daily LEFT JOIN keys USING (event_date)
"""

UNKNOWN_JOB_EVENTS_SQL = f"""
SELECT job_id, count(*)::BIGINT AS events, count(CASE WHEN custom_track = 'click' THEN 1 END)::BIGINT AS clicks,
       coalesce(sum(CASE WHEN custom_track = 'click' THEN bid::DECIMAL(18,4) END), 0)::DECIMAL(28,4) AS spend,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({_DEDUPED_TIMED_SQL})
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
  AND job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job)
GROUP BY job_id
"""

UNKNOWN_PUBLISHER_EVENTS_SQL = f"""
SELECT publisher_id, count(*)::BIGINT AS events,
       count(CASE WHEN custom_track = 'click' THEN 1 END)::BIGINT AS clicks
FROM ({_DEDUPED_TIMED_SQL})
WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT id FROM master_publisher)
GROUP BY publisher_id
"""

CAMPAIGN_MISMATCH_AUDIT_SQL = f"""
SELECT e.job_id, e.campaign_id AS event_campaign_id, j.campaign_id AS job_campaign_id,
       count(*)::BIGINT AS events, count(CASE WHEN e.custom_track = 'click' THEN 1 END)::BIGINT AS clicks
FROM ({_DEDUPED_TIMED_SQL}) e JOIN job j ON j.id = e.job_id
WHERE e.campaign_id IS NULL OR e.campaign_id IS DISTINCT FROM j.campaign_id
GROUP BY 1, 2, 3
"""

LEDGER_CONTINUITY_AUDIT_SQL = """
SELECT id, pipeline_name, max_event_time, prior_max FROM (
  SELECT id, pipeline_name, max_event_time,
         max(max_event_time) OVER (PARTITION BY pipeline_name ORDER BY id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM events_metadata WHERE status = 'SUCCESS')
WHERE prior_max IS NOT NULL AND max_event_time <= prior_max
"""

RECONCILE_HISTORY_WITH_TRACKING_SQL = f"""
WITH built AS ({_FACTS}),
days AS (SELECT DISTINCT dates FROM fact_history INTERSECT SELECT DISTINCT dates FROM built),
h AS (SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
             sum(clicks)::BIGINT AS history_clicks, sum(spend_hour)::DOUBLE AS history_spend
      FROM fact_history WHERE dates IN (SELECT dates FROM days) GROUP BY ALL),
b AS (SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
             clicks AS built_clicks, spend_hour::DOUBLE AS built_spend
      FROM built WHERE dates IN (SELECT dates FROM days))
SELECT coalesce(h.dates, b.dates) AS dates, coalesce(h.hours, b.hours) AS hours,
       CASE WHEN h.dates IS NOT NULL THEN h.job_id ELSE b.job_id END AS job_id,
       CASE WHEN h.dates IS NOT NULL THEN h.publisher_id ELSE b.publisher_id END AS publisher_id,
       CASE WHEN h.dates IS NOT NULL THEN h.campaign_id ELSE b.campaign_id END AS campaign_id,
       CASE WHEN h.dates IS NOT NULL THEN h.group_id ELSE b.group_id END AS group_id,
       history_clicks, built_clicks, history_spend, built_spend,
       CASE WHEN h.dates IS NOT NULL AND b.dates IS NOT NULL THEN 'both'
            WHEN h.dates IS NOT NULL THEN 'history_only' ELSE 'built_only' END AS status
FROM h FULL OUTER JOIN b
  ON h.dates = b.dates AND h.hours = b.hours AND h.job_id IS NOT DISTINCT FROM b.job_id
 AND h.publisher_id IS NOT DISTINCT FROM b.publisher_id AND h.campaign_id IS NOT DISTINCT FROM b.campaign_id
 AND h.group_id IS NOT DISTINCT FROM b.group_id
"""
