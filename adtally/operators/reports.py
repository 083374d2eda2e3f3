"""Reports over the fact table, the run ledger and the raw log.

Every report aggregates before it joins: the dimension side of each join
(company, publisher, ad group) then meets one row per key instead of one per
fact or event.  Ranked and running outputs use window functions over
already-aggregated rows; the top-k keeps a partial ``WindowGroupLimit`` below
its shuffle, so a campaign with a third of all jobs still sends only k rows
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import MONEY

from adtally.functions.timeuuid import DECODED_TRACKING_SQL, uuid_unix_micros
from adtally.operators.events import clean_events, dedupe_events
from adtally.schemas import ALLOWED_EVENT_TYPES
from adtally.sources.dimensions import parse_publisher_settings


def _sum0(c: str):
    """Sum ignoring NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def pct(num, den):
    """num / den * 100, half-up to 2 places, as decimal(20,2); NULL when den is 0."""
    n = num.cast("decimal(20,0)") * F.lit(100)
    d = den.cast("decimal(20,0)")
    return F.when(den != 0, F.round(F.try_divide(n, d), 2)).cast("decimal(20,2)")


def _spend(c: str = "spend_hour"):
    """Summed money, exact: 0.1 and 0.2 make 0.3."""
    return F.sum(F.col(c).cast(MONEY))


# ---------------------------------------------------------------- fact table


def campaign_spend(facts: DataFrame) -> DataFrame:
    """Clicks and spend per campaign, highest spend first."""
    return (
        facts.groupBy("campaign_id")
        .agg(
            F.sum("clicks").cast("bigint").alias("total_clicks"),
            _spend().cast("double").alias("total_spend"),
        )
        .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("campaign_id"))
    )


def job_conversion_rate(facts: DataFrame) -> DataFrame:
    """Conversions as a percentage of clicks per job, highest rate first."""
    agg = facts.groupBy("job_id").agg(
        _sum0("clicks").alias("total_clicks"), _sum0("conversion").alias("total_conversions")
    )
    return agg.withColumn(
        "conversion_rate_pct", pct(F.col("total_conversions"), F.col("total_clicks"))
    ).orderBy(F.desc_nulls_last("conversion_rate_pct"), F.asc_nulls_last("job_id"))


LATEST_FACT_COLUMNS = [
    "id", "job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id",
    "clicks", "bid_set", "spend_hour", "conversion",
]


def latest_facts(facts: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent fact rows by date and hour; id breaks ties."""
    return facts.select(*LATEST_FACT_COLUMNS).orderBy(
        F.desc("dates"), F.desc("hours"), F.asc("id")
    ).limit(n)


def company_spend_report(facts: DataFrame, company: DataFrame) -> DataFrame:
    """Spend, clicks and applications per advertiser with its name."""
    agg = facts.groupBy("company_id").agg(
        _sum0("clicks").alias("total_clicks"),
        _sum0("conversion").alias("total_conversions"),
        _sum0("qualified_application").alias("total_qualified"),
        _spend().cast("double").alias("total_spend"),
    )
    names = company.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    return agg.join(names, "company_id", "left").select(
        "company_id", "company_name", "total_clicks", "total_conversions", "total_qualified", "total_spend"
    )


def publisher_funnel(facts: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per channel: clicks, applications, qualification and their rates."""
    agg = facts.groupBy("publisher_id").agg(
        _sum0("clicks").alias("clicks"),
        _sum0("conversion").alias("conversions"),
        _sum0("qualified_application").alias("qualified"),
        _sum0("disqualified_application").alias("disqualified"),
        F.coalesce(_spend(), F.lit(0)).cast("double").alias("spend"),
    )
    names = publishers.select(F.col("id").alias("publisher_id"), "publisher_name")
    out = agg.join(names, "publisher_id", "left")
    return out.select(
        "publisher_id",
        "publisher_name",
        "clicks",
        "conversions",
        "qualified",
        "disqualified",
        "spend",
        pct(F.col("conversions"), F.col("clicks")).alias("conversion_rate_pct"),
        pct(F.col("qualified"), F.col("qualified") + F.col("disqualified")).alias("qualified_share_pct"),
    )


def group_budget_utilization(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Each ad group's spend against its budget."""
    spend = (
        facts.where(F.col("group_id").isNotNull() & (F.col("group_id") != 0))
        .groupBy("group_id")
        .agg(_spend().alias("spend"))
    )
    g = groups.select(F.col("id").alias("group_id"), "company_id", "campaign_id", F.col("budget_group").alias("budget"))
    out = g.join(spend, "group_id", "left").withColumn(
        "spend", F.coalesce(F.col("spend"), F.lit(0))
    )
    budget = F.col("budget")
    return out.select(
        "group_id",
        "company_id",
        "campaign_id",
        F.col("spend").cast("double"),
        budget.cast("double").alias("budget"),
        F.when(budget.isNotNull() & (budget != 0), F.round(F.col("spend").cast(MONEY) * 100 / budget.cast(MONEY), 2).cast("double"))
        .alias("utilization_pct"),
        F.when(budget.isNotNull(), F.col("spend") > budget.cast(MONEY)).alias("over_budget"),
    )


def publisher_country_spend(facts: DataFrame, publishers: DataFrame) -> DataFrame:
    """Clicks and spend per publisher and target market.

    The facts carry no country, so a publisher's totals are shown against
    each distinct country of its target list, with ``spend_share`` the
    spend split evenly over those countries.  A publisher with no list, or
    missing from the publisher master, gets one row with a NULL country, so
    ``spend_share`` sums to the whole fact-table spend.  The facts are summed
    per publisher before the join, and the list is exploded on the
    publisher side, so nothing grows with the fact table but the one sum.
    """
    per = facts.groupBy("publisher_id").agg(
        _sum0("clicks").alias("clicks"),
        F.coalesce(_spend(), F.lit(0)).cast("double").alias("spend"),
    )
    settings = parse_publisher_settings(publishers).select(
        F.col("id").alias("publisher_id"), F.array_distinct("countries").alias("countries")
    )
    n = F.coalesce(F.size("countries"), F.lit(0))
    joined = per.join(settings, "publisher_id", "left").withColumn("countries_targeted", n.cast("int"))
    return joined.select(
        "publisher_id",
        F.explode_outer(F.when(F.col("countries_targeted") > 0, F.col("countries"))).alias("country"),
        "countries_targeted",
        "clicks",
        "spend",
        (F.col("spend") / F.greatest(F.col("countries_targeted"), F.lit(1))).alias("spend_share"),
    )


def campaign_spend_pacing(facts: DataFrame) -> DataFrame:
    """Daily spend per campaign with the running total to date."""
    daily = facts.groupBy("campaign_id", "dates").agg(
        _sum0("clicks").alias("day_clicks"),
        F.coalesce(_spend(), F.lit(0)).cast("double").alias("day_spend"),
    )
    w = Window.partitionBy("campaign_id").orderBy("dates").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "campaign_id", "dates", "day_clicks", "day_spend", F.sum("day_spend").over(w).alias("cumulative_spend")
    )


def top_jobs_by_spend_per_campaign(facts: DataFrame, k: int = 3) -> DataFrame:
    """The k jobs with the most spend in each campaign (ranks never tie)."""
    spend = (
        facts.where(F.col("job_id").isNotNull())
        .groupBy("campaign_id", "job_id")
        .agg(_spend().alias("spend"))
        .where(F.col("spend").isNotNull())
    )
    w = Window.partitionBy("campaign_id").orderBy(F.desc("spend"), F.asc("job_id"))
    ranked = spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("campaign_id", "rank", "job_id", F.col("spend").cast("double"))


def publisher_share_of_campaign(facts: DataFrame) -> DataFrame:
    """Each publisher's share of its campaign's spend."""
    spend = facts.groupBy("campaign_id", "publisher_id").agg(
        F.coalesce(_spend(), F.lit(0)).cast("double").alias("spend")
    )
    # A campaign holds at most one row per publisher here, so the window's
    # partitions stay small however hot the campaign is.
    total = F.sum("spend").over(Window.partitionBy("campaign_id"))
    out = spend.withColumn("campaign_spend", total)
    return out.withColumn(
        "share", F.when(F.col("campaign_spend") != 0, F.col("spend") / F.col("campaign_spend"))
    )


def spend_rollup_company_campaign_group(facts: DataFrame) -> DataFrame:
    """Spend and clicks with company, campaign and group subtotals and a total."""
    out = facts.rollup("company_id", "campaign_id", "group_id").agg(
        F.grouping_id().alias("gid"),
        _sum0("clicks").alias("clicks"),
        _spend().cast("double").alias("spend"),
    )
    level = F.lit(3) - F.bit_count("gid")
    return out.select(level.cast("int").alias("level"), "company_id", "campaign_id", "group_id", "clicks", "spend")


# ---------------------------------------------------------------- ledger


def recent_runs(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The n latest ledger rows, every pipeline and status included."""
    cols = ["id", "pipeline_name", "max_event_time", "min_event_time", "row_count", "status", "created_at"]
    return ledger.select(*cols).orderBy(F.desc_nulls_last("created_at"), F.desc("id")).limit(n)


# ---------------------------------------------------------------- raw log


def tracking_count(tracking: DataFrame) -> DataFrame:
    """Stored rows, and distinct (event_date, create_time) events."""
    key = F.when(F.col("create_time").isNotNull(), F.struct("event_date", "create_time"))
    return tracking.agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count_distinct(key).alias("distinct_events")
    )


def tracking_day_head(tracking: DataFrame, day, n: int = 10) -> DataFrame:
    """The first n distinct events stored for one day, in key-time order."""
    cols = ["event_date", "create_time", "ts", "custom_track", "job_id", "publisher_id", "bid"]
    day_rows = dedupe_events(tracking.where(F.col("event_date") == F.lit(day).cast("date")).select(*cols))
    return day_rows.orderBy(
        F.asc_nulls_last(uuid_unix_micros("create_time")), F.asc("create_time")
    ).limit(n)


def event_type_counts(tracking: DataFrame, day) -> DataFrame:
    """Rows per exact type text on one day, NULL and empty apart."""
    return (
        tracking.where(F.col("event_date") == F.lit(day).cast("date"))
        .groupBy("custom_track")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def daily_event_type_pivot(tracking: DataFrame) -> DataFrame:
    """Per stored day, the four counted types side by side and all others."""
    ct = F.col("custom_track")
    cols = [F.count_if(ct == F.lit(t)).alias(t) for t in ALLOWED_EVENT_TYPES]
    out = tracking.groupBy("event_date").agg(F.count(F.lit(1)).alias("_rows"), *cols)
    other = F.col("_rows") - sum(F.col(t) for t in ALLOWED_EVENT_TYPES)
    return out.select("event_date", *ALLOWED_EVENT_TYPES, other.alias("other"))


def jobs_without_traffic(job: DataFrame, tracking: DataFrame) -> DataFrame:
    """Open jobs that no tracking row names.

    The log's job ids are reduced to distinct values first (a map-side
    partial aggregate), so a hot job is one row per map task, not a tenth of
    the log on one reducer.
    """
    seen = tracking.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    open_jobs = job.where(F.col("status") == 1).select("id", "company_id", "campaign_id", "created_date")
    return open_jobs.join(seen, open_jobs["id"] == seen["job_id"], "left_anti")


def daily_active_jobs(tracking: DataFrame) -> DataFrame:
    """Per UTC day: distinct clicked jobs and publishers, and clicks."""
    clicks = clean_events(tracking, ["click"], ["job_id", "publisher_id"])
    return clicks.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("job_id").alias("active_jobs"),
        F.count_distinct("publisher_id").alias("active_publishers"),
        F.count(F.lit(1)).alias("clicks"),
    )


def hourly_traffic_profile(tracking: DataFrame) -> DataFrame:
    """Clicks and applications by UTC hour of day over the whole log."""
    events = clean_events(tracking, ALLOWED_EVENT_TYPES, ["custom_track"])
    out = events.groupBy(F.hour("event_time").alias("hour_of_day")).agg(
        F.count_if(F.col("custom_track") == "click").alias("clicks"),
        F.count_if(F.col("custom_track") == "conversion").alias("applications"),
        F.count_distinct(F.to_date("event_time")).alias("days"),
    )
    return out.withColumn("clicks_per_day", F.col("clicks") / F.col("days"))


def unique_visitors_per_campaign(tracking: DataFrame) -> DataFrame:
    """Exact distinct clicking visitors and signed-in users per campaign."""
    clicks = clean_events(tracking, ["click"], ["campaign_id", "id", "uid"])
    return clicks.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("id").alias("visitors"),
        F.count_distinct("uid").alias("users"),
    )


def approx_unique_visitors_per_campaign(tracking: DataFrame, lg_registers: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct clicking visitors per campaign.

    A campaign's sketch is one binary value of 2 ** `lg_registers` bytes, with a
    relative standard error of about 1 %.  Sketches merge in any order, so the
    error bound holds however the log is partitioned.
    """
    clicks = clean_events(tracking, ["click"], ["campaign_id", "id"])
    visitor = F.when(F.col("id").isNotNull(), F.xxhash64("id"))  # a sketch would skip an empty text
    return clicks.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.hll_sketch_estimate(F.hll_sketch_agg(visitor, lg_registers)).cast("double").alias("visitors_estimate"),
    )


def approx_bid_quantiles_per_publisher(tracking: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile click bid per channel."""
    clicks = clean_events(tracking, ["click"], ["publisher_id", "bid"]).where(F.col("bid").isNotNull())
    bid = F.col("bid").cast("decimal(18,4)").cast("double")
    q = F.percentile_approx(bid, [0.5, 0.9, 0.99], accuracy)
    out = clicks.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("clicks"), q.alias("q"))
    return out.select(
        "publisher_id", "clicks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _pct_sql(num: str, den: str) -> str:
    return (
        f"CAST(CAST(sign({num}) * sign({den}) * ((abs({num}) * 200 + abs({den})) "
        f"// nullif(2 * abs({den}), 0)) AS DECIMAL(20,0)) * 0.01::DECIMAL(3,2) AS DECIMAL(20,2))"
    )


CAMPAIGN_SPEND_SQL = """
SELECT campaign_id, sum(clicks)::BIGINT AS total_clicks, sum(spend_hour)::DOUBLE AS total_spend
FROM fact_history GROUP BY campaign_id
ORDER BY total_spend DESC NULLS LAST, campaign_id NULLS LAST
"""

PUBLISHER_COUNTRY_SPEND_SQL = """
WITH per AS (
  SELECT publisher_id, coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(spend_hour), 0)::DOUBLE AS spend
  FROM fact_history GROUP BY publisher_id),
pub AS (
  SELECT id AS publisher_id,
         list_distinct(list_filter(list_transform(string_split(countries, ','), lambda x: trim(x)),
                                   lambda x: x <> '')) AS cs
  FROM master_publisher),
j AS (
  SELECT per.*, pub.cs, coalesce(len(pub.cs), 0)::INTEGER AS countries_targeted
  FROM per LEFT JOIN pub USING (publisher_id))
SELECT publisher_id, unnest(CASE WHEN countries_targeted > 0 THEN cs ELSE [NULL::VARCHAR] END) AS country,
       countries_targeted, clicks, spend, spend / greatest(countries_targeted, 1) AS spend_share
FROM j
"""

JOB_CONVERSION_RATE_SQL = f"""
SELECT job_id, total_clicks, total_conversions,
       {_pct_sql('total_conversions * 100', 'total_clicks')} AS conversion_rate_pct
FROM (SELECT job_id, coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
             coalesce(sum(conversion), 0)::BIGINT AS total_conversions
      FROM fact_history GROUP BY job_id)
ORDER BY conversion_rate_pct DESC NULLS LAST, job_id NULLS LAST
"""

LATEST_FACTS_SQL = """
SELECT id, job_id, dates, hours, publisher_id, campaign_id, group_id, clicks, bid_set, spend_hour, conversion
FROM fact_history ORDER BY dates DESC, hours DESC, id LIMIT 10
"""

COMPANY_SPEND_REPORT_SQL = """
SELECT f.company_id, c.name AS company_name, f.total_clicks, f.total_conversions, f.total_qualified, f.total_spend
FROM (SELECT company_id, coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
             coalesce(sum(conversion), 0)::BIGINT AS total_conversions,
             coalesce(sum(qualified_application), 0)::BIGINT AS total_qualified,
             sum(spend_hour)::DOUBLE AS total_spend
      FROM fact_history GROUP BY company_id) f
LEFT JOIN company c ON c.id = f.company_id
"""

PUBLISHER_FUNNEL_SQL = f"""
SELECT f.publisher_id, p.publisher_name, clicks, conversions, qualified, disqualified, spend,
       {_pct_sql('conversions * 100', 'clicks')} AS conversion_rate_pct,
       {_pct_sql('qualified * 100', '(qualified + disqualified)')} AS qualified_share_pct
FROM (SELECT publisher_id, coalesce(sum(clicks), 0)::BIGINT AS clicks,
             coalesce(sum(conversion), 0)::BIGINT AS conversions,
             coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
             coalesce(sum(disqualified_application), 0)::BIGINT AS disqualified,
             coalesce(sum(spend_hour), 0)::DOUBLE AS spend
      FROM fact_history GROUP BY publisher_id) f
LEFT JOIN master_publisher p ON p.id = f.publisher_id
"""

# Money in ten-thousandths as integers, so that half a hundredth rounds up exactly.
GROUP_BUDGET_UTILIZATION_SQL = """
SELECT group_id, company_id, campaign_id, spend / 10000.0::DOUBLE AS spend, budget_group::DOUBLE AS budget,
       CASE WHEN budget <> 0 THEN (sign(spend) * ((20000 * abs(spend) + budget) // (2 * budget)))::DOUBLE / 100
       END AS utilization_pct,
       spend > budget AS over_budget
FROM (SELECT g.id AS group_id, g.company_id, g.campaign_id, g.budget_group, coalesce(s.spend, 0)::HUGEINT AS spend,
             (g.budget_group::DECIMAL(18,4) * 10000)::HUGEINT AS budget
      FROM ad_group g
      LEFT JOIN (SELECT group_id, sum(spend_hour::DECIMAL(18,4)) * 10000 AS spend FROM fact_history
                 WHERE group_id IS NOT NULL AND group_id <> 0 GROUP BY group_id) s ON s.group_id = g.id)
"""

CAMPAIGN_SPEND_PACING_SQL = """
SELECT campaign_id, dates, day_clicks, day_spend,
       sum(day_spend) OVER (PARTITION BY campaign_id ORDER BY dates ROWS UNBOUNDED PRECEDING) AS cumulative_spend
FROM (SELECT campaign_id, dates, coalesce(sum(clicks), 0)::BIGINT AS day_clicks,
             coalesce(sum(spend_hour), 0)::DOUBLE AS day_spend
      FROM fact_history GROUP BY campaign_id, dates)
"""

TOP_JOBS_BY_SPEND_PER_CAMPAIGN_SQL = """
SELECT campaign_id, rank::INTEGER AS rank, job_id, spend FROM (
  SELECT campaign_id, job_id, spend,
         row_number() OVER (PARTITION BY campaign_id ORDER BY spend DESC, job_id) AS rank
  FROM (SELECT campaign_id, job_id, sum(spend_hour)::DOUBLE AS spend FROM fact_history
        WHERE job_id IS NOT NULL GROUP BY campaign_id, job_id)
  WHERE spend IS NOT NULL)
WHERE rank <= 3
"""

PUBLISHER_SHARE_OF_CAMPAIGN_SQL = """
SELECT campaign_id, publisher_id, spend, campaign_spend,
       CASE WHEN campaign_spend <> 0 THEN spend / campaign_spend END AS share
FROM (SELECT campaign_id, publisher_id, spend,
             sum(spend) OVER (PARTITION BY campaign_id) AS campaign_spend
      FROM (SELECT campaign_id, publisher_id, coalesce(sum(spend_hour), 0)::DOUBLE AS spend
            FROM fact_history GROUP BY campaign_id, publisher_id))
"""

SPEND_ROLLUP_COMPANY_CAMPAIGN_GROUP_SQL = """
SELECT (3 - bit_count(grouping(company_id, campaign_id, group_id)::INTEGER))::INTEGER AS level,
       company_id, campaign_id, group_id,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, sum(spend_hour)::DOUBLE AS spend
FROM fact_history GROUP BY ROLLUP (company_id, campaign_id, group_id)
"""

RECENT_RUNS_SQL = """
SELECT id, pipeline_name, max_event_time, min_event_time, row_count, status, created_at
FROM events_metadata ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10
"""

TRACKING_COUNT_SQL = """
SELECT count(*)::BIGINT AS stored_rows,
       (SELECT count(*) FROM (SELECT DISTINCT event_date, create_time FROM tracking
                              WHERE create_time IS NOT NULL))::BIGINT AS distinct_events
FROM tracking
"""

TRACKING_DAY_HEAD_SQL = f"""
SELECT event_date, create_time, ts, custom_track, job_id, publisher_id, bid FROM (
  SELECT * FROM ({DECODED_TRACKING_SQL})
  WHERE event_date = DATE '2026-03-29' AND create_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY ts) = 1)
ORDER BY event_us NULLS LAST, create_time LIMIT 10
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT custom_track, count(*)::BIGINT AS events FROM tracking
WHERE event_date = DATE '2026-03-29' GROUP BY custom_track
"""

DAILY_EVENT_TYPE_PIVOT_SQL = """
SELECT event_date,
       count(CASE WHEN custom_track = 'click' THEN 1 END)::BIGINT AS click,
       count(CASE WHEN custom_track = 'conversion' THEN 1 END)::BIGINT AS conversion,
       count(CASE WHEN custom_track = 'qualified' THEN 1 END)::BIGINT AS qualified,
       count(CASE WHEN custom_track = 'unqualified' THEN 1 END)::BIGINT AS unqualified,
       count(CASE WHEN custom_track IS NULL OR custom_track NOT IN
             ('click', 'conversion', 'qualified', 'unqualified') THEN 1 END)::BIGINT AS other
FROM tracking GROUP BY event_date
"""

JOBS_WITHOUT_TRAFFIC_SQL = """
SELECT id, company_id, campaign_id, created_date FROM job
WHERE status = 1 AND id NOT IN (SELECT job_id FROM tracking WHERE job_id IS NOT NULL)
"""

_CLICKS_SQL = f"""
SELECT * FROM ({DECODED_TRACKING_SQL})
WHERE event_time IS NOT NULL AND custom_track = 'click'
QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY ts, job_id, bid, custom_track, publisher_id, campaign_id, group_id, id, uid) = 1
"""

DAILY_ACTIVE_JOBS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT job_id)::BIGINT AS active_jobs,
       count(DISTINCT publisher_id)::BIGINT AS active_publishers, count(*)::BIGINT AS clicks
FROM ({_CLICKS_SQL}) GROUP BY 1
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       count(CASE WHEN custom_track = 'click' THEN 1 END)::BIGINT AS clicks,
       count(CASE WHEN custom_track = 'conversion' THEN 1 END)::BIGINT AS applications,
       count(DISTINCT CAST(event_time AS DATE))::BIGINT AS days,
       count(CASE WHEN custom_track = 'click' THEN 1 END) / count(DISTINCT CAST(event_time AS DATE)) AS clicks_per_day
FROM (SELECT * FROM ({DECODED_TRACKING_SQL})
      WHERE event_time IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
      QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY ts, job_id, bid, custom_track, publisher_id, campaign_id, group_id, id, uid) = 1)
GROUP BY 1
"""

UNIQUE_VISITORS_PER_CAMPAIGN_SQL = f"""
SELECT campaign_id, count(*)::BIGINT AS clicks, count(DISTINCT id)::BIGINT AS visitors,
       count(DISTINCT uid)::BIGINT AS users
FROM ({_CLICKS_SQL}) GROUP BY campaign_id
"""
