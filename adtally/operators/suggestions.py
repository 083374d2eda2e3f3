"""Jobs that the same visitors clicked, for suggestions on a job's page.

Two jobs are as alike as the share of their visitors who clicked both.  Visitors
with few jobs are joined with themselves, job by job, and the pairs are counted
before they are shuffled.  The pairs of a visitor with very many jobs would be
their square, so for those visitors the jobs are cut into blocks instead: a task
counts the shared visitors of two blocks as a matrix product and keeps only each
job's best partners.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import is_type
from adtally.operators.events import clean_events
from adtally.session import ensure_checkpoint_dir

PAIR_SCHEMA = "job_id long, also_job_id long, shared_visitors long, either long"


def clicked_jobs(tracking: DataFrame) -> DataFrame:
    """Every visitor's clicked jobs, once each (``id``, ``job_id``)."""
    clicks = clean_events(tracking, None, ["custom_track", "id", "job_id"]).where(is_type("click"))
    return clicks.select("id", "job_id").dropna().distinct()


def _best_of_blocks(best: int):
    """The best partners in one block of jobs for each job of another.

    Rows with ``side`` 0 and 1 are the jobs of either block with their busy
    visitors; rows with side 2 count further shared visitors of two jobs.
    """

    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        own, other, more = (table.filter(pa.array(side == s)) for s in (0, 1, 2))
        own, other = own.sort_by("job_id"), other.sort_by("job_id")
        jobs, partners = own["job_id"].to_numpy(), other["job_id"].to_numpy()
        shared = np.zeros((len(jobs), len(partners)))
        np.add.at(
            shared,
            (np.searchsorted(jobs, more["job_id"].to_numpy()), np.searchsorted(partners, more["also_job_id"].to_numpy())),
            more["visitors"].to_numpy(),
        )
        rows, people = [], []
        for half in (own, other):
            lists = half["people"].combine_chunks()
            rows.append(np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())))
            people.append(lists.flatten().to_numpy())
        both = np.intersect1d(*people)
        for first in range(0, len(both), 1024):
            some, halves = both[first : first + 1024], []
            for row, person, size in zip(rows, people, shared.shape):
                at = np.minimum(np.searchsorted(some, person), len(some) - 1)
                hit = some[at] == person
                clicked = np.zeros((size, len(some)), np.float32)
                clicked[row[hit], at[hit]] = 1
                halves.append(clicked)
            shared += halves[0] @ halves[1].T
        shared[jobs[:, None] == partners] = 0
        either = own["visitors"].to_numpy()[:, None] + other["visitors"].to_numpy() - shared
        score = shared / either
        bar = np.partition(score, -best, axis=1)[:, -best, None] if len(partners) > best else 0.0
        a, b = np.nonzero((score >= bar) & (shared > 0))
        order = np.lexsort((b, -score[a, b], a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        a, b = a[rank < best], b[rank < best]
        whole = lambda x: x[a, b].astype(np.int64)
        return pa.table({"job_id": jobs[a], "also_job_id": partners[b], "shared_visitors": whole(shared), "either": whole(either)})

    return run


def also_clicked_jobs(
    visits: DataFrame, job: DataFrame, best: int = 10, busy_from: int = 256, block_jobs: int = 2048
) -> DataFrame:
    """For each clicked job, the ``best`` open jobs that share most of its visitors.

    ``visits`` has every visitor's jobs once (see ``clicked_jobs``).  ``score`` is
    the visitors of both jobs over the visitors of either; ties go to the smaller
    ``also_job_id``.  Jobs that share no visitor with an open job have no row.

    Visitors with ``busy_from`` jobs or more are counted in blocks of about
    ``block_jobs`` jobs; neither number changes the result.  A job's best partners
    are among the best of each block, as visitors outside the blocks only add
    pairs that are counted in full.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    activity = visits.groupBy("id").agg(F.count("*").alias("jobs")).withColumn("busy", F.col("jobs") >= busy_from)
    seen = visits.join(activity, "id")
    offered = job.where("status = 1").select(F.col("id").alias("job_id"), F.lit(True).alias("is_open"))
    facts = seen.groupBy("job_id").agg(F.count("*").alias("visitors"), F.bool_or("busy").alias("blocked"))
    facts = facts.join(offered, "job_id", "left").checkpoint()
    known = seen.join(facts, "job_id")

    own = known.where("not busy").select("id", "job_id", "visitors", "blocked")
    other = known.where("not busy and is_open").select(
        "id", F.col("job_id").alias("also_job_id"), F.col("visitors").alias("also_visitors"), F.col("blocked").alias("also_blocked")
    )
    pairs = (
        own.join(other, "id")
        .where("job_id <> also_job_id")
        .groupBy("job_id", "also_job_id", "visitors", "also_visitors", (F.col("blocked") & F.col("also_blocked")).alias("blocked"))
        .agg(F.count("*").alias("shared_visitors"))
    )
    either = (F.col("visitors") + F.col("also_visitors") - F.col("shared_visitors")).alias("either")
    found = pairs
    n_blocked = facts.where("blocked").count()
    if n_blocked:
        found = pairs.where("not blocked")
    found = found.select("job_id", "also_job_id", "shared_visitors", either)
    if n_blocked:
        blocks = math.ceil(n_blocked / block_jobs)
        block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
        # Numbers stand for the busy visitors; the checkpoint keeps them through lost tasks.
        people = activity.where("busy").select("id", F.monotonically_increasing_id().alias("person")).checkpoint()
        members = (
            known.where("busy")
            .join(people, "id")
            .groupBy("job_id", "visitors", "is_open")
            .agg(F.collect_list("person").alias("people"))
        )
        every = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
        no_job, nobody = F.lit(None).cast("long").alias("also_job_id"), F.array().cast("array<bigint>").alias("people")
        rows = (
            members.select(block("job_id").alias("a"), every.alias("b"), F.lit(0).alias("side"), "job_id", no_job, "visitors", "people")
            .union(
                members.where("is_open").select(
                    every.alias("a"), block("job_id").alias("b"), F.lit(1).alias("side"), "job_id", no_job, "visitors", "people"
                )
            )
            .union(
                pairs.where("blocked").select(
                    block("job_id").alias("a"), block("also_job_id").alias("b"), F.lit(2).alias("side"), "job_id", "also_job_id",
                    "shared_visitors", nobody,
                )
            )
        )
        found = found.union(rows.groupBy("a", "b").applyInArrow(_best_of_blocks(best), PAIR_SCHEMA))
    ranked = found.withColumn("score", F.col("shared_visitors") / F.col("either")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("job_id").orderBy(F.desc("score"), "also_job_id"))
    )
    return ranked.where(F.col("rank") <= best).select("job_id", "rank", "also_job_id", "shared_visitors", "score")


# ---------------------------------------------------------------- reference SQL (DuckDB)


ALSO_CLICKED_JOBS_SQL = """
WITH e AS (SELECT * FROM tracking WHERE create_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_date, create_time ORDER BY job_id, custom_track, id) = 1),
k AS (SELECT replace(trim(replace(replace(create_time, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS h, * FROM e),
v AS (SELECT DISTINCT id, job_id FROM k
      WHERE regexp_full_match(h, '[0-9a-fA-F]{12}1[0-9a-fA-F]{3}[89abAB][0-9a-fA-F]{15}')
        AND custom_track = 'click' AND id IS NOT NULL AND job_id IS NOT NULL),
n AS (SELECT job_id, count(*) AS n FROM v GROUP BY job_id),
p AS (SELECT a.job_id, b.job_id AS also_job_id, count(*)::BIGINT AS shared_visitors
      FROM v a JOIN v b ON a.id = b.id AND a.job_id <> b.job_id JOIN job j ON j.id = b.job_id AND j.status = 1
      GROUP BY ALL),
s AS (SELECT p.*, shared_visitors / (a.n + b.n - shared_visitors)::DOUBLE AS score
      FROM p JOIN n a ON a.job_id = p.job_id JOIN n b ON b.job_id = p.also_job_id)
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY score DESC, also_job_id))::INTEGER AS rank,
       also_job_id, shared_visitors, score
FROM s QUALIFY rank <= 10
"""
