"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and its
deviation from it.  By the Cauchy-Schwarz inequality these bound the inner
product from above, and so the distance from below.  Coarse statistics rule out
most candidates, finer ones most of the rest, and the survivors are compared
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.vectors import usable


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled segment means, then deviations; products of two rows' sums bound theirs."""
    cuts = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    cuts = cuts[np.r_[True, np.diff(cuts) > 0]]
    means, rest = [], []
    for lo, hi in zip(cuts, cuts[1:]):
        part = vectors[:, lo:hi]
        mean = part.mean(axis=1)
        means.append(mean * np.sqrt(hi - lo))
        rest.append(np.linalg.norm(part - mean[:, None], axis=1))
    return np.stack(means + rest, axis=1)


def _search(k: int, levels: tuple[int, ...]):
    """The best `k` candidates of one block for each of its queries."""

    def run(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        is_query = block["is_query"].to_numpy()
        vectors = block["vector"].combine_chunks()
        values = vectors.flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        order = np.argsort(ids, kind="stable")
        candidates, queries = order[~is_query[order]], order[is_query[order]]
        out: list[tuple[np.ndarray, ...]] = []
        if len(candidates) and len(queries):
            ours = values[candidates]
            bounds = [segment_statistics(ours, n) for n in levels]
            for first in range(0, len(queries), 128):
                part = queries[first : first + 128]
                own = values[part]
                other = ids[part][:, None] != ids[candidates]
                bound = segment_statistics(own, levels[0]) @ bounds[0].T
                slack = 1e-9 * (1 + np.abs(bound).max(axis=1))
                least = np.full(len(part), -np.inf)
                if other.sum(axis=1).min() > k:
                    # The k most promising ones set the score to beat.
                    start = np.argpartition(np.where(other, -bound, np.inf), k, axis=1)[:, :k]
                    least = np.einsum("qkd,qd->qk", ours[start], own).min(axis=1)
                alive = other & (bound >= (least - slack)[:, None])
                for number, fine in zip(levels[1:], bounds[1:]):
                    left = np.flatnonzero(alive.any(axis=0))
                    alive[:, left] &= segment_statistics(own, number) @ fine[left].T >= (least - slack)[:, None]
                left = np.flatnonzero(alive.any(axis=0))
                exact = np.where(alive[:, left], own @ ours[left].T, -np.inf)
                good = (exact >= least[:, None]) & (exact > -np.inf)
                for query, scores, chosen in zip(ids[part], exact, good):
                    at = np.flatnonzero(chosen)
                    at = at[np.argsort(-scores[at], kind="stable")[:k]]  # equal scores stay in id order
                    out.append((np.full(len(at), query), ids[candidates[left[at]]], scores[at].astype(np.int64)))
        merged = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), merged)))

    return run


def top_k_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    levels: tuple[int, ...] = (4, 16),
    block: int = 8192,
    query_block: int = 2048,
) -> DataFrame:
    """The `k` rows of `vectors` with the greatest inner product for each query.

    Both tables have an integer id and an array of whole numbers, so scores are
    exact.  Returns `query_id`, `rank` (from 1), `id_column` and `score`; ties go
    to the smaller id.  A query is not its own candidate.  Vectors that are null
    or empty or hold a null take no part, nor do rows without an id; vectors of
    different lengths are not compared.  A query has fewer rows if there are fewer
    candidates, and a repeated id counts for each of its rows.

    Candidates and queries are cut into blocks by their ids' hashes, and every
    pair of blocks is one task of bounded size that returns at most `k` rows for
    each query.
    """
    select = lambda df, flag: df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"), F.lit(flag).alias("is_query")
    ).where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    candidates, asked = select(vectors, False), select(queries, True)
    columns = -(-candidates.count() // block) or 1
    rows = -(-asked.count() // query_block) or 1
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = candidates.withColumn("column", own(columns)).withColumn("row", every(rows)).unionByName(
        asked.withColumn("row", own(rows)).withColumn("column", every(columns))
    )
    found = blocks.groupBy(F.size("vector").alias("size"), "column", "row").applyInArrow(
        _search(k, levels), "query_id long, id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def quantized(vectors: DataFrame, vector_column: str, scale: int) -> DataFrame:
    """`vector`: floor(scale * x) of every component; null where a component is not finite."""
    vector = F.col(vector_column).cast("array<double>")
    return vectors.withColumn("vector", F.when(usable(vector), F.transform(vector, lambda x: F.floor(x * scale))))
