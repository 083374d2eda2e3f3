"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.staging import Staging


def _pull_to_smallest(edges: DataFrame) -> DataFrame:
    """Point the neighbours `b` of each `a` at the smallest node among them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(least, "a")


def _mark(edges: DataFrame) -> tuple:
    """A count and a checksum, equal for equal edge tables."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    `edges` has the columns `a` and `b` of one orderable type; direction,
    repeats and loops do not matter, and rows with a null are skipped.  Returns
    `node, component` for every linked node but the smallest of each component,
    which stands for itself.

    Each turn links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until every component is a star around its smallest
    node.  The number of turns grows with the logarithm of the longest path.
    A node with very many edges is combined before the shuffle in the
    aggregates and split by adaptive execution in the joins.
    """
    current, path = staging.write(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    seen = _mark(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _pull_to_smallest(both)
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        small = (
            _pull_to_smallest(large)
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        following, new_path = staging.write(small)
        staging.drop(path)
        current, path = following, new_path
        mark = _mark(current)
        if mark == seen:
            break
        seen = mark
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
