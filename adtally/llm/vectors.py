"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a number whose bits are the signs of random
projections and sorts the vectors by it, so close vectors tend to be neighbours.
Neighbours within a bounded window are compared exactly and united.  Passes differ
in their projections.  Links never leave a united group, so they are counted over
all pairs of each group afterwards, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.components import connected_components
from adtally.llm.staging import Staging


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _sort_keys(nodes: DataFrame, passes: int, seed: int) -> DataFrame:
    """`node, size, keys`: for each pass 63 projection signs as one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(62, -1, -1, dtype=np.int64)
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            flat = vectors.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            keys = np.zeros((len(sizes), passes), np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                own = flat[starts[rows][:, None] + np.arange(size)]
                planes = np.random.default_rng([seed, size]).standard_normal((passes, size, 63))
                # Planes at right angles cut the vectors into more even parts.
                planes[:, :, :size] = np.linalg.qr(planes[:, :, :size])[0]
                signs = (own @ planes.transpose(1, 0, 2).reshape(size, -1) > 0).reshape(len(rows), passes, 63)
                keys[rows] = signs @ weights
            at = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * passes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(at, pa.array(keys.ravel()))],
                names=["node", "size", "keys"],
            )

    return nodes.select("node", "vector").mapInArrow(run, "node long, size int, keys array<long>")


def _unit_rows(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that have it, and their vectors scaled to length 1."""
    vectors = table["vector"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    flat, starts = vectors.flatten().to_numpy(), np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        own = flat[starts[rows][:, None] + np.arange(size)]
        yield rows, own / np.linalg.norm(own, axis=1, keepdims=True)


def _unite(threshold: float):
    """For the linked vectors of one window: a node to unite each with."""

    def run(window: pa.Table) -> pa.Table:
        node = window["node"].to_numpy()
        root = np.arange(len(node))
        for rows, own in _unit_rows(window):
            for first in range(0, len(rows), 512):
                near = own[first : first + 512] @ own[first:].T >= threshold
                a, b = np.nonzero(np.triu(near, 1))
                a, b = rows[a + first], rows[b + first]
                while len(a):
                    low = np.minimum(root[a], root[b])
                    changed = (root[a] != low) | (root[b] != low)
                    if not changed.any():
                        break
                    for end in (root[a], root[b], a, b):
                        np.minimum.at(root, end, low)
                    root = root[root]
        found = np.flatnonzero(root != np.arange(len(node)))
        return pa.table({"node": node[found], "other": node[root[found]]})

    return run


def _count(threshold: float):
    """Links between two blocks, or within one, for each of their vectors."""

    def run(table: pa.Table) -> pa.Table:
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        block, group = table["block"].to_numpy(), table["component"].to_numpy()
        copies = table["copies"].to_numpy().astype(float)
        links = np.zeros(len(block))
        for rows, own in _unit_rows(table):
            left, right = (np.flatnonzero(block[rows] == b) for b in (first, second))
            for at in range(0, len(left), 512):
                a, b = left[at : at + 512], right if first != second else right[at:]
                near = (own[a] @ own[b].T >= threshold) & (group[rows[a]][:, None] == group[rows[b]])
                near = (near if first != second else np.triu(near, 1)).astype(float)
                a, b = rows[a], rows[b]
                more = near @ copies[b], near.T @ copies[a]
                links[a] += more[0]
                links[b] += more[1]
        return pa.table({"node": table["node"], "links": links.astype(np.int64)})

    return run


def _count_links(nodes: DataFrame, components: DataFrame, threshold: float, block: int, staging: Staging) -> DataFrame:
    """`node, component, links` of every united node, from all pairs of its component.

    A component is sorted by the angle to a vector in its middle and cut into
    blocks.  Two vectors whose angles add up to no more than the threshold's are
    linked, and two whose angles differ by more are not, so blocks for which this
    holds throughout are not compared.
    """
    named = components.unionByName(components.select(F.col("component").alias("node"), "component").distinct())
    members = nodes.join(named, "node")
    large = named.groupBy("component").agg(F.count("*").alias("n")).where("n > 64")
    add = lambda total, v: F.zip_with(total, v, lambda x, y: x + y)
    middles = (
        members.join(large, "component")
        .where(F.expr("pmod(xxhash64(node), ceil(n / 64)) = 0"))
        .groupBy("component")
        .agg(F.collect_list("vector").alias("some"))
        .select("component", F.aggregate("some", F.transform(F.col("some")[0], lambda x: F.lit(0.0)), add).alias("middle"))
    )
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("vector", "middle") / F.sqrt(dot("vector", "vector") * dot("middle", "middle"))
    angle = F.when(F.abs(cosine) <= 1, F.acos(cosine)).when(cosine > 1, 0.0)
    order = ["component", "angle", "node"]
    placed = staging(
        members.join(middles, "component", "left")
        .select("component", F.coalesce(angle, F.lit(math.pi)).alias("angle"), "node", "copies", "vector")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("block", F.floor(F.monotonically_increasing_id() / block))
    )
    spans = staging(
        placed.groupBy("component", "block").agg(
            F.min("angle").alias("low"), F.max("angle").alias("high"), F.sum("copies").alias("copies")
        )
    )
    reach, slack = math.acos(threshold), 1e-6
    pairs = (
        spans.select("component", F.struct("block", "low", "high", "copies").alias("a"))
        .join(spans.select("component", F.struct("block", "low", "high", "copies").alias("b")), "component")
        .where("a.block <= b.block")
        .withColumn("sure", F.col("a.high") + F.col("b.high") <= reach - slack)
        .where(F.col("b.low") - F.col("a.high") <= reach + slack)
    )
    ends = F.when(F.col("a.block") == F.col("b.block"), F.array(F.struct("a.block", "b.copies"))).otherwise(
        F.array(F.struct("a.block", "b.copies"), F.struct("b.block", "a.copies"))
    )
    pairs = staging(
        pairs.select("component", "sure", F.col("a.block").alias("first"), F.col("b.block").alias("second"), F.explode(ends).alias("end"))
        .select("component", "sure", "first", "second", "end.block", F.col("end.copies").alias("facing"))
    )
    sure = pairs.where("sure").groupBy("component", "block").agg(
        F.sum("facing").alias("sure"), F.bool_or(F.col("first") == F.col("second")).alias("itself")
    )
    compared = (
        placed.select("component", "block", "node", "copies", "vector")
        .join(pairs.where("not sure").select("component", "block", "first", "second"), ["component", "block"])
        .groupBy("first", "second")
        .applyInArrow(_count(threshold), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    zero = F.lit(0).cast("long")
    return (
        placed.select("component", "block", "node", "copies")
        .join(sure, ["component", "block"], "left")
        .join(compared, "node", "left")
        .select(
            "node",
            "component",
            (F.coalesce("links", zero) + F.coalesce("sure", zero) - F.when(F.col("itself"), F.col("copies")).otherwise(zero)).alias("links"),
        )
    )


def passes_for(rows: int, window: int, threshold: float, recall: float) -> int:
    """Passes after which a pair at the threshold has shared a window with probability `recall`.

    A random plane has both vectors on one side with probability 1 - angle / pi.  Two
    whose first `same` signs agree, and no more, lie about half of rows / 2 ** same
    places apart.  At least 12 passes are made, as windows also end where partitions do.
    """
    agree = 1 - math.acos(threshold) / math.pi
    together = sum(agree**same * (1 - agree) * max(0.0, 1 - rows / 2**same / (2 * window)) for same in range(63))
    return max(12, math.ceil(math.log(1 - recall) / math.log1p(-together)))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    window: int = 2048,
    seed: int = 5,
) -> DataFrame:
    """Link vectors whose cosine is at least `threshold`, in double precision.

    Returns a row for each input row with `id_column`, `n_links` (other vectors
    linked directly), `component_id` (the smallest id reachable over links, itself
    included) and `kept` (whether that is its own id).

    Vectors that are null, empty or zero, or hold a null or a component that is
    not finite, link with nothing; vectors of different lengths do not either.
    Equal vectors are one node from the start and count as links of each other.
    Rows that repeat an id count as vectors of their own, and a null id never
    names a component of rows with ids.  No pair below the threshold is linked.
    All links within a component are counted.  A component is cut in two if no pass
    puts any pair that joins its parts into one window.  The number of passes grows
    with the table, so that a pair at the threshold that nothing else joins is found
    with a probability of about `recall`, and closer pairs more often.  Work and shuffle grow with rows x passes, and for a
    component of several windows also with the pairs of its blocks that have to be
    compared; a task returns counts or one node to unite with, never pairs.
    """
    staging = Staging(vectors.sparkSession, "vectors")
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("vector")).withColumn(
        "node", F.when(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.xxhash64("vector"))
    )
    nodes = staging(
        rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    )
    passes = passes_for(nodes.count(), window, threshold, recall)
    order = ["pass", "size", "key", "node"]
    places = staging(
        _sort_keys(nodes, passes, seed)
        .select("node", "size", F.posexplode("keys").alias("pass", "key"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("node", "pass", F.floor(F.monotonically_increasing_id() / window).alias("window"))
    )
    windows = places.groupBy("node").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pass", "window"))), lambda x: x["window"]).alias("windows")
    )
    found = staging(
        nodes.join(windows, "node")
        .select("node", "vector", F.posexplode("windows").alias("pass", "window"))
        .groupBy("window", "pass")
        .applyInArrow(_unite(threshold), "node long, other long")
    )
    components = staging(connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")), staging))
    counted = (
        nodes.select("node", "copies")
        .join(_count_links(nodes, components, threshold, window, staging), "node", "left")
        .select(
            "node",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    linked = rows.where("node is not null").select("id", "node").join(counted, "node")
    smallest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = rows.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (
        linked.join(smallest, "component")
        .select("id", "n_links", "component_id")
        .unionByName(alone)
        .select(
            F.col("id").alias(id_column),
            "n_links",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
