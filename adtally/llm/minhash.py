"""Near-duplicate documents by similarity sketches, banding and exact sets.

A document is the set of its distinct word shingles.  Its sketch has one value
in each of a fixed number of bins.  In every round each shingle is thrown into
one bin at random, and a bin keeps the smallest value of the first round that
reached it; a last series of rounds visits the bins in turn, so none stays
empty.  Two sketches agree in a bin with the probability of the sets' Jaccard
similarity, and the number of agreements is as concentrated as if the bins were
independent.  Documents that agree in all bins of a band are compared on their
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.bitmaps import bitmap_of, marked
from adtally.llm.components import connected_components
from adtally.llm.shingles import mix, set_keys, shingle_sets, text_slices
from adtally.llm.staging import Staging

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def sketch(sets: np.ndarray, at: np.ndarray, bins: int) -> np.ndarray:
    """A row of `bins` values for each set; sets are slices of `sets` cut at `at`.

    An empty set has a row of the largest value.
    """
    n = len(at) - 1
    out = np.full(n * bins, _EMPTY, np.uint64)
    sizes = np.diff(at)
    owner = np.repeat(np.arange(n), sizes)
    items = sets
    for turn in range(2 * bins):
        if not len(items):
            break
        thrown = mix(items + np.uint64((turn + 1) * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF))
        into = ((thrown >> np.uint64(32)) % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out, owner * bins + into, (thrown & _LOW) | np.uint64(turn << 32))
        open_rows = (out.reshape(n, bins) == _EMPTY).any(axis=1)
        left = open_rows[owner]
        if not left.all():
            items, owner = items[left], owner[left]
    return out.reshape(n, bins)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of each sketch, different between bands."""
    n, bins = sketches.shape
    values = sketches.reshape(n, bands, bins // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
    for row in range(bins // bands):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, row])
    return keys


def _signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """`id, n_shingles, node, keys` for every row; `node` is the set's own key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                sets, at = shingle_sets(data, offsets, width)
                sizes = np.diff(at)
                keys = band_keys(sketch(sets, at, bands * rows), bands).view(np.int64)
                ends = np.where(sizes > 0, bands, 0).cumsum()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(sizes),
                        pa.array(set_keys(sets, at).view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                            pa.array(keys[sizes > 0].ravel()),
                        ),
                    ],
                    names=["id", "n_shingles", "node", "keys"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"id {kind}, n_shingles long, node long, keys array<long>"
    )


def _sets(docs: DataFrame, width: int, wanted: np.ndarray) -> DataFrame:
    """`node, shingles` of the rows whose id is in the bitmap `wanted`."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted_rows = marked(shared.value, batch.column("h").to_numpy())
            for _, data, offsets in text_slices(batch.filter(pa.array(wanted_rows)), "text"):
                sets, at = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(set_keys(sets, at).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(sets.view(np.int64))),
                    ],
                    names=["node", "shingles"],
                )

    return docs.select(F.xxhash64("id").alias("h"), "text").mapInArrow(run, "node long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The pairs `a, b` whose full sets are similar enough."""
    over, under = similarity
    common = F.size(F.array_intersect("first", "second"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("first")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("second")), "b")
        .where(common * (over + under) >= (F.size("first") + F.size("second")) * over)
        .select("a", "b")
    )


def _block_links(similarity: tuple[int, int]):
    """Links between different components among the nodes of one block."""
    over, under = similarity

    def run(block: pa.Table) -> pa.Table:
        component = block["component"].to_numpy()
        node = block["node"].to_numpy()
        shingles = block["shingles"].combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        owner = np.repeat(np.arange(len(node)), sizes)
        _, column, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        rank = np.cumsum(times > 1) - 1  # columns of shingles that two nodes share
        common = np.zeros((len(node), len(node)), np.float32)
        useful = times[column] > 1
        owner, column = owner[useful], rank[column[useful]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            lo, hi = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((len(node), 4096), np.float32)
            part[owner[lo:hi], column[lo:hi] - first] = 1
            common += part @ part.T
        near = common * (over + under) >= (sizes[:, None] + sizes[None, :]) * float(over)
        near &= component[:, None] != component[None, :]
        a, b = np.nonzero(near)
        # One link for each node and component is enough to connect them.
        _, first_of = np.unique(np.stack([a, component[b]]), axis=1, return_index=True)
        return pa.table({"a": node[a[first_of]], "b": node[b[first_of]]})

    return run


def _linked_across(
    pairs: DataFrame, components: DataFrame, sets: DataFrame, similarity: tuple[int, int], block: int = 512
) -> DataFrame:
    """Links between nodes `a` of the same pivot `b` that lie in different components.

    The nodes outside the pivot's own component are compared with each other and
    with those inside it.  Both are cut into slabs of about `block` nodes, and
    each pair of slabs is one group.
    """
    named = components.select(F.col("node").alias("a"), "component")
    pivots = components.select(F.col("node").alias("b"), F.col("component").alias("home"))
    members = (
        pairs.join(named, "a", "left")
        .join(pivots, "b", "left")
        .select("b", F.col("a").alias("node"), F.coalesce("component", "a").alias("component"), F.coalesce("home", "b").alias("home"))
        .withColumn("away", F.col("component") != F.col("home"))
    )
    slabs = lambda flag: F.ceil(F.count_if(flag) / block).cast("int")
    counts = (
        members.groupBy("b")
        .agg(slabs(F.col("away")).alias("outer"), slabs(~F.col("away")).alias("inner"), F.count("*").alias("n"))
        .where("outer > 0 and n > 1")
    )
    slab = F.when(F.col("away"), F.pmod(F.hash("node"), "outer")).otherwise(F.col("outer") + F.pmod(F.hash("node"), "inner"))
    against = F.sequence(F.lit(0), F.when(F.col("away"), F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)
    return (
        members.join(counts, "b")
        .withColumn("slab", slab)
        .select("b", "node", "component", "slab", F.explode(against).alias("other"))
        .join(sets, "node")
        .groupBy("b", F.least("slab", "other").alias("i"), F.greatest("slab", "other").alias("j"))
        .applyInArrow(_block_links(similarity), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    similarity: tuple[int, int] = (4, 5),
    bands: int = 40,
    rows: int = 6,
    bitmap_bits: int = 1 << 24,
) -> DataFrame:
    """Group documents whose shingle sets have at least the given similarity.

    `similarity` is the least Jaccard similarity as a fraction of two integers,
    so the comparison is exact.  Returns a row for each input row with
    `id_column`, `n_shingles`, `component_id` (the smallest id reachable over
    links, itself included) and `kept` (whether that is its own id).

    Documents without words, whether null or blank, have no shingles and link
    with nothing.  Documents of fewer than `width` words have their whole
    sequence as one shingle.  Rows that repeat an id each get a row; if their
    texts are equal, both are kept.  A null id is returned as it came, never
    names a component of rows with ids, and is kept where it stands alone.
    Columns beside the two named are ignored.

    How hot groups are handled: documents with equal sets are one node from the
    start.  The members of a band bucket are first compared with the bucket's
    smallest node, its pivot, so a group of n near copies costs about n
    comparisons.  Nodes that share a pivot but not yet a component are then
    compared in blocks of bounded size, each in a task of its own, which return
    links only.  So every pair that shares a bucket is either compared or known
    to be connected.  A pair at the threshold of 0.8 misses all of 40 bands of
    6 with a probability of 5 in a million.
    """
    staging = Staging(docs.sparkSession, "minhash")
    over, under = similarity
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signatures = staging(_signatures(docs, width, bands, rows))

    nodes = signatures.where("n_shingles > 0").dropDuplicates(["node"])
    members, members_path = staging.write(nodes.select("node", F.explode("keys").alias("bucket")))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("pivot")).where("n > 1")
    candidates = staging(members.join(sizes, "bucket").select("node", "pivot").distinct())
    staging.drop(members_path)

    # Only documents that share a bucket are read again for their full sets; a
    # bitmap of fixed size leaves out most others, and the joins the rest.
    paired = signatures.join(candidates.select("node").distinct(), "node", "left_semi")
    wanted = bitmap_of(paired, F.xxhash64("id"), bitmap_bits)
    sets = staging(
        _sets(docs, width, wanted)
        .join(candidates.select("node").distinct(), "node", "left_semi")
        .dropDuplicates(["node"])
    )

    pairs = candidates.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    components = connected_components(_linked(pairs, sets, similarity), staging)
    links = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    more = staging(_linked_across(pairs, components, sets, similarity))
    if not more.isEmpty():
        components = connected_components(links.unionByName(more), staging)

    worded = (
        signatures.where("n_shingles > 0")
        .select("id", "n_shingles", "node")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = worded.groupBy("component").agg(F.min("id").alias("component_id"))
    return (
        worded.join(smallest, "component")
        .select("id", "n_shingles", "component_id")
        .unionByName(signatures.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
