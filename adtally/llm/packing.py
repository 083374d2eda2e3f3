"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths reaches the driver, and that has at most as
many rows as a sequence has tokens, however large the corpus is.  A linear
program over configurations (sets of lengths that fit one sequence) is solved on
it by multiplicative weights; each step prices lengths and finds the best
configuration with a knapsack recursion.  The solution is rounded down, and what
it leaves over is packed by best fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.staging import Staging
from adtally.llm.tokenizing import TextEncoder, encode_texts


def best_configuration(values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each length so that the total value is greatest.

    `values[s]` is the worth of length `s`; lengths worth nothing are not taken.
    """
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    backwards = values[1:]
    for room in range(1, capacity + 1):
        options = best[room - 1 :: -1] + backwards[:room]
        size = int(options.argmax())
        if options[size] > best[room - 1]:
            best[room], taken[room] = options[size], size + 1
        else:
            best[room] = best[room - 1]
    counts = np.zeros(capacity + 1, np.int64)
    room = capacity
    while room > 0:
        if taken[room]:
            counts[taken[room]] += 1
            room -= taken[room]
        else:
            room -= 1
    return counts


def solve_configurations(supply: np.ndarray, capacity: int, steps: int = 400) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences take each, for all of `supply`.

    `supply[s]` is the number of pieces of length `s`; every piece is packed
    exactly once.
    """
    supply = supply.astype(np.int64).copy()
    plan: list[tuple[np.ndarray, int]] = []
    used = np.zeros(capacity + 1)
    amounts: list[tuple[np.ndarray, float]] = []
    present = supply > 0
    if present[:capacity].any():
        price = np.where(present, np.arange(capacity + 1) / capacity, 0.0)
        price[capacity] = 0  # whole sequences need no partner
        for _ in range(steps):
            counts = best_configuration(price, capacity)
            took = counts > 0
            amount = float((supply[took] / counts[took]).min())
            amounts.append((counts, amount))
            used += counts * amount
            price[took] *= np.exp(-0.5 * counts[took] * amount / supply[took])
        scale = (used[present] / supply[present]).max()
        for counts, amount in amounts:
            whole = int(amount / scale)
            if whole:
                plan.append((counts, whole))
                supply -= counts * whole
    while supply.any():  # best fit: the longest piece, then the longest that still fit
        counts = np.zeros(capacity + 1, np.int64)
        room = capacity
        while room > 0:
            fits = np.flatnonzero((supply - counts)[: room + 1] > 0)
            if not len(fits):
                break
            size = int(fits[-1])
            again = min(room // size, int(supply[size] - counts[size]))
            counts[size] += again
            room -= again * size
        took = counts > 0
        times = int((supply[took] // counts[took]).min())
        plan.append((counts, times))
        supply -= counts * times
    return plan


def _slots(plan: list[tuple[np.ndarray, int]]) -> dict[str, np.ndarray]:
    """Runs of places by length: the n-th piece of a length goes to the run that holds n."""
    length, count, sequence, offset = [], [], [], []
    first = 0
    for counts, times in plan:
        at = 0
        for size in np.flatnonzero(counts)[::-1].tolist():
            for _ in range(int(counts[size])):
                length.append(size)
                count.append(times)
                sequence.append(first)
                offset.append(at)
                at += size
        first += times
    length, count = np.array(length, np.int64), np.array(count, np.int64)
    order = np.argsort(length, kind="stable")
    length, count = length[order], count[order]
    before = np.cumsum(count) - count
    new = np.r_[True, length[1:] != length[:-1]] if len(length) else np.zeros(0, bool)
    rank = before - np.maximum.accumulate(np.where(new, before, 0)) if len(length) else before
    return {
        "key": (length << 44) + rank,
        "rank": rank,
        "sequence": np.array(sequence, np.int64)[order],
        "offset": np.array(offset, np.int64)[order],
    }


def _pieces(docs: DataFrame, vocabulary: str, keep_spaces: bool, end_id: int, capacity: int) -> DataFrame:
    """Cut every document; the first piece is the shorter one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary, keep_spaces)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            texts = (x.as_py() for x in batch.column("text"))
            for row, ids in enumerate(encode_texts(texts, encoder, end_id)):
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for number, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    piece.append(number)
                    start.append(lo)
                    length.append(hi - lo)
                    crc.append(zlib.crc32(ids[4 * lo : 4 * hi]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    keep_spaces: bool = True,
) -> DataFrame:
    """Place whole documents in as few sequences of `capacity` tokens as possible.

    A document is its token ids and `end_id`; a null or empty text is the end id
    alone.  Documents longer than a sequence are cut into pieces, of which only
    the first may be shorter.  Returns a row for each piece: `id_column`, `piece`
    (from 0), `start` (the document's tokens before it), `length`, `ids_crc32`,
    `sequence_id` and `offset` (tokens before it in its sequence).  Rows that
    repeat an id or have none are packed like others.  No documents, no rows.
    """
    staging = Staging(docs.sparkSession, "packing")
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = staging(_pieces(docs, vocabulary, keep_spaces, end_id, capacity))

    # Pieces in order of length; a piece's number among those of its length
    # follows from its place in its partition and a few rows for each partition.
    placed = staging(
        pieces.repartitionByRange("length", "id", "start", "ids_crc32")
        .sortWithinPartitions("length", "id", "start", "ids_crc32")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33))
    )
    runs = placed.groupBy("part", "length").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    supply = np.zeros(capacity + 1, np.int64)
    shifts = {}
    for row in sorted(runs.collect()):
        shifts[row["part"], row["length"]] = int(supply[row["length"]]) - row["first"]
        supply[row["length"]] += row["n"]
    slots = _slots(solve_configurations(supply, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            part = batch.column("part").to_numpy()
            groups, group = np.unique(np.stack([part, length]), axis=1, return_inverse=True)
            shift = np.array([shifts[p, s] for p, s in groups.T.tolist()], np.int64)
            rank = batch.column("place").to_numpy() + shift[group.ravel()] if len(shift) else length
            run = np.searchsorted(slots["key"], (length << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")),
                    pa.array(slots["sequence"][run] + rank - slots["rank"][run]),
                    pa.array(slots["offset"][run]),
                ],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    kind = placed.schema["id"].dataType.simpleString()
    return placed.mapInArrow(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_column)
