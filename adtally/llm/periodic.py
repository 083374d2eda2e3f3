"""Stretches of text that repeat themselves, found with a run-length grammar.

The words of a text are compressed by turns: equal neighbours become one symbol
(blocks), then neighbours of two kinds become one (pairs).  Equal stretches get
equal symbols, so how far two positions agree is read off a few symbols for each
turn.  A stretch with period q agrees with itself q words on, over several
periods; positions at a fixed share of that length therefore meet each such
stretch, for every q, and their extensions to both sides give its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Small numbers, equal where the keys are."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


class Grammar:
    """Run-length grammar of a sequence that ends with a symbol of its own.

    `symbols[t]` is the sequence after t turns; `first[t]` has the place of each
    symbol's first part in `symbols[t - 1]`, and then the end.
    """

    def __init__(self, sequence: np.ndarray, seed: int = 5):
        self.symbols, self.first, self.paired = [sequence], [None], [False]
        draw = np.random.default_rng(seed)
        while len(self.symbols[-1]) > 2:
            self._join_blocks()
            self._join_pairs(int(draw.integers(1 << 40)) * 2 + 1)

    def _add(self, keys: np.ndarray, first: np.ndarray, paired: bool) -> None:
        self.symbols.append(_numbered(keys))
        self.first.append(first)
        self.paired.append(paired)

    def _join_blocks(self) -> None:
        """One symbol for each block of equal neighbours."""
        own = self.symbols[-1]
        first = np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]))
        if len(first) <= len(own):
            sizes = np.diff(first)
            self._add(own[first[:-1]] * (sizes.max() + 1) + sizes, first, paired=False)

    def _join_pairs(self, factor: int) -> None:
        """Deal the symbols into two kinds and join each neighbour pair of one kind, then the other."""
        own = self.symbols[-1].astype(np.int64)
        kind = ((own + 1) * factor >> 20) & 1 == 1
        rising, falling = ~kind[:-1] & kind[1:], kind[:-1] & ~kind[1:]
        joined = rising if np.count_nonzero(rising) >= np.count_nonzero(falling) else falling
        opens = np.flatnonzero(np.concatenate(([True], ~joined)))
        if len(opens) < len(own):
            keys = own[opens]
            pairs = np.flatnonzero(np.append(joined, False)[opens])
            keys[pairs] = (keys[pairs] + 1) * (own.max() + 1) + own[opens[pairs] + 1]
            self._add(keys, np.append(opens, len(own)), paired=True)

    def agreement(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from each i on equal those from j on, for i other than j."""
        a, b = i.copy(), j.copy()
        met = np.zeros(len(a), np.int64)  # the turn whose symbols at a and b differ
        open_ = np.arange(len(a))
        last = len(self.symbols) - 1
        for turn, symbols in enumerate(self.symbols):
            x, y = a[open_], b[open_]
            same = symbols[x] == symbols[y]
            while turn == last and same.any():
                x, y = x + same, y + same
                same = symbols[x] == symbols[y]
            if turn < last:
                # Where a joined symbol was entered midway, pass the rest of it first.
                first = self.first[turn + 1]
                u, v = np.searchsorted(first, x, "right") - 1, np.searchsorted(first, y, "right") - 1
                midway = same & ((first[u] != x) | (first[v] != y))
                step = np.where(midway, np.minimum(first[u + 1] - x, first[v + 1] - y), 0)
                x, y = x + step, y + step
                same &= ~midway | (symbols[x] == symbols[y])
                x, y = np.where(same, u + midway, x), np.where(same, v + midway, y)
            a[open_], b[open_], met[open_[~same]] = x, y, turn
            open_ = open_[same]
            if not len(open_):
                break
        for turn in range(int(met.max(initial=0)), 0, -1):
            at = np.flatnonzero(met == turn)
            first, below = self.first[turn], self.symbols[turn - 1]
            x, y = first[a[at]], first[b[at]]
            shared = 1 if self.paired[turn] else np.minimum(first[a[at] + 1] - x, first[b[at] + 1] - y)
            step = np.where(below[x] == below[y], shared, 0)
            a[at], b[at], met[at] = x + step, y + step, turn - 1
        return a - i


def find_runs(
    sequence: np.ndarray, sizes: np.ndarray, least_length: int, least_periods: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`start, end, period` of every run, by start and then period.

    The sequence holds texts of the given sizes, longest first, with a symbol that
    occurs once before, between and after them.
    """
    ahead, behind, n = Grammar(sequence), Grammar(sequence[::-1]), len(sequence)
    ends = np.cumsum(sizes + 1)  # the symbol after each text
    cover_end, cover_period = np.zeros((2, n), np.int64)
    starts, stops, periods = [], [], []
    low, greatest = 1, int(sizes.max(initial=0)) // least_periods
    while low <= greatest:
        high = min(2 * low, greatest + 1)
        places = []
        for q in range(low, high):
            shortest = max(least_length, least_periods * q)
            long_enough = np.searchsorted(-sizes, -shortest, "right")
            if long_enough:
                grid = np.arange(1, ends[long_enough - 1] - q, shortest - q)
                places.append(grid[sequence[grid] == sequence[grid + q]])
            else:
                places.append(np.zeros(0, np.int64))
        at = np.concatenate(places)
        q = np.repeat(np.arange(low, high), [len(p) for p in places])
        # Inside a run already found, whole multiples of its period say nothing new.
        new = (cover_end[at] <= at + q) | (q % np.maximum(cover_period[at], 1) != 0)
        at, q = at[new], q[new]
        start = at - behind.agreement(n - at, n - at - q)
        stop = at + q + ahead.agreement(at, at + q)
        good = stop - start >= np.maximum(least_length, least_periods * q)
        found = np.unique(np.stack([start[good], stop[good], q[good]]), axis=1)
        for s, e, p in found[:, found[1] - found[0] >= 256].T.tolist():
            new = cover_end[s:e] < e
            cover_end[s:e][new], cover_period[s:e][new] = e, p
        for whole, part in zip((starts, stops, periods), found):
            whole.append(part)
        low = high
    start, stop, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, stops, periods))
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    # Multiples of a run's period have the same ends; the least one counts.
    once = np.ones(len(start), bool)
    once[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[once], stop[once], period[once]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _runs_of_texts(texts: list[bytes], least_length: int, least_periods: int) -> tuple[list, list, list[bytes]]:
    """Runs of each text as (number of runs, columns) and the texts without repeats; longest text first."""
    words = [t.split() for t in texts]  # bytes split at ASCII white space only
    sizes = np.array([len(w) for w in words])
    numbers = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode().indices.to_numpy()
    sequence = np.empty(len(numbers) + len(words) + 1, np.int64)
    ends = np.cumsum(sizes + 1)
    apart = np.zeros(len(sequence), bool)
    apart[0] = apart[ends] = True
    sequence[~apart] = numbers
    sequence[apart] = len(numbers) + np.arange(len(words) + 1)
    start, stop, period = find_runs(sequence, sizes, least_length, least_periods)
    owner = np.searchsorted(ends, start, "left")
    before = np.concatenate(([0], ends))[owner] + 1
    repeats = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, stop, -1)
    dropped = np.cumsum(repeats) > 0
    kept = []
    for own, end in zip(words, ends.tolist()):
        out = dropped[end - len(own) : end]
        kept.append(b" ".join([w for w, d in zip(own, out.tolist()) if not d] if out.any() else own))
    return np.bincount(owner, minlength=len(words)), (start - before, stop - start, period), kept


def periodic_runs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_length: int = 6,
    least_periods: int = 4,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Every stretch of words that repeats itself, and each text with the repeats taken out.

    A run is a stretch of at least `least_length` words and `least_periods` times
    its smallest period that cannot be made longer.  Returns a row for each input
    row: `id_column`; `runs` with `start` (word number from 0), `length` and
    `period`, by start and then period; and `collapsed`, the words that no run
    holds after its first period, joined by single spaces.  Words are parted by
    ASCII white space.

    A null or empty text has no runs and an empty `collapsed`.  Rows that repeat an
    id each get a row.  Memory grows with `block_bytes` or the longest text.
    """
    if least_periods < 2:
        raise ValueError("a run has at least two periods")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.compute.fill_null(batch.column("text"), "").cast(pa.binary())
            bytes_ = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            block = (np.cumsum(bytes_) - bytes_) // block_bytes
            for own in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1):
                if not len(own):
                    continue
                some = texts.take(pa.array(own)).to_pylist()
                order = sorted(range(len(some)), key=lambda i: -len(some[i].split()))
                counts, columns, kept = _runs_of_texts([some[i] for i in order], least_length, least_periods)
                at = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(own[order])),
                        pa.ListArray.from_arrays(at, spans),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["id", "runs", "collapsed"],
                )

    found = docs.mapInArrow(run, f"id {kind.simpleString()}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_column)
