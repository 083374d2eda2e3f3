"""Removal of passages that documents repeat, by windows of a few lines.

A line ends at a line break, after a sentence or clause, and after words chosen by
their hash, about every eighth.  So the cuts fall alike in every copy of a passage,
however the texts around it are wrapped, and one without stops has lines too.  The
shortest runs of lines with at least three lines and eight words are hashed as
windows; of a window that occurs more than once, all but the first occurrence are
covered, and covered lines go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.bitmaps import bitmap_of, marked
from adtally.llm.shingles import mix, text_slices, word_hashes_and_starts
from adtally.llm.staging import Staging

_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?,;:"])
_BASE = 0x9E3779B97F4A7C15


def _windows(
    data: np.ndarray, offsets: np.ndarray, width: int, least_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """`hash, first line, last line, owner` of every window, and the first byte of every line.

    From each line on, and up to each line, the shortest run with `width` lines and
    `least_words` words is a window, so windows cover every longer run whole.

    A line without words belongs to the one before it.
    """
    words, starts, first = word_hashes_and_starts(data, offsets)
    if not len(words):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    # A word opens a line if a line break, a stop or a chosen word comes before it.
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    before = np.r_[0, starts[:-1]]
    opens = breaks[starts] > breaks[before]
    last = starts - 2  # with one space between, the word before ends here
    opens |= (last >= 0) & _STOPS[data[np.maximum(last, 0)]]
    opens[1:] |= mix(words[:-1]) >> np.uint64(61) == 0
    opens[first[:-1][np.diff(first) > 0]] = True
    line = np.flatnonzero(opens)
    ends = np.r_[line[1:], len(words)]
    order = np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owner = np.searchsorted(first, line, side="right") - 1
    # A window's hash takes its words with their places after the window's first.
    if len(line) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none, starts[line]
    lengths = ends - line
    place = order - np.repeat(order[line], lengths)
    np.cumsum(mix(words + place), out=(total := np.empty(len(words), np.uint64)))
    total = np.r_[np.uint64(0), total]
    hashes = mix(total[ends] - total[line] + lengths.astype(np.uint64))
    at = np.arange(len(line))
    last = np.maximum(at + width - 1, np.searchsorted(ends, line + least_words))
    begin = np.minimum(at - width + 1, np.searchsorted(line, ends - least_words, side="right") - 1)
    other = np.flatnonzero((begin >= 0) & (last[begin] != at))
    begin, last = np.r_[at, begin[other]], np.r_[last, other]
    good = last < len(line)
    begin, last = begin[good], last[good]
    good = owner[begin] == owner[last]
    begin, last = begin[good], last[good]
    # Sums of line hashes times powers of an odd number; its inverse makes them free of place.
    powers, back = (np.cumprod(np.r_[np.uint64(1), np.full(len(line) - 1, x, np.uint64)]) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers)]
    joined = mix((sums[last + 1] - sums[begin]) * back[begin])
    return joined.view(np.int64), begin, last, owner[begin], starts[line]


def _window_rows(docs: DataFrame, width: int, least_words: int, wanted: np.ndarray | None = None) -> DataFrame:
    """`id, hash` of every different window of each text, or of the `wanted` ones."""
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                hashes, _, _, owner, _ = _windows(data, offsets, width, least_words)
                if shared is not None:
                    keep = marked(shared.value, hashes)
                    hashes, owner = hashes[keep], owner[keep]
                _, first = np.unique(_within(hashes, owner), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner[first])), pa.array(hashes[first])], names=["id", "hash"]
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, hash long")


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal for equal windows of one text only."""
    return mix(hashes.view(np.uint64) + mix(owner.astype(np.uint64) + np.uint64(1)))


def drop_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 3,
    least_words: int = 8,
    bitmap_bits: int = 1 << 26,
) -> DataFrame:
    """Cut repeated passages out of `text_column`; all rows and columns stay.

    A window has at least `width` lines and `least_words` words, so that chance
    repeats of a few short phrases stay.  Its first occurrence is in
    the document with the smallest id, and within a text the one furthest up.
    White space and the case of A-Z are ignored in comparing.

    Texts without a repeated passage, with fewer than `width` lines, and null
    texts come back as they are; a text may end up empty.  Rows that share an id
    count as one document, and rows without an id lose only what they repeat
    themselves.  Columns beside the two named are carried along.

    Each window is shuffled once as a hash.  Those that repeat are few, and a
    bitmap of fixed size finds their rows; a passage that very many documents
    share is combined before the shuffle where it is counted, and split by
    adaptive execution where it is joined.
    """
    staging = Staging(docs.sparkSession, "lines")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    repeated = staging(
        _window_rows(texts, width, least_words)
        .groupBy("hash")
        .agg(F.count("*").alias("n"), F.min("id").alias("first_id"))
        .where("n > 1")
        .select("hash", "first_id")
    )
    wanted = bitmap_of(repeated, F.col("hash"), bitmap_bits)
    gone = staging(
        _window_rows(texts, width, least_words, wanted)
        .join(repeated, "hash")
        .where("id != first_id")
        .groupBy(F.col("id").alias("__id"))
        .agg(F.collect_set("hash").alias("__gone"))
    )

    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, text_column):
                hashes, line, last, owner, starts = _windows(data, offsets, width, least_words)
                cover = np.ones(len(hashes), bool)
                cover[np.unique(_within(hashes, owner), return_index=True)[1]] = False
                drop = part.column("__gone")
                listed = np.repeat(np.arange(len(drop)), pc.list_value_length(drop).fill_null(0).to_numpy())
                cover |= np.isin(_within(hashes, owner), _within(drop.flatten().to_numpy(), listed))
                column = part.column(text_column)
                if cover.any():
                    # A line reaches to the next one of its text, or to the text's end.
                    ends = np.r_[starts[1:], len(data)]
                    text_end = offsets[np.searchsorted(offsets, starts, side="right")]
                    ends = np.minimum(ends, text_end)
                    change = np.zeros(len(data) + 1, np.int32)
                    np.add.at(change, starts[line[cover]], 1)
                    np.add.at(change, ends[last[cover]], -1)
                    keep = np.cumsum(change[:-1]) == 0
                    new = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int32)
                    texts = pa.StringArray.from_buffers(len(column), pa.py_buffer(new), pa.py_buffer(data[keep]))
                    column = pc.if_else(column.is_null(), column, texts)
                yield pa.RecordBatch.from_arrays(
                    [column if c == text_column else part.column(c) for c in columns], names=columns
                )

    return docs.join(gone, F.col(id_column) == F.col("__id"), "left").drop("__id").mapInArrow(cut, docs.schema)
