"""Language of whole texts by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams of one to three letters in order of
frequency.  A document gets the language whose profile is closest to its own by
the out-of-place distance: the sum over its n-grams of how far each is from its
rank in the language's profile, and of the profile's length where it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.shingles import text_slices

UNDETERMINED = "und"

#: Text taken apart at a time; its n-grams need about a hundred times the space.
PART_BYTES = 1 << 19

_letters: list[np.ndarray] = []


def _letter_classes() -> np.ndarray:
    """For every code point 0, or for letters a number from 1 to 1021 of the small form."""
    if not _letters:
        table = np.zeros(0x110000, np.uint32)
        for point in range(0x110000):
            letter = chr(point)
            if letter.isalpha():
                table[point] = ord(letter.lower()[0]) % 1021 + 1
        _letters.append(table)
    return _letters[0]


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text as sorted numbers, and where each text's begin.

    Anything but a letter is a word boundary, which n-grams may hold at an end.
    """
    points = np.frombuffer(bytes(data).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    one = _letter_classes()[points]
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    two = (one[:-1] << np.uint32(10)) | one[1:] | np.uint32(1 << 30)
    two[((one[:-1] == 0) & (one[1:] == 0)) | (owner[:-1] != owner[1:])] = 0
    three = (one[:-2] << np.uint32(20)) | (one[1:-1] << np.uint32(10)) | one[2:] | np.uint32(2 << 30)
    three[(one[1:-1] == 0) | (owner[:-2] != owner[2:])] = 0
    # Lay the three kinds side by side, so that each text's n-grams are one slice.
    grid = np.zeros((len(one), 3), np.uint32)
    grid[:, 0] = one
    grid[: len(two), 1] = two
    grid[: len(three), 2] = three
    flat = grid.ravel()
    keep = flat != 0
    kept = np.concatenate([[0], np.cumsum(keep)])[3 * at]
    return flat[keep], kept


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one text and their counts."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[first], np.diff(np.r_[first, len(grams)])


@dataclass(frozen=True)
class Profiles:
    """The ranks of n-grams in each language; a missing one has rank `length`."""

    languages: list[str]
    length: int
    grams: np.ndarray  # every n-gram of any profile, sorted
    ranks: np.ndarray  # a row for each language


def learn_profiles(docs: DataFrame, language_column: str, text_column: str = "text", length: int = 400) -> Profiles:
    """Profiles of the `length` most frequent n-grams of each language.

    Every row with a language and letters counts, with its whole text.  Ties go
    to the smaller n-gram number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add(language: str, grams: np.ndarray, n: np.ndarray) -> None:
            if language in totals:
                grams, n = np.r_[totals[language][0], grams], np.r_[totals[language][1], n]
                grams, where = np.unique(grams, return_inverse=True)
                n = np.bincount(where, weights=n).astype(np.int64)
            totals[language] = grams, n

        for batch in batches:
            for part, data, offsets in text_slices(batch, "text", PART_BYTES):
                grams, at = _ngrams(data, offsets)
                own = np.array(part.column("language").to_pylist(), object)
                owner = np.repeat(np.arange(len(own)), np.diff(at))
                for language in set(own.tolist()):
                    mine = grams[(own == language)[owner]]
                    if len(mine):
                        add(language, *_counted(mine))
        for language, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)],
                names=["language", "gram", "n"],
            )

    counts = (
        docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text"))
        .where("language is not null and text is not null")
        .mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < length).collect()
    languages = sorted({r["language"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], np.uint32))
    ranks = np.full((len(languages), len(grams)), length, np.int32)
    for r in top:
        ranks[languages.index(r["language"]), np.searchsorted(grams, r["gram"])] = r["rank"]
    return Profiles(languages, length, grams, ranks)


def identify_languages(docs: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` to every row.

    `score` is 1 less the distance as a share of the greatest possible one: 1
    for a text whose n-grams rank as in the language's profile, 0 for a text that
    has none of them.  A text that is null or has no letter is undetermined
    ("und") with a score of 0, and so is every text if no language was learned.
    Equally close languages go by name.  Columns of these two names are replaced;
    nulls and clashing names elsewhere do not matter.
    """
    length = profiles.length

    def judge(grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not profiles.languages:
            return UNDETERMINED, 0.0
        own, n = _counted(grams)
        own = own[np.argsort(-n, kind="stable")[:length]]
        place = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
        known = profiles.grams[place] == own
        ranks = np.where(known, profiles.ranks[:, place], length)
        apart = np.where(ranks < length, np.abs(ranks - np.arange(len(own))), length).sum(axis=1)
        best = int(apart.argmin())
        return profiles.languages[best], 1 - float(apart[best]) / (length * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, text_column, PART_BYTES):
                grams, at = _ngrams(data, offsets)
                found = [judge(grams[lo:hi]) for lo, hi in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array([x[0] for x in found], pa.string()),
                        pa.array([x[1] for x in found], pa.float64()),
                    ],
                    names=[*part.schema.names, "lang_pred", "score"],
                )

    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)
