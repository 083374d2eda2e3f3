"""Log-likelihood of texts under a unigram model of subword pieces.

A word can be cut into the pieces of an existing vocabulary in many ways.  Its
probability is the sum over all of them of the product of the pieces'
probabilities, found by a forward recursion in log space.  The vocabulary's
ranks give the first scores; expected counts over the different words of the
training texts then refine them.  Words of the training texts are pieces too:
their counts are discounted, and the share set free is spread by the lattice.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.staging import Staging

_LN10 = math.log(10)


def words_of(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


@dataclass
class PieceModel:
    """Pieces and their natural log probabilities.

    What it finds for the beginning of a word is kept for the next word, so
    words in sorted order cost only their new letters.
    """

    pieces: list[bytes]
    scores: np.ndarray

    def __post_init__(self) -> None:
        # Every ending of a piece is a key, so a search to the left ends where none goes on.
        self._number: dict[bytes, int] = {piece: number for number, piece in enumerate(self.pieces)}
        for piece in self.pieces:
            for start in range(1, len(piece)):
                self._number.setdefault(piece[start:], -1)
        self._score = self.scores.tolist()
        self._word = b""
        self._reach = [0.0]
        self._last: list[list[tuple[int, int, float]]] = [[]]

    def _forward(self, word: bytes) -> None:
        """Set the log probability of every beginning of a word, and of its last pieces.

        `_last[end]` holds `start, piece, share` for each piece that may come last
        in the first `end` bytes; the shares add up to 1.
        """
        same = 0
        for old, new in zip(self._word, word):
            if old != new:
                break
            same += 1
        self._word, reach, last = word, self._reach, self._last
        del reach[same + 1 :], last[same + 1 :]
        find, score, exp = self._number.get, self._score, math.exp
        for end in range(same + 1, len(word) + 1):
            ways, best = [], -math.inf
            for start in range(end - 1, -1, -1):
                number = find(word[start:end])
                if number is None:
                    break
                if number >= 0:
                    value = reach[start] + score[number]
                    ways.append((start, number, value))
                    if value > best:
                        best = value
            if best == -math.inf:
                ways = []
            elif len(ways) == 1:
                ways = [(ways[0][0], ways[0][1], 1.0)]
            else:
                parts = [exp(value - best) for _, _, value in ways]
                total = sum(parts)
                best += math.log(total)
                ways = [(start, number, part / total) for (start, number, _), part in zip(ways, parts)]
            reach.append(best)
            last.append(ways)

    def log_probability(self, word: bytes) -> float:
        """Natural log of the probability of a word with the space before it."""
        self._forward(b" " + word)
        return self._reach[-1]

    def add_expected(self, word: bytes, into: list[float]) -> None:
        """Add how often each piece is expected in a word."""
        self._forward(b" " + word)
        chance = [0.0] * len(self._reach)  # that a piece ends here
        chance[-1] = 1.0
        for end in range(len(chance) - 1, 0, -1):
            here = chance[end]
            for start, number, share in self._last[end]:
                into[number] += here * share
                chance[start] += here * share


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary in rank order, without upper case.

    The file has a piece in base64 and its rank on every line.  A space occurs
    only at a piece's beginning, so words do not share pieces.
    """
    with open(path, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    return [p for p in pieces if p == p.lower() and len((b"x" + p[1:]).split()) == 1 and p[:1] not in b"\t\n\x0b\x0c\r"]


def _count_words(docs: DataFrame, flush: int = 500_000) -> DataFrame:
    """`word, n` of all texts, counted in training texts only, whose number is under the null word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text, training in zip(batch.column("text"), batch.column("training").to_pylist()):
                words = words_of(text.as_py())
                if training:
                    counts.update(words)
                    counts[None] += 1
                else:
                    for word in words:
                        counts.setdefault(word, 0)
                if len(counts) > flush:
                    yield rows()
                    counts.clear()
        yield rows()

    return (
        docs.select("text", "training")
        .mapInArrow(run, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _refine(model: PieceModel, words: DataFrame) -> PieceModel:
    """Scores from the expected counts of pieces over all different training words."""
    shared = words.sparkSession.sparkContext.broadcast((model.pieces, model.scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceModel(*shared.value)
        sums = [0.0] * len(own.pieces)
        for batch in batches:
            for word in batch.column("word").to_pylist():
                own.add_expected(word, sums)
        expected = np.array(sums)
        used = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(expected[used])], names=["piece", "n"])

    rows = words.select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = np.full(len(model.pieces), 0.01)
    for row in rows:
        counts[row["piece"]] += row["n"]
    return PieceModel(model.pieces, np.log(counts / counts.sum()))


def _chances(model: PieceModel, words: DataFrame) -> DataFrame:
    """`word, n, chance`: every word with the log10 of its lattice probability."""
    shared = words.sparkSession.sparkContext.broadcast((model.pieces, model.scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceModel(*shared.value)
        for batch in batches:
            chances = [own.log_probability(word) / _LN10 for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64())], names=["word", "n", "chance"])

    return words.select("word", "n").mapInArrow(run, "word binary, n long, chance double")


def score_texts(
    docs: DataFrame,
    training: Column,
    vocabulary_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    turns: int = 2,
    frequent: int = 1_000_000,
) -> DataFrame:
    """Log10 probability of every whole text, from a model of the training rows.

    A text is its words (between ASCII white space, A-Z in lower case) and an end,
    which counts as a token.  Returns a row for each input row: `id_column`,
    `n_tokens`, `n_known` (tokens that training texts have), `train_tokens`,
    `base_score` (the sum over tokens of log10((c + 1) / (N + V + 1)) for a token
    seen c times among N training tokens, V of them distinct) and `score` (the
    subword model's).  A null or empty text is its end alone.  Without training
    rows nothing is known, and pieces keep the scores of their ranks.

    Every distinct word is scored once.  Words that make up at least one in
    `frequent` training tokens go to every task: there are at most `frequent` of
    them, however large the corpus.  Only the others are joined with their scores.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "lattice")
    docs = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    counts = staging(_count_words(docs).sortWithinPartitions("word"))
    words = counts.where("word is not null")
    ends = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    tokens, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    floor = math.log10(tokens + distinct + 1)
    discount = once / (once + 2 * twice) if once else 0.0
    # What the discounts set free, with one token more for texts unlike any seen.
    spread = (discount * distinct + 1) / (tokens + 1)

    pieces = read_pieces(vocabulary_file)
    scores = -np.log(np.arange(len(pieces)) + 10.0)
    model = PieceModel(pieces, scores - np.log(np.exp(scores).sum()))
    for _ in range(turns if tokens else 0):
        model = _refine(model, words.where("n > 0"))
    # log10(x + y) from log10 y, which may be too small to be a number itself.
    seen_share = F.greatest(F.col("n") - discount, F.lit(0.0)) / (tokens + 1)
    lattice = F.col("chance") + math.log10(spread)
    scored_words = staging(
        _chances(model, words).select(
            "word",
            "n",
            F.log10(F.col("n") + 1).alias("base"),
            F.when(seen_share > 0, F.log10(seen_share + F.pow(F.lit(10.0), lattice))).otherwise(lattice).alias("score"),
        )
    )
    is_common = (F.col("n") > 0) & (F.col("n") * frequent >= tokens)
    common = {bytes(r["word"]): (r["base"], r["score"]) for r in scored_words.where(is_common).toLocalIterator()}
    shared = spark.sparkContext.broadcast(common)
    end_score = math.log10((max(ends - discount, 0) + 1) / (tokens + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        end = math.log10(ends + 1)
        for batch in batches:
            known, base, score, total, rare_words, rare_times, at = [], [], [], [], [], [], [0]
            for text in batch.column("text"):
                words = Counter(words_of(text.as_py()))
                n_known, sum_base, sum_score = int(ends > 0), end, end_score
                for word, times in words.items():
                    found = common.get(word)
                    if found is not None:
                        n_known += times
                        sum_base += times * found[0]
                        sum_score += times * found[1]
                        continue
                    rare_words.append(word)
                    rare_times.append(times)
                known.append(n_known)
                base.append(sum_base)
                score.append(sum_score)
                total.append(sum(words.values()) + 1)
                at.append(len(rare_words))
            rare = pa.StructArray.from_arrays(
                [pa.array(rare_words, pa.binary()), pa.array(rare_times, pa.int32())], names=["word", "times"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(total, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(score, pa.float64()),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), rare),
                ],
                names=["id", "n_tokens", "known", "base", "own", "rare"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    scored = staging(
        docs.select("id", "text")
        .mapInArrow(
            run,
            f"id {kind}, n_tokens long, known long, base double, own double,"
            " rare array<struct<word: binary, times: int>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("r"))
        .select("row", "r.*")
        .join(scored_words.where(~is_common), "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
            F.sum(F.col("times") * F.col("base")).alias("add"),
            F.sum(F.col("times") * F.col("score")).alias("rest"),
        )
    )
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("add", F.lit(0.0)) - F.col("n_tokens") * F.lit(floor)).alias("base_score"),
            (F.col("own") + F.coalesce("rest", F.lit(0.0))).alias("score"),
        )
    )
