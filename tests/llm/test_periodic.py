"""Runs of words against brute force."""

import random

from adtally.llm.periodic import periodic_runs


def runs_by_trial(words, least_length, least_periods):
    """Every maximal stretch with its smallest period, by comparing all words for all periods."""
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at > start and at + q - start >= max(least_length, least_periods * q):
                found.setdefault((start, at + q), q)
            at += at == start
    return sorted((s, e - s, q) for (s, e), q in found.items())


def random_text(draw):
    words = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([0, 1, 6, 40, 300]))]
    for _ in range(draw.randint(0, 3)):
        if len(words) > 10:
            start, period = draw.randrange(len(words)), draw.randint(1, len(words) // 5)
            for i in range(start, draw.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
    return words


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [random_text(draw) for _ in range(400)]
    rows = [(i, " ".join(t), i) for i, t in enumerate(texts)]
    for length, periods in ((6, 4), (2, 2)):
        table = spark.createDataFrame(rows, "doc_id int, text string, runs int")
        for doc_id, runs, collapsed in periodic_runs(table, least_length=length, least_periods=periods, block_bytes=900).collect():
            want = runs_by_trial(texts[doc_id], length, periods)
            assert sorted(map(tuple, runs)) == want
            repeats = {i for s, n, q in want for i in range(s + q, s + n)}
            assert collapsed == " ".join(w for i, w in enumerate(texts[doc_id]) if i not in repeats)


def test_odd_texts(spark):
    rows = [(None, "a b a b a b a b c"), (1, None), (1, ""), (1, " \t\n"), (2, "x\u00a0y \x0bz"), (3, "w " * 50_000)]
    found = periodic_runs(spark.createDataFrame(rows, "key int, body string"), "key", "body").collect()
    assert sorted((r.key or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found) == [
        (0, [(0, 8, 2)], "a b c"), (1, [], ""), (1, [], ""), (1, [], ""), (2, [], "x\u00a0y z"), (3, [(0, 50_000, 1)], "w"),
    ]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
