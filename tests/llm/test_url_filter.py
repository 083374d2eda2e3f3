"""Addresses judged by rules and by a model; the addresses are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from adtally.llm.url_filter import filter_urls, lexical_features, names_unwanted_site

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged(spark, urls, blocked=None):
    rows = list(enumerate(urls))
    blocked = F.lit(None).cast("boolean") if blocked is None else blocked
    found = filter_urls(spark.createDataFrame(rows, "page_id int, url string"), RULES, blocked).collect()
    assert len(found) == len(rows)
    return [tuple(r[1:]) for r in sorted(found)]


def test_the_longest_rule_decides(spark):
    assert judged(spark, [
        "http://WWW.Example.NET/en/1?a=/de/#x", "http://example.net/EN/", "https://a.example.net", "http://notexample.com/de/",
        "http://example.com/de/x", "x://b.org/fr/?q", "http://org/fr/", None, "", "no address", "http://a.org?x=://b.net/", "http://a.com/p\nq",
    ]) == [
        ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/", "net/", "block"),
        ("a.example.net", "", None, "allow"), ("notexample.com", "/de/", None, "allow"),
        ("example.com", "/de/x", "example.com/de/", "block"), ("b.org", "/fr/", "org/fr/", "allow"), ("org", "/fr/", "org/fr/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "", None, "allow"), ("a.com", "/p\nq", None, "allow"),
    ]
    assert judged(spark, []) == []


def test_features(spark):
    url = "http://a-b.c.org/x/y1?k=1&l=2#end"
    row = spark.createDataFrame([(url,)], "url string").select(*(v.alias(k) for k, v in lexical_features(F.col("url")).items())).first()
    shares = [url.count(c) / len(url) for c in set(url)]
    assert row.entropy == pytest.approx(-sum(p * math.log2(p) for p in shares))
    assert (row.length, row.host_length, row.host_parts, row.host_hyphens, row.depth, row.parameters) == (len(url), 9, 2, 1, 2, 2)
    assert row.digit_ratio == 3 / len(url)


def test_the_model_judges_addresses_that_it_has_not_seen(spark):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choice("abcdefghijklmnoprstu") for _ in range(n))
    good = [f"https://{word(8)}.com/{word(5)}/{draw.randrange(99)}" for _ in range(600)]
    bad = [f"https://{word(4)}-{word(4)}{draw.randrange(99)}.com/{word(3)}?id={draw.randrange(10**9)}&r={word(4)}" for _ in range(300)]
    urls = [*good, *bad]
    known = F.when(F.col("page_id") % 3 != 0, F.col("page_id") >= len(good))
    verdicts = [v for *_, v in judged(spark, urls, known)]
    held_out = [(i >= len(good), verdicts[i] == "block") for i in range(0, len(urls), 3)]
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out)


def test_unwanted_words_stand_alone(spark):
    urls = ["http://top-casino.com/", "http://bet365.com/", "http://alphabet.com/", "http://sussex.org/casino", None]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(names_unwanted_site(F.col("url"))).collect()
    assert [r[0] for r in found] == [True, True, False, False, False]
