"""Which addresses to crawl or keep: listed rules first, then what an address looks like.

Boosted trees learn from labelled addresses.  They see an address's length, depth,
digits, entropy and parameters, and how often its host's endings were blocked, but
not its words.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.staging import Staging

ALLOW, BLOCK = "allow", "block"
#: Parts of host names that mark gambling, drugs, adult content, advertising and junk.
UNWANTED_WORDS = (
    "ad", "ads", "adserver", "adult", "banner", "bet", "bets", "betting", "casino", "crack", "escort", "lottery",
    "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)
_HASHES = 1 << 30


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters, and path without parameters; both empty without `://`."""
    part = lambda number: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule like `example.org/blog/` that covers an address, else null.

    A rule covers its host and all hosts below it, where the path starts as the
    rule's does.  Equally long rules count in the order of the list.
    """

    def covers(rule: str) -> Column:
        own, slash, start = rule.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=len, reverse=True)
    return F.coalesce(*(F.when(covers(rule), F.lit(rule)) for rule in longest_first), F.lit(None).cast("string"))


def names_unwanted_site(url: Column, words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Whether one of the words stands in the host between dots, hyphens or digits."""
    return host_and_path(url)[0].rlike(rf"(?<![a-z])({'|'.join(words)})(?![a-z])")


def _entropy(text: Column) -> Column:
    """Bits for each character, from how often the characters of the text occur in it."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(F.transform(letters, share), F.lit(0.0), lambda sum_, p: sum_ - p * F.log2(p))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _endings(host: Column) -> list[Column]:
    """The last part of a host, and the last two."""
    return [F.substring_index(host, ".", -n) for n in (1, 2)]


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe an address's spelling; a null address counts as an empty one."""
    url = F.coalesce(url, F.lit(""))
    host, path = host_and_path(url)
    parameters = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_parts": _count(host, "."),
        "host_hyphens": _count(host, "-"),
        "depth": _count(path, "/"),
        "digit_ratio": _count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.when(parameters == "", 0).otherwise(_count(parameters, "&") + 1),
    }


class UrlModel:
    """Boosted trees over the spelling of addresses, and the blocked share of common host endings."""

    def __init__(self, labelled: DataFrame, most_urls: int = 200_000, least_urls: int = 50, trees: int = 20, depth: int = 4):
        """Learn from `url` and the boolean `blocked` (null: not labelled).

        At most about `most_urls` different addresses are used, half of them blocked
        if there are enough, chosen by their hash and weighted for those left out.
        Endings with fewer than `least_urls` of them count as average, which bounds
        the endings kept.  Without labelled addresses nothing is blocked.
        """
        labelled = labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()
        sizes = dict(labelled.groupBy("label").agg(F.approx_count_distinct("url")).collect())
        shares = {label: min(1.0, most_urls / 2 / max(n, 1)) for label, n in sizes.items()}
        self.model = None
        if not shares:
            return
        share = reduce(lambda other, label: F.when(F.col("label") == label, shares[label]).otherwise(other), shares, F.lit(1.0))
        staging = Staging(labelled.sparkSession, "url-model")
        sample = staging(
            labelled.where(F.pmod(F.xxhash64("url"), F.lit(_HASHES)) < share * _HASHES)
            .distinct()
            .withColumn("weight", 1 / share)
        )
        self.average = sample.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
        rows = sample.select("label", "weight", F.explode(F.array_distinct(F.array(*_endings(host_and_path(F.col("url"))[0])))).alias("ending"))
        self.endings = staging(
            rows.groupBy("ending")
            .agg(F.count("*").alias("n"), (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("blocked_share"))
            .where(F.col("n") >= least_urls)
            .select("ending", "blocked_share")
        )
        trained = self._with_features(sample)
        self.model = GBTClassifier(
            featuresCol="_features", weightCol="weight", maxIter=trees, maxDepth=depth, seed=7, predictionCol="_blocked"
        ).fit(trained)

    def _with_features(self, urls: DataFrame) -> DataFrame:
        """Add the vector `_features` for `url`."""
        features = lexical_features(F.col("url"))
        ends = _endings(host_and_path(F.col("url"))[0])
        out = urls.withColumns({f"_{name}": value for name, value in features.items()})
        names = [f"_{name}" for name in features]
        for number, ending in enumerate(ends):
            # At most 2 * most_urls / least_urls rows, whatever the size of the corpus.
            known = F.broadcast(self.endings.withColumnsRenamed({"ending": f"_ending{number}", "blocked_share": f"_share{number}"}))
            out = out.withColumn(f"_ending{number}", ending).join(known, f"_ending{number}", "left").drop(f"_ending{number}")
            out = out.fillna({f"_share{number}": self.average})
            names.append(f"_share{number}")
        return VectorAssembler(inputCols=names, outputCol="_features").transform(out).drop(*names)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add the boolean `looks_bad` to `id` and `url`."""
        if self.model is None:
            return urls.withColumn("looks_bad", F.lit(False))
        judged = self.model.transform(self._with_features(urls))
        return judged.select(*urls.columns, (F.col("_blocked") == 1).alias("looks_bad"))


def filter_urls(
    pages: DataFrame, rules: dict[str, str], blocked: Column, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Allow or block every address.

    `rules` gives `allow` or `block` for entries like `example.org/blog/` (a short
    list); they come before the model.  `blocked` labels the addresses to learn from
    (null: not labelled).  Returns a row for each input row: `id_column`, `host`,
    `path`, `rule` (the one that applies, else null) and `verdict`.

    A null address, or one without `://`, has an empty host and path.  Rows that
    repeat an id or an address each get a row.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), blocked.alias("blocked"))
    judged = UrlModel(urls).judge(urls.select("id", "url"))
    host, path = host_and_path(F.col("url"))
    ruled = judged.select("id", "looks_bad", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), list(rules))
    )
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    return ruled.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce(by_rule, F.when(F.col("looks_bad"), BLOCK).otherwise(ALLOW)).alias("verdict"),
    )
