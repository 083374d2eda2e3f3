"""Credentials in texts, told apart from copied examples by how many owners have them.

Candidates are found with patterns.  Each one's hash is counted over the whole
corpus by distinct repositories and owners: a value that many owners have is a
documentation example or a shared default, a value of one owner looks live.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.staging import Staging


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret, and the fewest characters it needs."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: Always reported.
BASE_KINDS = (
    Kind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Kind("access", "AKIA[A-Z0-9]+", least=18),
    Kind("hex", "[0-9a-f]{16,}", least=16),
)
#: Reported where few owners have the value.
OWNED_KINDS = (
    Kind("service", r"\b(?:gh[pousr]_|github_pat_|xox[abprs]-|sk-|glpat-|AIza)[A-Za-z0-9_-]{16,}"),
    Kind("login", r"://[^\s:/@]++:([^\s:/@]{4,}+)@", group=1),
    Kind("bearer", r"\b[Bb]earer ([A-Za-z0-9+/_.=-]{20,})", group=1),
)


MATCHES = "array<struct<kind: int, number: int, gap: int, size: int, value: string>>"


def _matches(text: Column, kind: Kind, number: int) -> Column:
    """Every match in order: the characters since the one before, its own, and the secret in it."""
    between = F.split(text, kind.pattern)
    found = F.arrays_zip(
        F.transform(between, F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("value"),
    )
    # What follows the last match is a gap without one.
    matches = F.filter(
        F.transform(found, lambda m, i: F.struct(F.lit(number), i, m["gap"], F.length(m["whole"]), m["value"])).cast(MATCHES),
        lambda m: m["size"].isNotNull(),
    )
    return F.when(text.rlike(kind.pattern), matches).otherwise(F.array().cast(MATCHES))


def _spans(found: DataFrame, kinds: list[Kind]) -> DataFrame:
    """`s` (`start, kind, end, value`) of every match with a long enough secret, in code points.

    Starts are running sums over a text's matches, so the work grows with their number.
    """
    so_far = Window.partitionBy("row", "m.kind").orderBy("m.number").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(k.least) for k in kinds)), F.col("m.kind") + 1)
    return (
        found.where(F.size("found") > 0)
        .select("row", "repository", "owner", F.explode("found").alias("m"))
        .withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far))
        .where(F.length("m.value") >= least)
        .select(
            "row", "repository", "owner",
            F.struct((F.col("end") - F.col("m.size")).alias("start"), "m.kind", "end", "m.value").alias("s"),
        )
    )


def _listed(spans: Column, names: list[str]) -> Column:
    """`kind:start:end` of spans, comma-joined by start and then by kind."""
    name = lambda s: F.element_at(F.array(*map(F.lit, names)), s["kind"] + 1)
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s["start"], s["end"])))


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_by: int = 3,
) -> DataFrame:
    """Find credentials in every text and tell live-looking ones from copied ones.

    Returns a row for each input row: `id_column`, `n_assign`, `n_access`, `n_hex`
    (base spans by kind), `base_sha256` (of the list of base spans), `spans` (the
    list of all), `n_live` and `n_copied` (its secrets with fewer than
    `shared_by` owners or repositories, or at least as many).  A list has `kind:start:end` by
    start, then kind, in code points with the end exclusive.  Spans of the further
    kinds are added unless the value is copied.

    A null text counts as empty; rows without an owner or a repository count as
    one owner or repository together.  Rows that repeat an id each get a row.
    A value that very many documents hold is combined before it is shuffled.
    """
    staging = Staging(docs.sparkSession, "secrets")
    kinds = [*BASE_KINDS, *OWNED_KINDS]
    names = [k.name for k in kinds]
    base = len(BASE_KINDS)
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = staging(
        docs.select(
            F.col(id_column),
            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
            F.concat(*(_matches(text, k, n) for n, k in enumerate(kinds))).alias("found"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    hashed = _spans(found, kinds).withColumn("hash", F.xxhash64("s.value"))
    places = hashed.select("hash", "owner", "repository").distinct()
    owners = places.groupBy("hash", "owner").agg(F.count("*").alias("repositories")).groupBy("hash").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    copied = (F.col("owners") >= shared_by) & (F.col("repositories") >= shared_by)
    kind = F.col("s.kind")
    judged = (
        hashed.join(owners, "hash")
        .groupBy("row")
        .agg(
            *(F.count_if(kind == n).alias(f"n_{k.name}") for n, k in enumerate(BASE_KINDS)),
            F.collect_list(F.when(kind < base, F.col("s"))).alias("own"),
            F.collect_list(F.when((kind < base) | ~copied, F.col("s"))).alias("all"),
            F.count_if(~copied).alias("n_live"),
            F.count_if(copied).alias("n_copied"),
        )
    )
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return found.select(id_column, "row").join(judged, "row", "left").select(
        F.col(id_column),
        *(count(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(_listed(F.col("own"), names), 256).alias("base_sha256"),
        _listed(F.col("all"), names).alias("spans"),
        count("n_live"),
        count("n_copied"),
    )
