"""Sampling a corpus to target shares of sources, languages and topics.

Tokens are summed for each combination of the three.  Iterative proportional
fitting rakes the sums until every marginal has its target share; the factor of
a combination is the weight of its documents, and documents are drawn with
probabilities in proportion to it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.staging import Staging

#: Phrases that give a text its topic; the first topic with a match counts.
TOPIC_TERMS = {
    "security": ["password", "api_key", "secret", "AKIA"],
    "legal": ["License", "license", "Copyright", "copyright", "warranty"],
    "tables": [" | "],
    "contact": ["@", "http"],
}
OTHER = "other"
#: Bytes of UTF-8 text for each token, as a rule of thumb for subword vocabularies.
BYTES_PER_TOKEN = 4

_LOG = logging.getLogger(__name__)


def token_count(text: Column) -> Column:
    """About how many tokens a text has, from its bytes; 0 for a null.

    So white space of any kind weighs the same, and texts without spaces count too.
    """
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def topic_of(text: Column, terms: Mapping[str, Sequence[str]] = TOPIC_TERMS) -> Column:
    """The first topic of which a text has a phrase, else "other"."""
    found = F.lit(OTHER)
    for topic, phrases in reversed(list(terms.items())):
        has = [F.contains(text, F.lit(p)) for p in phrases]
        found = F.when(reduce(or_, has), topic).otherwise(found)
    return found


def _within_reach(target: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares in proportion to `target`, but for those that would exceed `most`."""
    reached, full = target, np.zeros(len(target), bool)
    while (over := (reached > most) & ~full).any():
        full |= over
        rest = target[~full].sum()
        reached = np.where(full, most, target * (1 - most[full].sum()) / rest if rest > 0 else most)
    return reached


def rake(
    tokens: np.ndarray,
    places: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    greatest: float = np.inf,
    turns: int = 500,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Factors for combinations of levels so that each level has its target share of the tokens.

    `places` has for each dimension the number of every combination's level.  No
    factor exceeds `greatest`: combinations that reach it are held there, and the
    others are fitted to what is left of the targets.
    """
    shares = tokens / max(tokens.sum(), 1)
    factors = np.ones(len(tokens))
    if np.isfinite(greatest):
        targets = [_within_reach(t, greatest * np.bincount(p, shares, len(t))) for p, t in zip(places, targets)]
    for _ in range(turns):
        worst = 0.0
        for place, target in zip(places, targets):
            now = np.bincount(place, shares * np.minimum(factors, greatest), len(target)).astype(float)
            worst = max(worst, float(np.abs(now - target)[now > 0].max(initial=0)))
            factors *= np.divide(target, now, out=np.ones_like(now), where=now > 0)[place]
        if worst < tolerance:
            break
    return np.minimum(factors, greatest)


def _target_shares(levels: Sequence[str], own: np.ndarray, target: Mapping[str, float] | None, power: float) -> np.ndarray:
    """Target shares of levels that have the shares `own`.

    Without a target they are in proportion to the own shares raised to `power`: 1
    keeps them, 0 makes all levels equal.  Levels that a target leaves out keep theirs.
    """
    if target is None:
        return own**power / max((own**power).sum(), 1e-300)
    named = np.array([k in target for k in levels], bool)
    wanted = np.array([target.get(k, 0.0) for k in levels], float)
    return np.where(named, wanted * own[named].sum() / max(wanted.sum(), 1e-300), own)


def _level(column: Column, target: Mapping[str, float] | None) -> Column:
    """The level of each row; nulls, and levels that a given target leaves out, are "other"."""
    level = column.cast("string")
    return F.coalesce(level if target is None else F.when(level.isin(list(target)), level), F.lit(OTHER))


def mix_to_targets(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    targets: Mapping[str, Mapping[str, float]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    power: float = 0.8,
    greatest: float = 2.5,
    seed: int = 17,
) -> DataFrame:
    """Weigh every document for target token shares, and draw a sample of them.

    `dimensions` names the columns to balance, such as source, language and
    topic.  `targets` has for each of them the wanted shares of its levels; where
    it has none, shares are tempered by `power`.  Every level has a target of its
    own; only nulls and levels that a given target leaves out are one level "other".
    The raked table has a row for each combination of levels that occurs, and the
    driver holds it, so its memory grows with these, not with the documents.

    Adds to each row `n_tokens` (see `token_count`), `weight` (1 on average
    over tokens, at most `greatest`), `probability` (the weight divided by
    `greatest`) and `sampled`.  So the sample has one part in `greatest` of the
    tokens, and a level can get up to `greatest` times its own share.  Where a
    target is higher, the level is kept whole, the others share the rest in
    proportion to their targets, and the shares reached are logged.  Documents are drawn
    from the id and `seed` alone, so a rerun keeps the same documents.  Rows that
    repeat an id are drawn alike, and a null text counts as empty.  Columns of
    these names are replaced; all others are carried along.
    """
    spark = docs.sparkSession
    names = [f"__{n}" for n in dimensions]
    docs = docs.drop("n_tokens", "weight", "probability", "sampled").withColumns(
        {n: _level(c, (targets or {}).get(own)) for n, (own, c) in zip(names, dimensions.items())}
        | {"n_tokens": token_count(F.col(text_column))}
    )
    staging = Staging(spark, "mixing")
    cells = staging(docs.groupBy(*names).agg(F.sum("n_tokens").alias("n"))).toArrow()
    tokens = cells["n"].to_numpy().astype(float)
    places, shares, levels = [], [], []
    for name, own in zip(names, dimensions):
        coded = cells[name].combine_chunks().dictionary_encode()
        places.append(coded.indices.to_numpy())
        levels.append(coded.dictionary)
        now = np.bincount(places[-1], tokens, len(coded.dictionary)) / max(tokens.sum(), 1)
        shares.append(_target_shares(coded.dictionary.to_pylist(), now, (targets or {}).get(own), power))
    factors = rake(tokens, places, shares, greatest)
    for own, place, level, target in zip(dimensions, places, levels, shares):
        reached = np.bincount(place, tokens * factors, len(target)) / max((tokens * factors).sum(), 1)
        for at in np.flatnonzero(np.abs(reached - target) > 0.01 * target):
            _LOG.warning("%s %s: target share %.3g, reached %.3g", own, level[at], target[at], reached[at])
    weights = staging(spark.createDataFrame(cells.select(names).append_column("weight", pa.array(factors))))
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return (
        docs.join(weights, names, "left")
        .drop(*names)
        .withColumn("probability", F.col("weight") / greatest)
        .withColumn("sampled", draw < F.col("probability"))
    )
