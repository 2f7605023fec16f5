"""Sampling a corpus so that its token shares meet targets.

Iterative proportional fitting rakes the tokens of each combination of source,
language and topic to the targets of all three. A combination's raked tokens
over those it has are the probability with which its documents are taken.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


Targets = Mapping[str, Mapping[str, float]]
_REST = ""  # all categories without a target of their own
_ROUNDS = 1000


def rake(tokens: np.ndarray, places: np.ndarray, targets: list[np.ndarray], total: float) -> np.ndarray:
    """Fit the cells' tokens to `total` and to each margin's shares, never above
    what a cell has. places: for each margin, the category of each cell. Shares
    of categories without tokens go to the others."""
    fitted = tokens * min(1.0, total / max(tokens.sum(), 1))
    for _ in range(_ROUNDS):
        before = fitted
        for at, share in zip(places, targets):
            there = np.bincount(at, tokens, len(share)) > 0
            want = np.where(there, share, 0)
            now = np.bincount(at, fitted, len(share))
            factor = np.divide(total * want / max(want.sum(), 1e-300), now, out=np.zeros(len(share)), where=now > 0)
            fitted = np.minimum(fitted * factor[at], tokens)
        if np.abs(fitted - before).max(initial=0) <= 1e-9 * max(total, 1):
            break
    return fitted


def word_count() -> Column:
    """Words at spaces of the text; none if it is null or empty."""
    text = F.coalesce("text", F.lit(""))
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")


def shares_up_to(docs: DataFrame, column: str, ceiling: float) -> dict[str, float]:
    """Targets that let no category have more than `ceiling` of the tokens: the
    categories that would, with the ceiling as their share. All others keep their
    proportions in what these leave. Null is no category.

    At most 1 / ceiling categories can reach it, and they are the largest, so only
    as many leave Spark, however many there are."""
    sizes = docs.groupBy(column).agg(F.sum(word_count()).alias("tokens")).persist()
    left, room = sizes.agg(F.sum("tokens")).first()[0] or 0, 1.0
    largest = sizes.where(F.col(column).isNotNull()).orderBy(F.desc("tokens"), column).limit(int(1 / ceiling) + 1).collect()
    sizes.unpersist()
    shares = {}
    for name, tokens in largest:
        if tokens * room <= ceiling * left:
            break
        shares[name] = ceiling
        left, room = left - tokens, room - ceiling
    return shares


def mixed(docs: DataFrame, targets: Targets, share: float = 0.5, seed: int = 0,
          columns: Mapping[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan a sample with about `share` of all tokens and the target token
    shares, {dimension: {category: share}}. A dimension is a column of the
    documents or of `columns`; what it leaves of 1 goes to its other categories
    and null, which keep their own proportions. Tokens are words at spaces.

    Returns the documents, each as `doc`, with tokens, the dimensions,
    probability and chosen, and the table of cells (tokens and raked tokens).
    Rows that repeat a doc_id are chosen together; without one, their text
    decides. A null text has no tokens. Cells are at most the product of the
    numbers of targets and one, so their table stays small on any corpus.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), word_count().alias("tokens"),
        F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"), F.lit(seed)).alias("draw"),
        *((columns or {}).get(d, F.col(d)).alias(d) for d in targets))
    keys = [F.when(F.col(d).isin(*shares), F.col(d)).otherwise(_REST).alias(f"{d}_key") for d, shares in targets.items()]
    found = rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).toArrow().to_pydict()

    n = np.array(found["tokens"], float)
    margins = [[*shares, _REST] for shares in targets.values()]
    wanted = [np.array([*shares.values(), max(0.0, 1 - sum(shares.values()))], float) for shares in targets.values()]
    places = np.array([[names.index(x) for x in found[f"{d}_key"]] for d, names in zip(targets, margins)], np.int64).reshape(len(margins), -1)
    fitted = rake(n, places, wanted, share * n.sum())
    cells = docs.sparkSession.createDataFrame(
        [(*(found[f"{d}_key"][k] for d in targets), float(n[k]), float(fitted[k]), float(fitted[k] / n[k]) if n[k] else 0.0) for k in range(len(n))],
        ", ".join([*(f"{d}_key string" for d in targets), "cell_tokens double, fitted double, probability double"]))
    names = [f"{d}_key" for d in targets]
    uniform = F.col("draw") / F.lit(2.0 ** 64) + 0.5
    return (rows.select("*", *keys).join(F.broadcast(cells), names)
            .withColumn("chosen", uniform < F.col("probability")).drop(*names, "draw", "cell_tokens", "fitted"), cells)


def topic(rules: Mapping[str, str], otherwise: str = "general") -> Column:
    """The first topic of which a phrase (one of several parted by `/`) occurs
    in the text."""
    out = F.lit(otherwise)
    for name, phrases in reversed(rules.items()):
        found = [F.contains(F.col("text"), F.lit(p)) for p in phrases.split("/")]
        for more in found[1:]:
            found[0] = found[0] | more
        out = F.when(found[0], name).otherwise(out)
    return out


def mixing_plan(docs: DataFrame, targets: Targets, share: float, columns: Mapping[str, Column] | None = None) -> DataFrame:
    """What happens to every document: doc_id, the dimensions, tokens,
    probability and chosen."""
    narrow = [F.col("doc.doc_id").alias("doc_id"), *targets, "tokens", "probability", "chosen"]
    return mixed(docs, targets, share, columns=columns)[0].select(narrow)


def mixed_sample(docs: DataFrame, targets: Targets, share: float, columns: Mapping[str, Column] | None = None) -> DataFrame:
    """The chosen documents."""
    return mixed(docs, targets, share, columns=columns)[0].where("chosen").select("doc.*")
