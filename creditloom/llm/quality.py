"""A quality classifier over statistics of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from .batches import bounded, with_predictions
from .boosted_trees import Trees, fit
from .shingles import text_bytes, word_hashes

# Shares of bytes by kind that count as features.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:?'\"()-", b"!", b"|", b"#$%&*@^~=+_", b"<>{}[]/\\",
          bytes(range(128, 256)))
_IS = np.zeros((len(_KINDS), 256), bool)
for _k, _kind in enumerate(_KINDS):
    _IS[_k, list(_kind)] = True


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of features for each text: its size in bytes and words, bytes a
    word, shares of kinds of bytes, shares of different words and of different
    pairs of words, and the share of the most frequent word."""
    data, at = text_bytes(texts)
    words, first = word_hashes(data, at)
    size, n = np.diff(at), np.diff(first)
    out = np.zeros((len(size), 6 + len(_KINDS)))
    out[:, 0], out[:, 1], out[:, 2] = np.log1p(size), np.log1p(n), size / np.maximum(n, 1)
    full = np.flatnonzero(size)
    for k in range(len(_KINDS) if len(full) else 0):
        out[full, 6 + k] = np.add.reduceat(_IS[k][data], at[:-1][full], dtype=np.int64) / size[full]
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    for k in np.flatnonzero(n).tolist():
        own = np.sort(words[first[k]: first[k + 1]])
        runs = np.diff(np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True]))))
        out[k, 3], out[k, 4], out[k, 5] = len(runs) / n[k], runs.max() / n[k], 1
        if n[k] > 1:
            two = np.sort(pairs[first[k]: first[k + 1] - 1])
            out[k, 5] = (1 + np.count_nonzero(two[1:] != two[:-1])) / len(two)
    return out


def _features(batches):
    for batch in bounded(batches, "text", 4 << 20):
        rows = statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "f"])


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Trees:
    """Fit the classifier on `quality` (0 or 1) of about `most` labelled
    documents, chosen by a hash of doc_id, or on all if there are fewer."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").cast("long").alias("id"), F.col("quality").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 31)) <= int(share * 2 ** 31)).dropDuplicates(["id"])
    rows = (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(F.broadcast(chosen), "id")
            .select("text", F.col("label").cast("double")).mapInArrow(_features, "label double, f array<double>").toArrow())
    order = np.lexsort(np.array(rows["f"].to_pylist()).T) if rows.num_rows else np.zeros(0, np.int64)
    # In one order, so that every run sums alike.
    return fit(np.array(rows["f"].to_pylist()).reshape(-1, 6 + len(_KINDS))[order], rows["label"].to_numpy()[order])


def with_quality(docs: DataFrame, trees: Trees) -> tuple[DataFrame, list[str]]:
    """All rows with score, the probability that a document is good, and the
    names that their own columns have now."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    return with_predictions(docs, "text", lambda texts: [pa.array(shared.value.probability(statistics(texts)))],
                            [StructField("score", DoubleType())])


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, least: float = 0.3) -> DataFrame:
    """The quality of every document: doc_id, held_out (`learn`, a condition on
    doc_id, keeps it from being learnt from), score from 0 to 1, predicted (1
    from `least` on). Null texts count as empty ones, and a row without doc_id is
    held out. Needs doc_id and text, and doc_id and quality of the labels."""
    trees = learn_quality(docs, labels.where(learn))
    scored, (doc_id, _) = with_quality(docs.select(F.col("doc_id").cast("long"), "text"), trees)
    return scored.withColumnRenamed(doc_id, "doc_id").select(
        "doc_id", (~F.coalesce(learn, F.lit(False))).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, learn: Column, least: float = 0.3) -> DataFrame:
    """The documents with a quality score of at least `least`."""
    scored, names = with_quality(docs, learn_quality(docs, labels.where(learn)))
    return scored.where(F.col("score") >= least).select(names).toDF(*docs.columns)
