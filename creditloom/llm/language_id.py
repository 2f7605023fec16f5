"""Language identification by multinomial naive Bayes over hashed character
n-grams."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from .batches import bounded, with_predictions

_BITS = 15  # of an n-gram's bucket
_ORDERS = (1, 2, 3)  # characters in an n-gram
_PARTS = 8  # tasks that count the training texts
_WORD = re.compile(r"[^\W\d_]")  # letters, but also signs such as ² and ½


def _has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _WORD.finditer(text))


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the buckets of all n-grams and the first one of every
    text. Texts stand between spaces, so none is without n-grams."""
    joined = " " + "   ".join(texts).lower() + "   "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t.lower()) + 3 for t in texts])
    starts = np.concatenate(([0], ends[:-1]))
    for n in _ORDERS:
        h = np.full(len(codes) - 2, n, np.uint32)
        for k in range(n):
            h = (h ^ codes[k: len(codes) - 2 + k]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        yield h >> np.uint32(32 - _BITS), starts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in bounded(batches, "text", 2 << 20):
        lang, texts = np.array(batch.column("lang").to_pylist()), batch.column("text").to_pylist()
        for name in set(lang.tolist()):
            own = counts.setdefault(name, np.zeros((len(_ORDERS), 1 << _BITS), np.int64))
            for k, (h, _) in enumerate(_grams([texts[i] for i in np.flatnonzero(lang == name)])):
                own[k] += np.bincount(h, minlength=1 << _BITS)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                     names=["lang", "counts"])


def learn_languages(docs: DataFrame, most: int = 2000) -> tuple[list[str], np.ndarray]:
    """Log-probabilities of n-gram buckets by language, from `text` and `lang`.

    About `most` texts of each language are used, chosen by a hash of the text,
    or all if it has fewer; null and empty texts and rows without lang are left
    out. Returns the language names and an array (language, order, bucket)."""
    known = docs.select("text", "lang").where("text <> '' and lang is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((0, len(_ORDERS), 1 << _BITS), np.float32)
    share = F.create_map([x for k, n in sizes.items() for x in (F.lit(k), F.lit(int(2.0 ** 31 * min(1, most / n))))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 31)) <= share[F.col("lang")]).repartition(_PARTS)
    counts = {k: np.zeros((len(_ORDERS), 1 << _BITS)) for k in sorted(sizes)}
    for r in chosen.mapInArrow(_counted, "lang string, counts binary").collect():
        counts[r.lang] += np.frombuffer(r.counts, np.int64).reshape(len(_ORDERS), -1)
    table = np.array(list(counts.values())) + 0.5
    return list(counts), np.log(table / table.sum(2, keepdims=True)).astype(np.float32)


def predictor(names: list[str], table: object) -> Callable[[pa.Array], list[pa.Array]]:
    """Language and probability of each text, by a broadcast table."""

    def predict(column: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in column.to_pylist()]
        if not names:
            return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts))]
        total = np.zeros((len(texts), len(names)))
        for k, (h, starts) in enumerate(_grams(texts)):
            for j in range(len(names)):
                total[:, j] += np.add.reduceat(table.value[j, k][h], starts, dtype=np.float64)
        known = np.array([_has_letter(t) for t in texts], bool)
        best = total.argmax(1)
        # N-grams overlap, so their evidence is averaged over the orders.
        odds = np.exp((total - total.max(1, keepdims=True)) / len(_ORDERS)).sum(1)
        return [pa.array([names[b] if k else "und" for b, k in zip(best, known)]), pa.array(np.where(known, 1 / odds, 0.0))]

    return predict


def with_languages(docs: DataFrame, learn: Column) -> tuple[DataFrame, list[str]]:
    """All rows with lang_pred and score, and the names that their own columns
    have now. `learn` marks the rows to learn from."""
    names, table = learn_languages(docs.where(learn))
    shared = docs.sparkSession.sparkContext.broadcast(table)  # languages x 3 x 32,768 numbers
    return with_predictions(docs, "text", predictor(names, shared),
                            [StructField("lang_pred", StringType()), StructField("score", DoubleType())], 2 << 20)


def identify_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """The language of every text: doc_id, held_out (not among the rows that
    `learn` marks for learning), lang_pred and score, its probability.

    Needs doc_id, text and lang. A text that is null or has no letter is `und`
    with score 0, and so are all if there is nothing to learn from."""
    own = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    scored, (doc_id, *_) = with_languages(own, learn)
    return scored.withColumnRenamed(doc_id, "doc_id").select(
        "doc_id", (~F.coalesce(learn, F.lit(False))).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, learn: Column, least: float = 0.5) -> DataFrame:
    """The documents whose language is known with at least this probability."""
    scored, names = with_languages(docs, learn)
    return scored.where((F.col("lang_pred") != "und") & (F.col("score") >= least)).select(names).toDF(*docs.columns)
