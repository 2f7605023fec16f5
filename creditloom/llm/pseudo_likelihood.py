"""Scoring documents by masked pseudo-likelihood.

A small window network predicts each word from the two words on either side.
A word is one of 4096 hash buckets, predicted as two digits of 64 values, the
second with a bias for the first. Tasks train on their share of the corpus
from one common start, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import bounded
from .shingles import text_bytes, word_hashes

_SIDE = 2  # words on each side
_DIGIT = 64
_NONE = _DIGIT ** 2  # stands beyond the ends of a text
_SIZE, _HIDDEN = 16, 32
_BATCH, _RATE = 512, 0.05
_BLOCK = 1 << 15  # positions scored at once
_AROUND = np.array([k for k in range(-_SIDE, _SIDE + 1) if k])
_SHAPES = {"words": (_NONE + 1, _SIZE), "inner": (len(_AROUND) * _SIZE, _HIDDEN), "inner_bias": (_HIDDEN,),
           "first": (_HIDDEN, _DIGIT), "first_bias": (_DIGIT,), "second": (_HIDDEN, _DIGIT), "second_bias": (_DIGIT, _DIGIT)}

Weights = dict[str, np.ndarray]


def initial_weights() -> Weights:
    draw = np.random.default_rng(0)
    return {k: np.zeros(s, np.float32) if k.endswith("bias") else draw.normal(0, s[0] ** -0.5 if k != "words" else 0.3, s).astype(np.float32)
            for k, s in _SHAPES.items()}


def _unpacked(flat: np.ndarray) -> Weights:
    out, at = {}, 0
    for k, s in _SHAPES.items():
        out[k], at = flat[at: at + int(np.prod(s))].reshape(s), at + int(np.prod(s))
    return out


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(1, keepdims=True)
    return z - np.log(np.exp(z).sum(1, keepdims=True))


def _forward(w: Weights, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    around = ids[at[:, None] + _AROUND]
    x = w["words"][around].reshape(len(at), -1)
    h = np.tanh(x @ w["inner"] + w["inner_bias"])
    one, two = np.divmod(ids[at], _DIGIT)
    return (around, x, h, one, two, _log_softmax(h @ w["first"] + w["first_bias"]),
            _log_softmax(h @ w["second"] + w["second_bias"][one]))


def log_probabilities(w: Weights, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of each word given its neighbours."""
    out = np.zeros(len(at))
    for k in range(0, len(at), _BLOCK):
        _, _, _, one, two, p, q = _forward(w, ids, at[k: k + _BLOCK])
        each = np.arange(len(one))
        out[k: k + _BLOCK] = p[each, one] + q[each, two]
    return out


def train(w: Weights, squares: Weights, ids: np.ndarray, at: np.ndarray) -> None:
    """One step of Adagrad for every batch of positions, in place."""
    for k in range(0, len(at), _BATCH):
        around, x, h, one, two, p, q = _forward(w, ids, at[k: k + _BATCH])
        each, n = np.arange(len(one)), np.float32(len(one))
        p, q = np.exp(p), np.exp(q)
        p[each, one] -= 1
        q[each, two] -= 1
        inner = (p @ w["first"].T + q @ w["second"].T) * (1 - h * h)
        # Words that are not in the batch have no gradient and stay as they are.
        flat = around.ravel()
        order = np.argsort(flat, kind="stable")
        at_word = np.flatnonzero(np.diff(flat[order], prepend=-1))
        words = np.add.reduceat((inner @ w["inner"].T).reshape(-1, _SIZE)[order], at_word)
        bias = (one == np.arange(_DIGIT)[:, None]).astype(np.float32) @ q
        for name, rows, g in (("first", ..., h.T @ p), ("first_bias", ..., p.sum(0)), ("second", ..., h.T @ q),
                              ("second_bias", ..., bias), ("inner", ..., x.T @ inner), ("inner_bias", ..., inner.sum(0)),
                              ("words", flat[order][at_word], words)):
            g = g / n
            squares[name][rows] += g * g
            w[name][rows] -= _RATE * g / (np.sqrt(squares[name][rows]) + 1e-6)


def _positions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids with empty places around every text, where the words are, and
    each text's first word among them."""
    hashes, first = word_hashes(*text_bytes(texts))
    at = np.arange(len(hashes)) + _SIDE * (1 + np.repeat(np.arange(len(first) - 1), np.diff(first)))
    ids = np.full(len(hashes) + _SIDE * len(first), _NONE)
    ids[at] = (hashes >> np.uint64(52)).astype(np.int64)
    return ids, at, first


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    w, seen = initial_weights(), 0
    squares = {k: np.zeros_like(v) for k, v in w.items()}
    draw = np.random.default_rng(1)
    for batch in bounded(batches, "text"):
        ids, at, _ = _positions(batch.column("text"))
        train(w, squares, ids, draw.permutation(at))
        seen += len(at)
    if seen:
        flat = np.concatenate([v.ravel() for v in w.values()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat.astype(float) * seen), pa.array(np.full(len(flat), float(seen)))],
                                         names=["k", "w", "n"])


def learn_weights(docs: DataFrame) -> Weights:
    """Train on every word of all documents. What tasks send grows with the corpus; the
    average that is collected has one size."""
    mean = (docs.select("text").mapInArrow(_trained, "k long, w double, n double").groupBy("k")
            .agg((F.sum("w") / F.sum("n")).cast("float").alias("w")).toArrow())
    if not mean.num_rows:
        return initial_weights()
    flat = np.zeros(mean.num_rows, np.float32)
    flat[mean["k"].to_numpy()] = mean["w"].to_numpy()
    return _unpacked(flat)


def _scored(shared: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            ids, at, first = _positions(batch.column("text"))
            total = np.concatenate(([0.0], np.cumsum(log_probabilities(shared.value, ids, at))))
            n = np.diff(first)
            score = total[first[1:]] - total[first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(score), pa.array(score / np.maximum(n, 1), mask=n == 0)],
                names=["doc_id", "n_words", "log_likelihood", "per_word"])

    return run


def score_likelihood(docs: DataFrame) -> DataFrame:
    """Pseudo-log-likelihood of every document: doc_id, n_words, log_likelihood
    (the sum over its words) and per_word (their mean, null without words).
    Needs doc_id and text; a null text has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_weights(docs))  # some 80,000 numbers
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scored(shared), "doc_id long, n_words long, log_likelihood double, per_word double")
