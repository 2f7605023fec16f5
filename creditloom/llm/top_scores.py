"""Exact nearest vectors by histogram selection.

All scores of a query set against all vectors are computed in blocks. Each
round counts them by ranges of the score and keeps, for every query, the one
range that holds its k-th best score; a few rounds narrow it to one value. A
last pass returns only what reaches that value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import stored

_BLOCK = 2048  # vectors in a block
_BINS = 1024  # score ranges counted in one round
_EXACT = 2.0 ** 53  # whole numbers up to here are exact in double precision


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stack vectors of equal length to matrices."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(width: int) -> pa.RecordBatch:
        ids, rows = (np.concatenate(x) for x in zip(*held.pop(width)))
        most = float(np.sqrt((rows.astype(float) ** 2).sum(1)).max())
        kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if most < np.iinfo(t).max or t == "<i8")
        return pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int64()), "ids": [ids.tobytes()], "kind": [kind],
                                           "rows": [rows.astype(kind).tobytes()], "most": [most]})

    for batch in batches:
        ids, vectors = batch.column("vec_id").to_numpy(), batch.column("v")
        widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        flat, at = vectors.flatten().to_numpy(), np.concatenate(([0], np.cumsum(widths)))
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            rows = flat[at[own][:, None] + np.arange(width)]
            for k in range(0, len(own), _BLOCK):
                held.setdefault(width, []).append((ids[own[k: k + _BLOCK]], rows[k: k + _BLOCK]))
                if sum(len(x) for x, _ in held[width]) >= _BLOCK:
                    yield block(width)
    for width in list(held):
        yield block(width)


_BLOCK_TYPE = "width long, ids binary, kind string, rows binary, most double"


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and the scores of a pair of blocks."""
    (q, a), (v, b) = ((ids, np.frombuffer(x["rows"], x["kind"]).reshape(len(ids), x["width"]))
                      for x in (row["asked"], row["given"]) for ids in [np.frombuffer(x["ids"], np.int64)])
    exact = row["asked"]["most"] * row["given"]["most"] < _EXACT
    return q, v, (a.astype(float) @ b.astype(float).T).astype(np.int64) if exact else a.astype(np.int64) @ b.astype(np.int64).T


def _counted(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many scores each query has in each part of its range, from the top
    down to the k-th best of this pair of blocks; the last part is all above
    the range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            q, v, scores = _scores(row)
            low, step = np.frombuffer(row["low"], np.int64)[:, None], -(-row["span"] // _BINS)
            query, at = np.nonzero((scores >= low) & (q[:, None] != v))
            part = np.minimum((scores[query, at] - low[query, 0]) // step, _BINS)
            counts = np.bincount(query * (_BINS + 1) + part, minlength=len(q) * (_BINS + 1)).reshape(len(q), -1)
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            query, part = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(query), row["block"], np.int64)), pa.array(query), pa.array(part), pa.array(counts[query, part])],
                names=["block", "place", "part", "n"])

    return run


def _narrowed(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Go on with the part of the range that holds the k-th best score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            low, step = np.frombuffer(row["low"], np.int64), -(-row["span"] // _BINS)
            counts = np.zeros((len(low), _BINS + 1), np.int64)
            for c in row["counts"] or []:
                counts[c["place"], c["part"]] = c["n"]
            reach = counts[:, ::-1].cumsum(1)[:, ::-1]
            part = np.maximum((reach >= k).sum(1) - 1, 0)
            yield pa.RecordBatch.from_pydict({"block": [row["block"]], "low": [(low + part * step).tobytes()], "span": [step]})

    return run


def _reaching(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores above the k-th best, and of those equal to it the k smallest ids
    of this pair of blocks, which is all that can be among the first k."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            q, v, scores = _scores(row)
            low = np.frombuffer(row["low"], np.int64)
            a, b = np.nonzero((scores >= low[:, None]) & (q[:, None] != v))
            order = np.lexsort((v[b], scores[a, b] != low[a], a))  # a query's ties come first, by id
            a, b = a[order], b[order]
            even = scores[a, b] == low[a]
            turn = np.arange(len(a)) - np.searchsorted(a, a)
            a, b = a[~even | (turn < k)], b[~even | (turn < k)]
            yield pa.RecordBatch.from_arrays([pa.array(q[a]), pa.array(v[b]), pa.array(scores[a, b])],
                                             names=["query_id", "vec_id", "score"])

    return run


def top_scores(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k best integer inner products of each query with all other vectors.

    Needs `vec_id` and `embedding`; `queries` is a condition on vec_id that marks
    the query rows. Components x count as floor(scale * x). Returns query_id,
    rank (from 1), vec_id and score; of equal scores the smaller vec_id comes
    first, and a query with fewer candidates has fewer rows. Vectors without id,
    null vectors and those with null or non-finite components take no part; a
    vector meets only those of its own length. Rows that repeat a vec_id are
    candidates each, but one query, by the smallest of their vectors. Scores
    have to fit 63 bits.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = whole.withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
    given = stored(whole.mapInArrow(_blocks, _BLOCK_TYPE), "vectors").select(
        "width", F.monotonically_increasing_id().alias("other"), F.struct("width", "ids", "kind", "rows", "most").alias("given"))
    asked = stored(whole.where(queries).groupBy("vec_id").agg(F.min("v").alias("v")).mapInArrow(_blocks, _BLOCK_TYPE), "queries")
    asked = asked.select("width", F.monotonically_increasing_id().alias("block"),
                         F.struct("width", "ids", "kind", "rows", "most").alias("asked"))
    # Only numbers of blocks meet here; their rows follow by these numbers.
    met = asked.select("width", "block").join(given.select("width", "other"), "width").drop("width")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pairs(ranges: DataFrame) -> DataFrame:
        return (met.join(asked.drop("width").join(ranges, "block"), "block").join(given.drop("width"), "other")
                .repartition(tasks, "block", "other"))

    # By the lengths of the vectors, no score lies outside the first range.
    bound = F.least(F.col("asked.most") * F.col("longest") + 1, F.lit(2.0 ** 61)).cast("long")
    ranges = stored(
        asked.join(given.groupBy("width").agg(F.max("given.most").alias("longest")), "width").select(
            "block", F.expr("cast(null as binary)").alias("low"), (2 * bound + 1).alias("span"), F.length("asked.ids").alias("n"))
        .mapInArrow(_opened, "block long, low binary, span long"), "ranges")
    while not ranges.where("span > 1").isEmpty():
        counts = (pairs(ranges).mapInArrow(_counted(k), "block long, place long, part long, n long")
                  .groupBy("block", "place", "part").agg(F.sum("n").alias("n"))
                  .groupBy("block").agg(F.collect_list(F.struct("place", "part", "n")).alias("counts")))
        ranges = stored(ranges.join(counts, "block", "left").mapInArrow(_narrowed(k), "block long, low binary, span long"), "ranges")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs(ranges).mapInArrow(_reaching(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        low = np.full(row["n"] // 8, -(row["span"] // 2), np.int64)
        yield pa.RecordBatch.from_pydict({"block": [row["block"]], "low": [low.tobytes()], "span": [row["span"]]})
