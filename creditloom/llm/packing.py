"""Packing token ids into training sequences of one length.

Full blocks of a document fill sequences of their own. The rests are packed by
cutting stock: the histogram of their sizes, which has at most 128 entries
whatever the corpus, is turned into patterns, and each rest takes its place in
a pattern by its rank among the rests of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import bounded
from .cutting_stock import cut
from .tokens import Encoder, tokenizer_json
from .workspace import stored

_END = bytes(4)  # id 0 closes every document
_SIZES = 128  # rests are packed by size in this many parts of a sequence, rounded up


def _encoded(json: str, length: int, unit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder, blocks, rests = Encoder.shared(json), 0, np.zeros(length // unit + 1, np.int64)
        for batch in bounded(batches, "text"):
            ids = [x + _END for x in encoder.encode(batch.column("text").to_pylist())]
            n = np.array([len(x) // 4 for x in ids], np.int64)
            size, before, rank = -(-(n % length) // unit), blocks + np.cumsum(n // length) - n // length, []
            for r in size.tolist():
                rank.append(rests[r])
                rests[r] += 1
            blocks = int(before[-1] + n[-1] // length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(np.full(len(n), part, np.int32)), pa.array(before), pa.array(size),
                 pa.array(rank, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "doc_tokens", "part", "before", "size", "rank", "ids"])

    return run


def _places(spark: SparkSession, histogram: dict[int, int], capacity: int) -> tuple[DataFrame, int]:
    """For each size, which ranks go where: the ranks from `first` on fill `per`
    places in each of the sequences from `sequence` on. It has some entries for
    each pair of a pattern and a size at most, so the table is bounded."""
    taken, rows, sequence = dict.fromkeys(histogram, 0), [], 0
    for times, pattern in cut(histogram, capacity):
        for size, per in pattern.items():
            rows.append((size, taken[size], taken[size] + times * per, per, sequence))
            taken[size] += times * per
        sequence += times
    return spark.createDataFrame(rows, "size long, first long, last long, per long, sequence long"), sequence


def pack(docs: DataFrame, length: int = 1024, tokenizer: str | None = None,
         content: Callable[[Column], Column] = lambda ids: ids.alias("ids")) -> DataFrame:
    """Pack documents into sequences of `length` ids, a multiple of 128.

    Needs `doc_id` and `text`; other columns are not read. Every row is encoded
    by the tokenizer file at the path `tokenizer` and closed with id 0, so a
    null or empty text still has that one. Returns a row for each piece:
    doc_id, start (its row's ids before it), length, `content` of its
    little-endian unsigned 32-bit ids (by default the ids), doc_tokens,
    sequence_id (from 0, without gaps) and offset (its place in the sequence).
    Rows with equal or null doc_id are packed like others.
    """
    unit = length // _SIZES
    encoded = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encoded(tokenizer_json(tokenizer), length, unit),
        "doc_id long, doc_tokens long, part int, before long, size long, rank long, ids binary"), "encoded")

    counts = stored(encoded.groupBy("part", "size").agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("doc_tokens") / length)).alias("blocks")), "sizes")
    histogram = {r["size"]: r["n"] for r in counts.where("size > 0").groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places, used = _places(docs.sparkSession, histogram, _SIZES)

    # How many rests of its size, and how many blocks, the parts before hold.
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rests = counts.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    blocks = counts.groupBy("part").agg(F.sum("blocks").alias("blocks"), F.lit(-1).alias("size")).withColumn(
        "base", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
    bases = rests.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("size", "base"))).alias("bases")).join(
        blocks.select("part", F.col("base").alias("first_block")), "part")

    def piece(k: Column) -> Column:
        start = k * length
        return F.struct(start.alias("start"), F.least(F.lit(length).cast("long"), F.col("doc_tokens") - start).alias("length"),
                        content(F.substring("ids", (start * 4 + 1).cast("int"), F.lit(4 * length))))

    name = encoded.select(content(F.col("ids"))).columns[0]
    cuts = encoded.select("doc_id", "doc_tokens", "part", "before", "size", "rank", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("doc_tokens") - 1) / length)), piece)).alias("p"))
    cuts = cuts.join(bases, "part").select("*", "p.*")
    columns = ["doc_id", "start", "length", name, "doc_tokens", "sequence_id", "offset"]

    full = cuts.where(F.col("length") == length).select(
        "*", (used + F.col("first_block") + F.col("before") + F.col("start") / length).cast("long").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset")).select(columns)
    turn = F.col("rank") - F.col("first")
    within = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    rest = (cuts.where(F.col("length") < length).withColumn("rank", F.col("rank") + F.col("bases")[F.col("size")])
            .join(F.broadcast(places), "size").where((turn >= 0) & (F.col("rank") < F.col("last")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("per")))
            .withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0))).select(columns))
    return full.union(rest)


def packed_checksums(docs: DataFrame, length: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """The pieces of `pack` with the CRC-32 of their ids."""
    return pack(docs, length, tokenizer, lambda ids: F.crc32(ids).alias("ids_crc32"))
