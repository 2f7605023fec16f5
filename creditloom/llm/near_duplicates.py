"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct shingle set gets a signature. The forest keeps several orders
of the signatures, each starting at another component. Documents that share a
prefix of an order form a region; a crowded region is parted by longer
prefixes until it is small. Within a region, similar signatures make
candidates, and links are confirmed on the full shingle sets.

Longer prefixes part some similar documents, so the members of crowded regions
are also compared by their rarest shingles: of two similar sets, the rarest
shingle that they share is among the first few of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import bounded, whole_runs
from .components import components, with_roots
from .shingles import mix, shingle_sets
from .workspace import stored

TREES = 16  # orders of the signature
STEP = 8  # components from the start of one order to that of the next
WIDTH = TREES * STEP  # components of a signature, 16 bits each
SHORTEST = 4  # components that a region shares at least
CROWDED = 2048  # documents in a region at most
SLACK = 4.2  # standard deviations below the threshold at which an estimate still counts
COUNTERS = 18  # bits of a shingle's hash that choose its counter

_draw = mix(np.arange(1, 2 * WIDTH + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_FACTOR, _FLIP = (_draw[:WIDTH] | np.uint64(1)).astype(np.uint32), _draw[WIDTH:].astype(np.uint32)


def _totals(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Two 64-bit sums a set, equal only for equal sets."""
    full, out = np.flatnonzero(np.diff(at)), np.zeros((2, len(at) - 1), np.uint64)
    if len(full):
        for k in range(2):
            out[k, full] = np.add.reduceat(mix(sets ^ np.uint64(k + 1)), at[:-1][full])
    return out.view(np.int64)


def _signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets, at = shingle_sets(batch.column("text"), size)
            n = np.diff(at)
            full, short = np.flatnonzero(n), (sets >> np.uint64(32)).astype(np.uint32)
            marks = np.zeros((len(n), WIDTH), "<u2")
            for k in range(WIDTH if len(full) else 0):
                least = np.minimum.reduceat((short ^ _FLIP[k]) * _FACTOR[k], at[:-1][full])
                marks[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            a, b = _totals(sets, at)
            flat = pa.py_buffer(marks.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(a), pa.array(b),
                 pa.Array.from_buffers(pa.binary(2 * WIDTH), len(n), [None, flat]).cast(pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _marks(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(-1, WIDTH)


def _spanning(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """(member, first) for the groups among n things that `linked` ties
    together: it takes one thing and those not reached yet and says which of
    these it is tied to."""
    rest = np.arange(n)
    while len(rest) > 1:
        first, rest = int(rest[0]), rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            if hit.any():
                new = rest[hit].tolist()
                rest = rest[~hit]
                queue += new
                yield from ((k, first) for k in new)


def _edges(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])


def _candidates(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_runs(batches, "region"):
            ids, marks = table.column("rep").to_numpy(), _marks(table)
            found = []
            for s, e in zip(at[:-1].tolist(), at[1:].tolist()):
                own = marks[s:e]
                found += [(a + s, b + s) for a, b in _spanning(
                    e - s, lambda k, rest: (own[rest] == own[k]).sum(1) >= least * WIDTH)]
            yield _edges(ids, found)

    return run


def _confirmed(size: int, percent: int, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_runs(batches, "unit"):
            for s, e in zip(at[:-1].tolist(), at[1:].tolist()):
                part = table.slice(s, e - s)
                sets, ends = shingle_sets(part.column("text").combine_chunks(), size)
                # A doc_id may stand in several rows; only the text meant here counts.
                right = np.flatnonzero(_totals(sets, ends)[0] == part.column("set_a").to_numpy())
                ids, marks = part.column("rep").to_numpy()[right], _marks(part)[right]
                own = [sets[ends[k]: ends[k + 1]] for k in right]
                n = np.array([len(x) for x in own])

                def linked(k: int, rest: np.ndarray) -> np.ndarray:
                    near = (100 * np.minimum(n[rest], n[k]) >= percent * np.maximum(n[rest], n[k])) & (
                        (marks[rest] == marks[k]).sum(1) >= least * WIDTH)
                    for j in np.flatnonzero(near):
                        other = own[rest[j]]
                        place = np.searchsorted(other, own[k])
                        both = int((other[np.minimum(place, len(other) - 1)] == own[k]).sum())
                        near[j] = 100 * both >= percent * (n[k] + len(other) - both)
                    return near

                yield _edges(ids, list(_spanning(len(ids), linked)))

    return run


def _counts(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS, np.int64)
        for batch in bounded(batches, "text"):
            sets, _ = shingle_sets(batch.column("text"), size)
            total += np.bincount((sets >> np.uint64(64 - COUNTERS)).astype(np.int64), minlength=len(total))
        k = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(total[k])], names=["k", "n"])

    return run


def _needed(n: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of n and `other` shingles share at least if they are similar."""
    return -(-percent * (n + other) // (100 + percent))


def _rarest(size: int, percent: int, counts: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of each set, rarest first, that can be the first one shared
    with a similar set. Any order that is the same for all sets will do, so
    shingles may share a counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets, at = shingle_sets(batch.column("text"), size)
            n = np.diff(at)
            row = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((sets, counts.value[(sets >> np.uint64(64 - COUNTERS)).astype(np.int64)], row))
            place = np.arange(len(sets)) - at[row]
            # A similar set has at least `percent` % as many shingles, all of them shared.
            early = place <= (n - -(-percent * n // 100))[row]
            right = (_totals(sets, at)[0] == batch.column("set_a").to_numpy())[row]
            take = np.flatnonzero(early & right)
            row, place = row[take], place[take]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets[order[take]].view(np.int64)), batch.column("rep").take(pa.array(row)),
                 batch.column("root").take(pa.array(row)), pa.array(n[row]), pa.array(place),
                 pa.array(place <= (n - _needed(n, n, percent))[row])],
                names=["shingle", "rep", "root", "n", "place", "leads"])

    return run


def _across(percent: int, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The members of each block that may be similar to one of another group.
    Blocks that keep the same members get the same unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_runs(batches, "block"):
            ids, root, n, place, left = (table.column(c).to_numpy() for c in ("rep", "root", "n", "place", "is_left"))
            marks, units, reps = _marks(table), [], []
            for s, e in zip(at[:-1].tolist(), at[1:].tolist()):
                right = s + np.flatnonzero(~left[s:e])
                kept = np.zeros(e - s, bool)
                for k in (s + np.flatnonzero(left[s:e])).tolist():
                    shared = _needed(n[right], n[k], percent)
                    near = right[(root[right] != root[k]) & (place[right] <= n[right] - shared) & (place[k] <= n[k] - shared)]
                    near = near[(marks[near] == marks[k]).sum(1) >= least * WIDTH]
                    if len(near):
                        kept[near - s] = kept[k - s] = True
                if kept.any():
                    own = np.unique(ids[s:e][kept])
                    reps.append(own)
                    units.append(np.full(len(own), mix(own.view(np.uint64)).sum(dtype=np.uint64)).view(np.int64))
            if reps:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(units)), pa.array(np.concatenate(reps))], names=["unit", "rep"])

    return run


def _missed(crowded: DataFrame, size: int, percent: int, least: float) -> DataFrame:
    """(unit, rep): sets that may be similar though their groups are not linked
    yet. `crowded` has rep, root, set_a, signature and text."""
    counts = np.zeros(1 << COUNTERS, np.int64)
    found = crowded.select("text").mapInArrow(_counts(size), "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    counts[found["k"].to_numpy()] = found["n"].to_numpy()
    shared = crowded.sparkSession.sparkContext.broadcast(counts)  # 2 MB
    rare = stored(crowded.select("rep", "root", "set_a", "text").mapInArrow(
        _rarest(size, percent, shared), "shingle long, rep long, root long, n long, place long, leads boolean"), "rarest")

    # Only sets of different groups are compared: all outside a shingle's largest group with all.
    half = max(CROWDED // 2, 1)
    lists = (rare.groupBy("shingle", "root").agg(F.count("*").alias("c"), F.max("leads").alias("leads"))
             .groupBy("shingle").agg(F.sum("c").alias("all"), F.max("c").alias("most"), F.max_by("root", "c").alias("largest"),
                                     F.max("leads").alias("leads"))
             .where("leads and most < all")
             .select("shingle", "largest", F.ceil((F.col("all") - F.col("most")) / half).cast("int").alias("lefts"),
                     F.ceil(F.col("all") / half).cast("int").alias("rights")))
    rows = stored(rare.join(lists, "shingle"), "lists")

    def dealt(df: DataFrame, own: str, others: str, is_left: bool) -> DataFrame:
        df = df.withColumn("mine", F.pmod(F.hash("rep"), own)).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
        pair = ("mine", "other") if is_left else ("other", "mine")
        return df.select(F.xxhash64("shingle", *pair).alias("block"), "rep", "root", "n", "place", F.lit(is_left).alias("is_left"))

    blocks = dealt(rows.where("root <> largest"), "lefts", "rights", True).union(dealt(rows, "rights", "lefts", False))
    return (blocks.join(crowded.select("rep", "signature"), "rep").repartition("block").sortWithinPartitions("block")
            .mapInArrow(_across(percent, least), "unit long, rep long").distinct())


def _regions(reps: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(region, rep): the members of every region of two documents or more, and
    those of the crowded regions, if any, before they are parted."""

    def keyed(df: DataFrame, depth: int) -> DataFrame:
        order = F.substring(F.concat("signature", "signature"), F.col("tree") * (2 * STEP) + 1, F.lit(2 * depth))
        return df.select("rep", "signature", "tree", F.xxhash64("tree", order).alias("region"))

    def counted(df: DataFrame) -> DataFrame:
        return stored(df.groupBy("region").agg(F.count("*").alias("n"), F.min("rep").alias("hub")).where("n > 1"), "regions")

    left = keyed(reps.select("rep", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")), SHORTEST)
    depth, done, parted = SHORTEST, [], None
    while True:
        sizes = counted(left)
        done.append(left.join(sizes.where(F.col("n") <= CROWDED), "region").select("region", "rep"))
        crowded = sizes.where(F.col("n") > CROWDED)
        if crowded.isEmpty():
            break
        left = left.join(crowded, "region")
        if parted is None:
            parted = stored(left.select("rep").distinct(), "parted")
        if depth == WIDTH:
            # Equal signatures throughout: parted at will, with one member in all parts.
            parts = F.ceil(F.col("n") / CROWDED).cast("int")
            done += [left.where("rep <> hub").select(
                         F.xxhash64("region", F.pmod(F.hash("rep"), parts)).alias("region"), "rep"),
                     crowded.select("region", F.col("hub").alias("rep"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("k"))
                     .select(F.xxhash64("region", "k").alias("region"), "rep")]
            break
        depth = min(depth + 2, WIDTH)
        left = stored(keyed(left, depth), "crowded")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out, parted


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of distinct `size`-word shingles have a
    Jaccard similarity of at least `percent` / 100.

    Needs `doc_id` and `text`; other columns are not read. Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable by links) and kept
    (it is that document), one row for each input row. A text without words
    (null, empty, blank) has no shingles and is linked with nothing. A row
    without doc_id is linked with nothing, gets no component_id and is kept.
    Rows that repeat a doc_id get the same ids if their texts are equal.
    """
    level = percent / 100
    least = level - SLACK * (level * (1 - level) / WIDTH) ** 0.5
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marked = stored(docs.mapInArrow(
        _signatures(size), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    reps = stored(marked.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                  .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "sets")

    members, crowded = _regions(reps)
    members = stored(members, "members")
    near = components(members.join(reps.select("rep", "signature"), "rep").repartition("region")
                      .sortWithinPartitions("region", "rep").mapInArrow(_candidates(least), "a long, b long"))
    near = near.join(near.groupBy("root").agg(F.count("*").alias("n")), "root")
    parted = not near.where(F.col("n") > CROWDED).isEmpty()
    units = near.where(F.col("n") <= CROWDED).select(F.xxhash64("root").alias("unit"), F.col("node").alias("rep")).union(
        near.where(F.col("n") > CROWDED).join(members, F.col("node") == F.col("rep")).select("region", "rep"))
    texts = reps.join(docs, F.col("rep") == F.col("doc_id")).select("rep", "set_a", "signature", "text")

    def confirmed(units: DataFrame) -> DataFrame:
        return stored(units.join(texts, "rep").select("unit", "rep", "set_a", "signature", "text").repartition("unit")
                      .sortWithinPartitions("unit", "rep").mapInArrow(_confirmed(size, percent, least), "a long, b long"), "links")

    links = confirmed(units)
    # The links within a unit lead to its smallest document of each group. Rows
    # that repeat a document repeat its links and tie it to itself.
    links = components(links) if parted else with_roots(links.where("a <> b").distinct())
    if crowded is not None:
        links = stored(links, "groups")
        rest = stored(texts.join(crowded, "rep").join(links, F.col("rep") == F.col("node"), "left")
                      .select("rep", F.coalesce("root", "rep").alias("root"), "set_a", "signature", "text"), "crowded")
        more = confirmed(_missed(rest, size, percent, least))
        links = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    labels = reps.join(links, F.col("rep") == F.col("node"), "left").select(
        *same, F.coalesce("root", "rep").alias("component"))
    return marked.join(labels, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near copies: of each group the row with the
    smallest doc_id stays. Rows with one doc_id but different texts are documents
    of their own; of rows that repeat both, one stays. Rows without a doc_id all
    stay."""
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        gone = near_duplicates(docs, size, percent).where("not kept").select("doc_id")
        return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    # Numbers in order of doc_id tell the rows apart; they are written, so that a
    # task that runs again meets the same ones.
    rows = stored(known.dropDuplicates(["doc_id", "text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                  .select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    gone = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), size, percent).where("not kept")
    return rows.join(gone, rows["row"] == gone["doc_id"], "left_anti").select("doc.*").union(docs.where("doc_id is null"))
