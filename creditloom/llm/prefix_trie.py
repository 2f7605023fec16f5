"""The trie of conversations: which of them start alike, and how much a prefix
cache would save.

Turns become numbers. Spark sorts the conversations by these and deals them to
ranges; one conversation may fill several, since equal ones are also ordered by
id. Tasks take blocks of a range as matrices with a column for each turn, padded
at the end. Where a row differs from the one above in a column, all nodes from
that depth on start anew, so an accumulated mask shows the rows of every node, and
one `reduceat` for each depth adds them up, from the deepest to the root.

Only nodes that hold the first or last conversation of a block can go on in another
one. Their parts meet in one pass that keeps a single path of the trie in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix
from .workspace import stored

#: Matrix cells that a task holds at once, if one conversation does not need more.
CELLS = 1 << 21
_PAD = -2 ** 63
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NUMBERS = ("part", "block", "place", "key", "up", "depth", "chars", "conv_id", "parent_conv_id", *_COUNTS)
# Nodes as blocks see them. Those that may go on in another block have a key, and
# those below such a node have its key in `up`.
_SEEN = ", ".join(f"{c} long" for c in _NUMBERS) + ", ends array<long>"
_JOINED = ", ".join(f"{c} long" for c in ("key", "up", "depth", "conv_id", *_COUNTS))


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes` has a row for each node: conv_id (its smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_chars, the last two for
    its whole subtree. `ends` tells which conversations end at a node (conv_id,
    depth): lists of ids in ascending order, one after another by `part`."""

    nodes: DataFrame
    ends: DataFrame


def _path_keys(ids: np.ndarray) -> np.ndarray:
    """A key for each prefix of a conversation, the empty one included."""
    keys = np.zeros(len(ids) + 1, np.uint64)
    with np.errstate(over="ignore"):
        for d, turn in enumerate(ids.astype(np.uint64)):
            keys[d + 1] = mix(keys[d:d + 1] * np.uint64(31) + turn + np.uint64(1))[0]
    return keys.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """conv_id, number of turns, and padded matrices of turn ids and characters."""
    for batch in batches:
        conv = batch.column("conv_id").to_numpy()
        flat = {c: batch.column(c).flatten().to_numpy() for c in ("ids", "chars")}
        n = batch.column("ids").value_lengths().to_numpy().astype(np.int64)
        offsets, at = np.concatenate(([0], np.cumsum(n))), 0
        while at < len(conv):
            widest = np.maximum.accumulate(n[at:])
            end = at + max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), cells, "right")))
            filled = np.arange(n[at:end].max()) < n[at:end, None]
            ids, chars = np.full(filled.shape, _PAD), np.zeros(filled.shape, np.int64)
            ids[filled], chars[filled] = (flat[c][offsets[at]:offsets[end]] for c in ("ids", "chars"))
            order = np.lexsort((conv[at:end], *ids.T[::-1]))
            yield conv[at:end][order], n[at:end][order], ids[order], chars[order]
            at = end


def block_nodes(conv: np.ndarray, n: np.ndarray, ids: np.ndarray, chars: np.ndarray) -> pa.RecordBatch:
    """All nodes of a sorted block. Counts of nodes with a key leave out what their
    children with a key have."""
    rows, width = ids.shape
    new = np.ones((rows, width + 1), bool)
    new[1:, 0] = False
    new[1:, 1:] = ids[1:] != ids[:-1]
    new = np.logical_or.accumulate(new, axis=1)
    first, last = _path_keys(ids[0, :n[0]]), _path_keys(ids[-1, :n[-1]])
    levels: list[dict[str, np.ndarray]] = []
    below = np.zeros((3, rows), np.int64)  # children, leaves and savings, at the first rows of finished nodes
    for depth in range(width, -1, -1):
        starts = np.flatnonzero(new[:, depth])
        ends = np.append(starts[1:], rows)
        least = np.minimum.reduceat(conv, starts)
        head, tail = starts == 0, ends == rows
        open_ = head | tail
        key = np.where(head, first[min(depth, len(first) - 1)], last[min(depth, len(last) - 1)])
        if levels:  # the nodes one deeper learn their parents
            child = levels[-1]
            over = np.searchsorted(starts, child["start"], "right") - 1
            child["up"], child["no_up"], child["parent_conv_id"] = key[over], ~open_[over], least[over]
        children, leaves, saved = np.add.reduceat(below, starts, axis=1)
        own = chars[starts, depth - 1] if depth else np.zeros(len(starts), np.int64)
        leaves = np.where(~open_ & (children == 0), 1, leaves)
        saved = np.where(open_, saved, saved + (ends - starts - 1) * own)
        here = n == depth
        found = {"start": starts, "key": key, "no_key": ~open_, "place": np.where(head, depth, width + 1 + depth), "chars": own, "conv_id": least,
                 "n_convs": ends - starts, "n_children": children, "n_leaves": leaves, "saved_chars": saved,
                 "stops": np.add.reduceat(here.astype(np.int64), starts), "depth": np.full(len(starts), depth)}
        real = n[starts] >= depth  # others are padding
        levels.append({c: v[real] for c, v in found.items()} | {"members": conv[here]})
        done = real & ~open_
        below = np.zeros((3, rows), np.int64)
        below[:, starts[done]] = np.ones(done.sum(), np.int64), leaves[done], saved[done]
    root = levels[-1]
    root["up"], root["no_up"], root["parent_conv_id"] = np.zeros(1, np.int64), np.ones(1, bool), np.zeros(1, np.int64)
    every = {c: np.concatenate([x[c] for x in levels]) for c in levels[0]}
    ends = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(every["stops"]))), pa.int32()), pa.array(every["members"]))
    masks = {"key": every["no_key"], "up": every["no_up"], "parent_conv_id": ~every["no_up"] | (every["depth"] == 0)}
    numbers = [c for c in _NUMBERS if c not in ("part", "block")]
    return pa.RecordBatch.from_arrays([*(pa.array(every[c], pa.int64(), mask=masks.get(c)) for c in numbers), ends], names=[*numbers, "ends"])


def _seen(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for k, block in enumerate(_blocks(batches, cells)):
        nodes = block_nodes(*block)
        at = [pa.array(np.full(nodes.num_rows, x)) for x in (part, k)]
        yield pa.RecordBatch.from_arrays([*at, *nodes.columns], names=["part", "block", *nodes.schema.names])


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of nodes, which come in the order of the trie."""
    path: list[dict] = []

    def closed(depth: int) -> Iterator[dict]:
        while len(path) > depth:
            node = path.pop()
            node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
            node["saved_chars"] += (node["n_convs"] - 1) * node["chars"]
            if path:
                path[-1]["n_children"] += 1
                for c in ("n_leaves", "saved_chars"):
                    path[-1][c] += node[c]
            yield node

    schema = pa.schema([(c, pa.int64()) for c in ("key", "up", "depth", "conv_id", *_COUNTS)])
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if len(path) > part["depth"] and path[part["depth"]]["key"] == part["key"]:
                node = path[part["depth"]]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for c in _COUNTS:
                    node[c] += part[c]
            else:
                done += closed(part["depth"])
                path.append(part)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    yield pa.RecordBatch.from_pylist(list(closed(0)), schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> PrefixTrie:
    """The trie of all conversations, a node for each different start.

    `turns` needs conv_id, turn, role and text. Turns are ordered by turn, null
    first; ties get a fixed order and repeated rows are turns of their own. Null
    roles and texts are empty. `conversations` may list more conv_ids, so that those
    without turns count too. Rows without conv_id are left out. Without
    conversations there are no nodes. Turns are told apart by 64-bit hashes."""
    turn = F.greatest(F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), F.lit(_PAD + 1))
    rows = turns.select("conv_id", F.struct("turn", turn.alias("id"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    chats = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("t")).alias("t"))
    chats = stored(chats.select("conv_id", F.col("t.id").alias("ids"), F.col("t.chars").alias("chars")), "chats")
    seen = stored(chats.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id").mapInArrow(partial(_seen, cells=cells), _SEEN), "nodes")
    parts = seen.where("key is not null")
    joined = stored(parts.drop("ends", "parent_conv_id").repartition(1).sortWithinPartitions("part", "block", "place")
                    .mapInArrow(_join_parts, _JOINED), "joined")
    ids = joined.select(F.col("key").alias("up"), F.col("conv_id").alias("up_conv_id"))
    whole = seen.where("key is null").select("up", "depth", "conv_id", "parent_conv_id", *_COUNTS)
    nodes = whole.unionByName(joined.drop("key"), allowMissingColumns=True).join(ids, "up", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "up_conv_id").alias("parent_conv_id"), *_COUNTS)
    place = F.struct("part", "block").alias("part")
    ends = seen.where("key is null").select("conv_id", "depth", place, "ends").union(
        parts.drop("conv_id").join(joined.select("key", "conv_id"), "key").select("conv_id", "depth", place, "ends"))
    return PrefixTrie(nodes, ends.where(F.size("ends") > 0))


def end_digests(trie: PrefixTrie) -> DataFrame:
    """(conv_id, depth, ends_sha256) for all nodes at which conversations end: the
    digest of their comma-joined ids. Lists are read one after another, so a node
    may have any number of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            out = []
            for conv_id, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends"))):
                text = ",".join(map(str, ends)).encode()
                if now == (conv_id, depth):
                    digest.update(b"," + text)
                    continue
                if now:
                    out.append((*now, digest.hexdigest()))
                now, digest = (conv_id, depth), hashlib.sha256(text)
            yield rows(out)
        if now:
            yield rows([(*now, digest.hexdigest())])

    def rows(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                          names=["conv_id", "depth", "ends_sha256"])

    return (trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .mapInArrow(run, "conv_id long, depth long, ends_sha256 string"))


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """The nodes of `prefix_trie` with a digest of the conversations that end there."""
    trie = prefix_trie(turns, conversations, cells)
    return trie.nodes.join(end_digests(trie), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
