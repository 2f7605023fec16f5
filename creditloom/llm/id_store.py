"""Keyed access to token ids in raw binary files.

A store has shards of documents in ascending doc_id order. A shard's payload
file is nothing but its ids, little-endian unsigned numbers of 16 bits, or of 32
for vocabularies of over 65,536 ids. Its index file maps each doc_id by a
minimal perfect hash to a slot, which holds a fingerprint of the key and the
place of its ids, so one document is found in constant time.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import bounded
from .shingles import mix
from .tokens import Encoder, tokenizer_json
from .workspace import fresh_folder, stored

_END = bytes(4)  # id 0 closes every document
_ROOM = 2  # bits for each key that is left, at every level
_READ = 4 << 20  # ids read at once


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash: distinct 64-bit keys to 0..n-1.

    Each level hashes the keys that are left into a bit field. A key alone on
    its bit stays; the others go on to the next level. A key's number is that
    of the set bits before its own."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self._set = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self._before = np.cumsum(self._set) - self._set

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, fields = [], []
        while len(keys):
            at = _place(keys, len(sizes), _ROOM * len(keys))
            alone = np.bincount(at, minlength=_ROOM * len(keys)) == 1
            sizes.append(len(alone))
            fields.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.packbits(np.concatenate(fields) if fields else np.zeros(0, bool)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that was not given, that of any
        other or -1."""
        out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + _place(keys[left], level, size)
            hit = self._set[at]
            out[left[hit]] = self._before[at[hit]]
            left, start = left[~hit], start + size
        return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _index(ids: np.ndarray, known: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    """The index file of rows in order. Rows that share a doc_id stand together
    and share a slot; rows without one have no slot."""
    keys, first, count = np.unique(ids[known], return_index=True, return_counts=True)
    function = PerfectHash.of(keys)
    slot, rows = function.slots(keys), np.flatnonzero(known)
    mark, at, n = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    mark[slot], at[slot], n[slot] = _fingerprint(keys), rows[first] if len(keys) else first, count
    out = io.BytesIO()
    np.savez(out, sizes=function.sizes, bits=function.bits, mark=mark, row=at, rows=n, doc_id=ids, known=known, ends=ends, width=width)
    return out.getvalue()


class Shard:
    """One payload file with its index."""

    def __init__(self, payload: str, index: str) -> None:
        self._files, self._payload = FileSystem.from_uri(payload)
        with self._files.open_input_file(FileSystem.from_uri(index)[1]) as f:
            self.index = dict(np.load(io.BytesIO(f.read())))
        self._width = int(self.index["width"])
        self._hash = PerfectHash(self.index["sizes"], self.index["bits"])

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first row and the number of rows of each doc_id; none if it is
        not in the shard, but for a chance of 2**-32."""
        slot = self._hash.slots(keys)
        there = slot >= 0
        there[there] = self.index["mark"][slot[there]] == _fingerprint(keys[there])
        slot = np.where(there, slot, 0)
        if not len(self.index["row"]):
            return slot, slot
        return self.index["row"][slot], np.where(there, self.index["rows"][slot], 0)

    def get(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every row with this doc_id."""
        (first,), (n,) = self.rows(np.array([doc_id], np.int64))
        ends = np.concatenate(([0], self.index["ends"]))[first: first + n + 1].tolist()
        with self._files.open_input_file(self._payload) as f:
            return [np.frombuffer(f.read_at(self._width * (b - a), self._width * a), f"<u{self._width}") for a, b in zip(ends, ends[1:])]

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of every row in order, as 32-bit numbers."""
        ends, width = np.concatenate(([0], self.index["ends"])), self._width
        with self._files.open_input_file(self._payload) as f:
            at = 0
            while at < len(ends) - 1:
                stop = max(at + 1, int(np.searchsorted(ends, ends[at] + _READ, "right")) - 1)
                data = f.read_at(int(width * (ends[stop] - ends[at])), int(width * ends[at]))
                yield from np.split(np.frombuffer(data, f"<u{width}").astype("<u4"), (ends[at + 1: stop] - ends[at]))
                at = stop


def _written(json: str, folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.shared(json), TaskContext.get().partitionId()
        # Another attempt of this task writes other files; the manifest names one.
        name = f"{folder}/{part:06d}-{uuid4().hex}"
        files, path = FileSystem.from_uri(name)
        ids, known, n, width = [], [], [], 2 if encoder.size <= 1 << 16 else 4
        with files.open_output_stream(f"{path}.ids") as f:
            for batch in bounded(batches, "text"):
                found = encoder.encode(batch.column("text").to_pylist())
                f.write(np.frombuffer(b"".join([x + _END for x in found]), "<u4").astype(f"<u{width}").tobytes())
                n.append(np.array([len(x) // 4 + 1 for x in found], np.int64))
                ids.append(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
                known.append(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
        if n:
            ends = np.cumsum(np.concatenate(n))
            with files.open_output_stream(f"{path}.index") as f:
                f.write(_index(np.concatenate(ids), np.concatenate(known), ends, width))
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "payload": [f"{name}.ids"], "index": [f"{name}.index"], "tokens": [int(ends[-1])]})

    return run


def write_ids(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Encode every row's text, close it with id 0 and write the ids to a store
    in `folder`, a path or URI that all executors reach (by default a new one in
    the shared checkpoint folder).

    Needs `doc_id` and `text`; other columns are not read. Rows are written in
    ascending doc_id order, those without one first, and repeated ids by a hash
    of the text. A null text is an empty one. Returns the manifest: part, payload and index
    (the files of a shard), tokens and start (ids in the shards before).
    """
    folder = folder or fresh_folder(docs.sparkSession, "ids")
    files, path = FileSystem.from_uri(folder)
    if files.get_file_info(path).type == FileType.NotFound:
        files.create_dir(path)
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("mark"))
    shards = stored(keyed.repartitionByRange("doc_id", "mark").sortWithinPartitions("doc_id", "mark")
                    .select("doc_id", "text").mapInArrow(_written(tokenizer_json(tokenizer), folder),
                                                         "part long, payload string, index string, tokens long"), "manifest")
    # One row for each shard, so this window is small.
    return shards.withColumn("start", F.coalesce(
        F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        shard = Shard(row["payload"], row["index"])
        ids, known, ends = (shard.index[k] for k in ("doc_id", "known", "ends"))
        first, n = shard.rows(ids)
        rows = np.arange(len(ids))
        if (known & ((rows < first) | (rows >= first + n))).any():
            raise ValueError(f"{row['index']} does not find its own documents")
        crc = np.array([zlib.crc32(x) for x in shard.documents()], np.int64)
        before = np.concatenate(([0], ends[:-1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=~known), pa.array(row["start"] + before), pa.array(ends - before), pa.array(crc)],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_digests(manifest: DataFrame) -> DataFrame:
    """Read a store back: for each row doc_id, start (ids of all rows before
    it), n_tokens and ids_crc32. Every doc_id is looked up in its index."""
    n = max(1, manifest.count())
    return manifest.repartitionByRange(n, "part").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")
