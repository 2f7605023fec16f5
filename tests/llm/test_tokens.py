"""Encoding, packing and the id store against plain calls of the tokenizer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditloom.llm import id_store
from creditloom.llm.cutting_stock import cut
from creditloom.llm.packing import pack, packed_checksums
from creditloom.llm.tokens import Encoder, tokenizer_json


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def texts():
    """Made-up texts of every length, with odd white space and signs."""
    draw = random.Random(5)
    signs = [" ", "  ", "\n", "\t", "a", "The", "'s", "'", "é", "²3", "α", "中", "_", ",", " ", "́", "\x1c", "<|endoftext|>"]
    words = ["over", "the", "Straße", "quick,", "x\n\ny", "naïve", "42nd", "don't"]
    return [None, "", "a " * 3000, "b" * 5000, *("".join(draw.choices(signs, k=draw.randrange(15))) for _ in range(300)),
            *(" ".join(draw.choices(words, k=draw.randrange(900))) for _ in range(80))]


def test_encoder(plain):
    rows = texts()
    for text, ids in zip(rows, Encoder(tokenizer_json()).encode(rows)):
        assert np.frombuffer(ids, "<u4").tolist() == plain(text), repr(text)


def frame(spark):
    rows = [(k // 2 if k < 20 else k, t, 1) for k, t in enumerate(texts())] + [(None, "no id", 1)] * 2
    return rows, spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(5)


def test_pieces_cover_documents(spark, plain):
    rows, df = frame(spark)
    pieces = pack(df).collect()
    sequences = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    total = sum(p.length for p in pieces)
    assert 1024 * len(sequences) <= 1.05 * total + 1024
    once = {i: t for i, t, _ in rows if i is not None and i >= 20}
    for i, text in once.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == plain(text) + [0] and own[0].doc_tokens == len(ids)
    assert total == sum(len(plain(t)) + 1 for _, t, _ in rows)
    assert packed_checksums(df.where("doc_id = 25")).first().ids_crc32 == zlib.crc32(
        np.array(plain(once[25]) + [0], "<u4").tobytes())
    assert pack(df.limit(0)).count() == 0


def test_patterns_hold_all_pieces():
    histogram = {3: 7, 5: 1, 64: 100, 65: 40, 127: 2, 128: 3}
    held = dict.fromkeys(histogram, 0)
    for times, pattern in cut(histogram, 128):
        assert sum(k * n for k, n in pattern.items()) <= 128
        for k, n in pattern.items():
            held[k] += times * n
    assert held == histogram
    assert cut({}, 128) == []


def test_store_returns_every_document(spark, plain):
    rows, df = frame(spark)
    manifest = id_store.write_ids(df).cache()
    got = [tuple(r) for r in id_store.read_digests(manifest).collect()]
    # Rows without doc_id first, then ascending; repeated ids in any order.
    start = 0
    for i, at, n, _ in sorted(got, key=lambda r: r[1]):
        assert at == start
        start += n
    assert [r[0] for r in sorted(got, key=lambda r: r[1])] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    want = sorted((-1 if i is None else i, len(plain(t)) + 1, zlib.crc32(np.array(plain(t) + [0], "<u4").tobytes())) for i, t, _ in rows)
    assert sorted((-1 if i is None else i, n, crc) for i, _, n, crc in got) == want
    shards = [id_store.Shard(r.payload, r["index"]) for r in manifest.collect()]
    for i, text, _ in rows[30:60]:
        assert [x.tolist() for s in shards for x in s.get(i)] == [plain(text) + [0]]
    assert sum(len(s.get(3)) for s in shards) == 2
    assert not any(s.get(10**9) for s in shards)
    assert id_store.read_digests(id_store.write_ids(df.limit(0))).count() == 0


def test_perfect_hash():
    keys = np.random.default_rng(0).permutation(10**6)[:20_000].astype(np.int64)
    assert sorted(id_store.PerfectHash.of(keys).slots(keys).tolist()) == list(range(20_000))
