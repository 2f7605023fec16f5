"""Hashed word shingles of whole texts, computed on Arrow text buffers.

A word is a run of bytes other than space and tab to carriage return; the
letters A-Z count as a-z. Hashes have 64 bits, so two different shingles of a
corpus are equal with negligible probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20  # bytes of text hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text array and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and each text's first word in them."""
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            while not len(gaps) and end < len(data):  # one word longer than a block
                end = min(end + _BLOCK, len(data))
                gaps = np.flatnonzero(_SPACE[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) and end < len(data) else end
        part = data[at:end]
        up, down = (_UP, _DOWN) if len(part) <= _BLOCK else (_powers(_BASE, len(part) + 1), _powers(_INVERSE, len(part) + 1))
        inside = ~_SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[(offsets > at) & (offsets < end)] - at  # texts part words too
        first[cuts] = inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[cuts - 1] = inside[cuts - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)))
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of `size` words in ascending order, texts
    one after another, and the offsets of the texts.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    words, at = word_hashes(*text_bytes(texts))
    n = np.diff(at)
    joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        joined = mix(joined * _BASE + words[k: k + len(joined)] + np.uint64(size))
    sets = []
    for a, k in zip(at[:-1].tolist(), n.tolist()):
        if k >= size:
            own = np.sort(joined[a: a + k - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            whole = np.zeros(min(k, 1), np.uint64)
            for w in words[a: a + k]:
                whole = mix(whole * _BASE + w + np.uint64(k))
            sets.append(whole)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64))))
