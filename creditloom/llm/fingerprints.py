"""Context-triggered piecewise hashes of texts.

A rolling hash over seven bytes picks chunk boundaries, so an edit changes the
chunks around it and no others. A fingerprint names its level and has one sign
for each chunk, at that level and at the next, where about half of the
boundaries are left. Two fingerprints of the same or neighbouring levels are
compared by edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import bounded
from .shingles import mix

_WINDOW = 7
_MOST = 64  # boundaries at a fingerprint's level at most; its level is the first with so few
_SIGNS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_STEP = np.uint32(0x01000193)


def _signs(rolled: np.ndarray, mixed: np.ndarray, level: int) -> tuple[int, str]:
    """The number of boundaries at a level, and a sign for each chunk; the last
    chunk ends with the text."""
    mask = np.uint32((1 << level) - 1)
    ends = np.flatnonzero((rolled & mask) == mask) + 1
    if len(ends) > _MOST:
        return len(ends), ""
    starts = np.concatenate(([0], ends))
    starts = starts[starts < len(rolled)]
    chunks = np.add.reduceat(mixed, starts, dtype=np.uint32) if len(starts) else mixed
    return len(ends), _SIGNS[chunks >> np.uint32(26)].tobytes().decode()


def fingerprint_all(texts: list[str]) -> list[str]:
    """The fingerprint of each text, `level:signs:signs of the next level`."""
    data = [t.encode() for t in texts]
    # Zeros keep the windows of a text clear of the one before.
    joined = np.frombuffer(bytes(_WINDOW) + bytes(_WINDOW).join(data), np.uint8)
    values = np.where(joined == 0, np.uint32(0), _BYTE[joined])
    rolled = np.zeros(len(joined), np.uint32)
    for k in range(_WINDOW):
        rolled = rolled * _STEP
        rolled[_WINDOW - 1:] += values[k: len(values) - _WINDOW + 1 + k]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x2C1B3C6D)
    rolled ^= rolled >> np.uint32(13)
    mixed = rolled * np.uint32(0x297A2D39) ^ (rolled >> np.uint32(9))
    out, at = [], _WINDOW
    for d in data:
        r, m = rolled[at: at + len(d)], mixed[at: at + len(d)]
        at += len(d) + _WINDOW
        level = max(0, (len(d) // _MOST).bit_length() - 1)
        n, signs = _signs(r, m, level)
        while n <= _MOST and level and _signs(r, m, level - 1)[0] <= _MOST:
            level -= 1
            n, signs = _signs(r, m, level)
        while n > _MOST:
            level += 1
            n, signs = _signs(r, m, level)
        out.append(f"{level}:{signs}:{_signs(r, m, level + 1)[1]}")
    return out


def _hashed(columns: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, next(iter(columns)), 4 << 20):
            texts = {c: [t or "" for t in batch.column(c).to_pylist()] for c in columns}
            different = list(dict.fromkeys(t for c in texts.values() for t in c))
            known = dict(zip(different, fingerprint_all(different)))
            kept = [n for n in batch.schema.names if n not in columns]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in kept] + [pa.array([known[t] for t in texts[c]], pa.string()) for c in columns],
                names=[*kept, *columns.values()])

    return run


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints, `columns` being the new name
    of each. Equal texts have equal fingerprints; a null text counts as empty."""
    kept = df.select([c for c in df.columns if c not in columns])
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{n}` string" for n in columns.values()]
    return df.mapInArrow(_hashed(columns), ", ".join(kinds))


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprint columns are: 1 less the edit distance over the
    longer length, 0 if their levels are further apart than one. A null one
    makes it null."""
    (i, x, xx), (j, y, yy) = ([F.split_part(F.col(c), F.lit(":"), F.lit(k)) for k in (1, 2, 3)] for c in (a, b))

    def near(p: Column, q: Column) -> Column:
        longer = F.greatest(F.length(p), F.length(q))
        return F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein(p, q) / longer)

    apart = i.cast("int") - j.cast("int")
    return (F.when(apart == 0, near(x, y)).when(apart == 1, near(x, yy)).when(apart == -1, near(xx, y))
            .when(apart.isNotNull(), 0.0))
