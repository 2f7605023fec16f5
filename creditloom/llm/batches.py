"""Helpers for functions that stream over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def bounded(batches: Iterator[pa.RecordBatch], column: str,
            most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `most` bytes in a text or binary
    column, or of one row."""
    for batch in batches:
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(size), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(at, end - at)
            at = end


def whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold each run of equal values of a sorted column whole, with
    the offsets of the runs in them."""

    def joined(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        v = table.column(column).to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(v[1:] != v[:-1]) + 1, [len(v)]))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        v = batch.column(column).to_numpy(zero_copy_only=False)
        others = np.flatnonzero(v != v[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield joined([*held, batch.slice(0, cut)])
            held = []
        elif held and held[-1].column(column)[0].as_py() != v[0]:
            yield joined(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield joined(held)


def with_predictions(df: DataFrame, column: str, predict: Callable[[pa.Array], list[pa.Array]],
                     results: list[StructField], most: int = 4 << 20) -> tuple[DataFrame, list[str]]:
    """All rows with what `predict` says about a text column. Columns of the
    input are renamed, so none clashes with a result; their new names, in
    order, are returned too."""
    names = [f"c{k}" for k in range(len(df.columns))]
    text = names[[c.lower() for c in df.columns].index(column)]
    renamed = df.toDF(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text, most):
            yield pa.RecordBatch.from_arrays([*batch.columns, *predict(batch.column(text))],
                                             names=[*names, *(r.name for r in results)])

    return renamed.mapInArrow(run, StructType([*renamed.schema.fields, *results])), names
