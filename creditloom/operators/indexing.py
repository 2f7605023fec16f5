"""File-order indexes that stay balanced when one key owns a large share of rows.

``ParameterSetIndex`` numbers a key's rows 1..n in file order. A plain
``row_number().over(Window.partitionBy(key))`` sends every row of a key to one
task, so one hot issuer or the whole-book portfolio would be sorted by a
single core. Instead the order column is cut into fixed-width ranges
(buckets): rows are counted per (key, bucket) with a map-side partial
aggregate, a running sum over that small count table gives each bucket's
offset, and the final row number is computed per (key, bucket), whose size is
bounded by the bucket width. The big table is shuffled and sorted once, on
(key, bucket), together with the count table, so no join needs a sort of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an order-column range whose rows are numbered by one task. The
# order column is a file position, so a bucket never holds more rows than this.
DEFAULT_BUCKET_WIDTH = 1 << 20

# Rows that one task numbers, about, where a table of keys is attached.
TASK_ROWS = 1 << 18

# The same where tasks take ranges of keys, once all cores have work: they write files
# of their own, so fewer tasks mean fewer files.
RANGE_ROWS = 1 << 20

# Ranges whose first rows are merged at once.
_MERGED = 1 << 12

_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def index_in_order(df: DataFrame, keys: Sequence[str], order: str,
                   name: str = "ParameterSetIndex",
                   key_totals: Sequence[tuple[str, Column, str]] = (),
                   attach: DataFrame | None = None,
                   bucket_width: int = DEFAULT_BUCKET_WIDTH,
                   in_ranges: bool = False) -> DataFrame:
    """Add ``name`` = 1..n within each ``keys`` group by the unique numeric
    ``order`` column, and optionally per-key totals.

    ``key_totals`` holds ``(column, expression, combine)`` triples with
    ``combine`` one of ``sum``, ``max``, ``min``: the expression is aggregated
    per bucket and then combined over the key, so a total costs no extra pass
    over the big table. Keys compare null-safely.

    ``attach``, keyed by ``keys``, is inner-joined to the small per-bucket
    table before that meets the big one: rows of keys it lacks drop out and
    its other columns are added, all within the same single shuffle. A key
    listed twice in ``attach`` fans out, and each copy is numbered on its own.
    ``df`` is then counted first, and dealt to as many tasks as its rows need, so
    no task's memory grows with the table. With ``in_ranges`` tasks take ranges of
    ``keys`` and ``name``, one after another, so rows can be written in that order
    without another shuffle."""
    keys = list(keys)
    bucket = "_ix_bucket"
    # A row without a position would silently match no bucket.
    placed = F.coalesce(F.col(order), F.raise_error(F.lit(f"{order} is null")).cast("bigint"))
    tagged = df.withColumn(bucket, F.floor(placed / F.lit(bucket_width)))

    partials = [F.count(F.lit(1)).alias("_ix_n")]
    partials += [_COMBINE[how](expr).alias(f"_ix_p{i}")
                 for i, (_, expr, how) in enumerate(key_totals)]
    counts = tagged.groupBy(*keys, bucket).agg(*partials)

    running = (Window.partitionBy(*keys).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*keys)
    totals = [out for out, _, _ in key_totals]
    stats = counts.select(
        *keys, bucket,
        F.coalesce(F.sum("_ix_n").over(running), F.lit(0)).alias("_ix_offset"),
        *[_COMBINE[how](F.col(f"_ix_p{i}")).over(whole).alias(out)
          for i, (out, _, how) in enumerate(key_totals)])

    facts = ["_ix_offset", *totals]
    if attach is not None:
        extra = [c for c in attach.columns if c not in keys]
        lists = attach.groupBy(*keys).agg(F.collect_list(F.struct(F.lit(True).alias("_ix_one"), *extra)).alias("_ix_copies"))
        stats = stats.join(lists, keys, "inner")
        facts.append("_ix_copies")

    # A range's facts lie before its rows, so one sort both joins and numbers them.
    rows = tagged.unionByName(stats.select(*keys, bucket, F.struct(*facts).alias("_ix_facts")), allowMissingColumns=True)
    if attach is not None:
        n = df.count()
        if in_ranges:
            cores = df.sparkSession.sparkContext.defaultParallelism
            rows = rows.repartitionByRange(max(1 + n // RANGE_ROWS, min(1 + n // TASK_ROWS, cores)), *keys, bucket)
        else:
            rows = rows.repartition(1 + n // TASK_ROWS, *keys, bucket)
    here = (Window.partitionBy(*keys, bucket).orderBy(F.col(order).asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.withColumn("_ix_facts", F.first("_ix_facts").over(here))
              .withColumn("_ix_row", F.row_number().over(here) - 1)
              .where((F.col("_ix_row") > 0) & F.col("_ix_facts").isNotNull() & F.col(order).isNotNull()))
    out = placed.select(*df.columns, *[F.col(f"_ix_facts.{t}").alias(t) for t in totals],
                        (F.col("_ix_facts._ix_offset") + F.col("_ix_row")).cast("int").alias(name),
                        *([F.inline("_ix_facts._ix_copies")] if attach is not None else []))
    return out.drop("_ix_one")


def first_in_order(df: DataFrame, keys: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Keep the first row of each key by ``order``.

    Uses ``min_by`` over a struct, a partial aggregate that combines map-side,
    so a hot key never lands whole in one task."""
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    sort_key = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.min_by(packed, sort_key).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]))


def distinct_first(df: DataFrame, ignore: Sequence[str] = ("line_no",),
                   order: str = "line_no", count_as: str | None = None) -> DataFrame:
    """Full-row de-duplication over every column but ``ignore``, nulls equal,
    keeping the smallest ``order`` value of each group of copies."""
    cols = [c for c in df.columns if c not in ignore]
    aggs = [F.min(order).alias(order)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*cols).agg(*aggs)


def first_k_in_order(df: DataFrame, keys: Sequence[str], order: str, value: str, k: int,
                     name: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per key, the ``value`` of its first ``k`` rows by the unique numeric
    ``order`` column, as an array in that order.

    Each order range (bucket) keeps only its own first ``k`` rows, then each range
    of ``_MERGED`` such ranges does, and so on, so no task ever holds more than ``k``
    rows of each of ``_MERGED`` ranges, however many rows a key has."""
    b, cand = "_fk_bucket", df
    for width in (bucket_width, bucket_width * _MERGED, bucket_width * _MERGED ** 2):
        cand = (cand.withColumn(b, F.floor(F.col(order) / F.lit(width)))
                .withColumn("_fk_r", F.row_number().over(Window.partitionBy(*keys, b).orderBy(order)))
                .where(F.col("_fk_r") <= k))
    pairs = F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return (cand.groupBy(*keys).agg(F.slice(F.array_sort(pairs), 1, k).alias("_fk"))
            .select(*keys, F.transform("_fk", lambda s: s["v"]).alias(name)))
