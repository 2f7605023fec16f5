"""Sink-side ordering: a dense 1..n position over a whole table.

A global ``row_number()`` without a partition moves every row into one task.
Instead the table is range-partitioned and sorted by the order columns, each
partition counts its rows, and a running sum over the partition counts (one
row per partition, so a bounded broadcast) gives each partition its offset.
The sorted table is checkpointed first so that both passes see the same
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Position of a row inside its partition is the low 33 bits of
# monotonically_increasing_id().
_ROW_BITS = 33


def global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n over the whole table in ``order`` (a total order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_gp_part", F.spark_partition_id())
              .withColumn("_gp_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_gp_part").agg(F.count(F.lit(1)).alias("_gp_n"))
    offsets = counts.select(
        "_gp_part",
        F.coalesce(F.sum("_gp_n").over(Window.orderBy("_gp_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_gp_off"))
    local = F.col("_gp_id") - F.shiftleft(F.col("_gp_part").cast("long"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_gp_part")
            .withColumn(name, (F.col("_gp_off") + local + 1).cast("bigint"))
            .drop("_gp_part", "_gp_id", "_gp_off"))
