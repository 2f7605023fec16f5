"""Stored snapshots: replacing issuers with their instruments, and merging
portfolio headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import strip_ws
from .indexing import first_in_order


def _first_named(issuers: DataFrame) -> DataFrame:
    named = issuers.withColumn("Name", strip_ws("counterpartyName")).where(F.length("Name") > 0)
    return first_in_order(named, ["Name"], "line_no")


@dataclass(frozen=True)
class Snapshot:
    issuers: DataFrame       # one row per Name, with origin
    instruments: DataFrame   # instruments rows with Name of their issuer and origin


def replace_issuers(stored_issuers: DataFrame, stored_instruments: DataFrame,
                    incoming_issuers: DataFrame, incoming_instruments: DataFrame) -> Snapshot:
    """Upsert incoming issuers: an incoming name replaces the stored issuer of
    that (trimmed) name together with all its instruments; other stored
    issuers stay. Replaying the same incoming set gives the same snapshot."""
    new = _first_named(incoming_issuers).withColumn("origin", F.lit("incoming"))
    old = (_first_named(stored_issuers).join(new.select("Name"), "Name", "left_anti")
           .withColumn("origin", F.lit("stored")))
    issuers = new.unionByName(old)
    def owned(inst: DataFrame, side: DataFrame) -> DataFrame:
        return (inst.withColumn("Name", strip_ws("counterpartyName"))
                .join(side.select("Name", "origin"), "Name"))
    instruments = owned(incoming_instruments, new).unionByName(owned(stored_instruments, old))
    return Snapshot(issuers, instruments)


def snapshot_summary(snap: Snapshot) -> DataFrame:
    """Per issuer Name: origin, line_no of the kept row and its instruments."""
    counts = snap.instruments.groupBy("Name").agg(F.count(F.lit(1)).alias("n_instruments"))
    return (snap.issuers.join(counts, "Name", "left")
            .select("Name", "origin", "line_no",
                    F.coalesce("n_instruments", F.lit(0)).cast("bigint").alias("n_instruments")))


def upsert_portfolios(stored: DataFrame, incoming: DataFrame, keep_existing: bool = True) -> DataFrame:
    """Merge portfolio headers by name. Keep mode inserts new names, overwrites
    stored fields with non-null incoming ones and keeps the rest; otherwise
    the incoming set alone is the result."""
    def first(df: DataFrame) -> DataFrame:
        return first_in_order(df, ["portfolioName"], "line_no")
    new = first(incoming).select(F.col("portfolioName").alias("Name"),
                                 F.col("Economy").alias("_ne"), F.col("WeightDefinition").alias("_nw"),
                                 F.lit(True).alias("_in"))
    if not keep_existing:
        return new.select("Name", F.col("_ne").alias("Economy"),
                          F.col("_nw").alias("WeightDefinition"), F.lit("inserted").alias("status"))
    old = first(stored).select(F.col("portfolioName").alias("Name"),
                               F.col("Economy").alias("_oe"), F.col("WeightDefinition").alias("_ow"),
                               F.lit(True).alias("_st"))
    both = new.join(old, "Name", "full_outer")
    status = (F.when(F.col("_in") & F.col("_st"), F.lit("updated"))
              .when(F.col("_in"), F.lit("inserted")).otherwise(F.lit("kept")))
    return both.select("Name", F.coalesce("_ne", "_oe").alias("Economy"),
                       F.coalesce("_nw", "_ow").alias("WeightDefinition"), status.alias("status"))
