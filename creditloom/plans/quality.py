"""Book-wide checks: referential integrity of child tables and the conversion
summary of record counts per asset class and role."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import instrument_key
from ..operators.indexing import first_in_order
from ..operators.instruments import AS_OF, exhausted_keys, matured_keys
from .common import book, union_all

# Child tables and the parent they need: an issuer (by name) or an instrument.
ISSUER_CHILDREN = ("instruments", "factor_loadings", "pd_points", "laggard_shares")
INSTRUMENT_CHILDREN = ("lgd_points", "cashflows", "coupon_payments", "holdings")


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Per child table: rows, rows whose parent is unknown, and distinct
    unknown parent keys."""
    b = book(spark, root, "issuers", *ISSUER_CHILDREN, *INSTRUMENT_CHILDREN)
    issuers = b.issuers.select(F.col("counterpartyName").alias("_k")).distinct()
    instruments = b.instruments.select(instrument_key().alias("_k")).distinct()
    parts = []
    for name in ISSUER_CHILDREN + INSTRUMENT_CHILDREN:
        df = getattr(b, name)
        key = F.col("counterpartyName") if name in ISSUER_CHILDREN else instrument_key()
        parents = issuers if name in ISSUER_CHILDREN else instruments
        flagged = df.select(key.alias("_k")).join(parents.withColumn("_known", F.lit(True)),
                                                  "_k", "left")
        orphan = F.col("_known").isNull()
        parts.append(flagged.agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.count_if(orphan).alias("n_orphans"),
                                 F.count_distinct(F.when(orphan, F.col("_k"))).alias("n_orphan_keys"))
                     .select(F.lit(name).alias("child"), "*"))
    return union_all(parts)


# Roles of the conversion summary: the book tables it counts.
SUMMARY_ROLES = ("issuers", "factor_loadings", "pd_points", "instruments", "lgd_points",
                 "cashflows", "coupon_payments", "laggard_shares")


def bundle_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows per asset class and role before and after removing matured and
    exhausted instruments, removed instrument keys, and per-role totals."""
    b = book(spark, root, *SUMMARY_ROLES)
    matured = matured_keys(b.instruments, as_of)
    removed = matured.unionByName(exhausted_keys(b.instruments)).distinct()
    first_inst = first_in_order(
        b.instruments.select(instrument_key().alias("Name"), "line_no", "asset_class")
        .where(F.col("Name").isNotNull()), ["Name"], "line_no").select("Name", F.col("asset_class").alias("_cls"))
    first_iss = first_in_order(
        b.issuers.select("counterpartyName", "line_no", "asset_class")
        .where(F.col("counterpartyName").isNotNull()), ["counterpartyName"], "line_no"
    ).select("counterpartyName", F.col("asset_class").alias("_cls"))
    parts = []
    for role in ("issuers", "factor_loadings", "pd_points"):
        parts.append(getattr(b, role).groupBy("asset_class").agg(
            F.count(F.lit(1)).alias("n_input")).withColumn("n_kept", F.col("n_input"))
            .withColumn("n_removed_instruments", F.lit(0).cast("bigint"))
            .withColumn("role", F.lit(role)))
    inst = b.instruments.withColumn("Name", instrument_key())
    flagged = inst.join(removed.withColumn("_rm", F.lit(True)), "Name", "left")
    parts.append(flagged.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(F.col("_rm").isNull()).alias("n_kept"),
        F.count_distinct(F.when(F.col("_rm"), F.col("Name"))).alias("n_removed_instruments"))
        .withColumn("role", F.lit("instruments")))
    for role in ("lgd_points", "cashflows", "coupon_payments"):
        rows = (getattr(b, role).select(instrument_key().alias("Name"))
                .join(first_inst, "Name", "left")
                .join(matured.withColumn("_rm", F.lit(True)), "Name", "left"))
        parts.append(rows.groupBy(F.coalesce("_cls", F.lit("unknown")).alias("asset_class")).agg(
            F.count(F.lit(1)).alias("n_input"), F.count_if(F.col("_rm").isNull()).alias("n_kept"))
            .withColumn("n_removed_instruments", F.lit(0).cast("bigint"))
            .withColumn("role", F.lit(role)))
    lag = b.laggard_shares.join(first_iss, "counterpartyName", "left")
    parts.append(lag.groupBy(F.coalesce("_cls", F.lit("unknown")).alias("asset_class")).agg(
        F.count(F.lit(1)).alias("n_input")).withColumn("n_kept", F.col("n_input"))
        .withColumn("n_removed_instruments", F.lit(0).cast("bigint"))
        .withColumn("role", F.lit("laggard_shares")))
    per = union_all(parts).select("asset_class", "role", "n_input", "n_kept", "n_removed_instruments")
    totals = per.groupBy("role").agg(*[F.sum(c).cast("bigint").alias(c)
                                       for c in ("n_input", "n_kept", "n_removed_instruments")])
    return per.unionByName(totals.withColumn("asset_class", F.lit(None).cast("string"))
                           .select(*per.columns))
