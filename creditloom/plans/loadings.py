"""Factor-loading jobs: family split, normalisation, the loading tables and
the weight checks that guard them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import loadings as ops
from ..operators.indexing import distinct_first
from .common import book


def split_factor_families(spark: SparkSession, root: str) -> DataFrame:
    """Loading rows whose code belongs to a family of their asset class."""
    return ops.split_factor_families(book(spark, root, "factor_loadings").factor_loadings)


def normalise_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings scaled to sum to one per issuer, class and family."""
    return ops.normalise_loadings(book(spark, root, "factor_loadings").factor_loadings)


def normalised_groups(loadings: DataFrame, issuers: DataFrame) -> DataFrame:
    """Distinct loading rows of known issuers with family, Exposure and the
    violation flag of their (Name, family) group."""
    known = issuers.select("counterpartyName", "asset_class").distinct()
    rows = distinct_first(loadings.join(known, ["counterpartyName", "asset_class"], "left_semi"))
    fam = rows.withColumn("family", ops.family_of()).where(F.col("family").isNotNull())
    return ops.normalised_exposure(fam, ["counterpartyName", "family"],
                                   ["factors", "line_no", "weights"], "weights")


def loading_table_rows(loadings: DataFrame, issuers: DataFrame) -> DataFrame:
    """Indexed, normalised loadings of valid groups (see ``loading_tables``)."""
    out = normalised_groups(loadings, issuers).where(~F.col("violation"))
    idx = F.row_number().over(Window.partitionBy("counterpartyName", "family")
                              .orderBy("factors", "line_no", "weights"))
    return out.select(F.col("counterpartyName").alias("Name"), "asset_class", "family",
                      idx.cast("int").alias("ParameterSetIndex"), F.col("factors").alias("Code"),
                      "Exposure")


def loading_tables(spark: SparkSession, root: str) -> DataFrame:
    """Factor loadings per family, indexed by code and normalised to one."""
    b = book(spark, root, "factor_loadings", "issuers")
    return loading_table_rows(b.factor_loadings, b.issuers)


def rejected_groups(loadings: DataFrame, issuers: DataFrame) -> DataFrame:
    """Loading groups left out for a negative weight or a total not above zero."""
    return (normalised_groups(loadings, issuers).where("violation")
            .select(F.col("counterpartyName").alias("Name"), "asset_class", "family").distinct()
            .withColumn("reason", F.lit("negative weight or total not above zero")))


def weight_violations(spark: SparkSession, root: str) -> DataFrame:
    """Negative loadings or payments and loading groups with a total <= 0."""
    b = book(spark, root, "factor_loadings", "cashflows", "coupon_payments")
    return ops.weight_violations(b.factor_loadings, b.cashflows, b.coupon_payments)


def orphan_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loading rows whose issuer (same name and class) is unknown."""
    b = book(spark, root, "factor_loadings", "issuers")
    known = b.issuers.select("counterpartyName", "asset_class").distinct()
    return (b.factor_loadings.join(known, ["counterpartyName", "asset_class"], "left_anti")
            .select("line_no", F.col("counterpartyName").alias("Name"), "asset_class",
                    F.col("factors").alias("Code"), F.col("weights").alias("weight")))


def index_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Names whose row count (highest file-order index) differs from their
    number of distinct factor codes."""
    fl = book(spark, root, "factor_loadings").factor_loadings
    return (fl.where(F.col("counterpartyName").isNotNull())
            .groupBy(F.col("counterpartyName").alias("Name"))
            .agg(F.count(F.lit(1)).alias("max_index"),
                 F.count_distinct("factors").alias("distinct_codes"))
            .where(F.col("max_index") != F.col("distinct_codes")))
