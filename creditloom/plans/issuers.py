"""Issuer jobs: first row per name, the issuer tables by PD cohort, routing of
child rows to cohorts and types, and issuer-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import instrument_key, strip_ws
from ..operators import instruments as inst_ops
from ..operators.indexing import distinct_first, first_in_order
from ..options import ConvertOptions
from .common import book, union_all

DEFAULTS = ConvertOptions()


def first_issuer_per_name(issuers: DataFrame) -> DataFrame:
    """One row per trimmed non-blank name: the first in file order."""
    named = issuers.withColumn("Name", strip_ws("counterpartyName")).where(F.length("Name") > 0)
    return first_in_order(named, ["Name"], "line_no")


def first_per_name(spark: SparkSession, root: str) -> DataFrame:
    """The first issuers row of each trimmed name, blank names dropped."""
    rows = first_issuer_per_name(book(spark, root, "issuers").issuers)
    return rows.select("Name", "line_no", "asset_class", "pid", "CreditClass", "RSQ")


def implied_class_text(c: F.Column, default: bool) -> F.Column:
    """Implied-credit-class text: true/false in any case and spacing become
    ``True``/``False``, null or blank the default, other text unchanged."""
    t = F.upper(strip_ws(c))
    return (F.when(t == "TRUE", F.lit("True")).when(t == "FALSE", F.lit("False"))
            .when(c.isNull() | (F.length(t) == 0), F.lit(str(default))).otherwise(c))


def issuer_rows(issuers: DataFrame, pd_points: DataFrame | None,
                options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Distinct non-MBS issuers rows by cohort with implied class and default
    credit class applied (see ``issuer_tables``)."""
    rows = distinct_first(issuers.where(F.col("asset_class") != inst_ops.MBS_CLASS))
    if pd_points is None:
        flags = None
    else:
        flags = (pd_points.select("counterpartyName", "asset_class",
                                  implied_class_text(F.col("ImpliedCreditClass"),
                                                     options.implied_credit_class)
                                  .alias("ImpliedCreditClass")).distinct())
    if flags is None:
        out = rows.withColumn("has_pd_curve", F.lit(False)).withColumn(
            "ImpliedCreditClass", F.lit(None).cast("string"))
    else:
        out = (rows.join(flags, ["counterpartyName", "asset_class"], "left")
               .withColumn("has_pd_curve", F.col("ImpliedCreditClass").isNotNull()))
    credit = F.when(F.col("has_pd_curve") & (F.col("ImpliedCreditClass") == "False")
                    & F.col("CreditClass").isNull(), F.lit(options.credit_class)
                    ).otherwise(F.col("CreditClass"))
    return out.select(F.col("counterpartyName").alias("Name"), "asset_class", "has_pd_curve",
                      "ImpliedCreditClass", credit.alias("CreditClass"), "RSQ", "CountryCode",
                      "ZScoreModel", "MPR", "TransitionMatrix")


def issuer_tables(spark: SparkSession, root: str, options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Issuer output rows split by PD cohort, as the conversion writes them."""
    b = book(spark, root, "issuers", "pd_points")
    return issuer_rows(b.issuers, b.pd_points, options)


def missing_credit_class(spark: SparkSession, root: str) -> DataFrame:
    """Non-MBS issuers rows without a credit class, with their PD cohort."""
    b = book(spark, root, "issuers", "pd_points")
    cohorts = inst_ops.issuer_cohorts(b.issuers, b.pd_points)
    return (b.issuers.where(F.col("CreditClass").isNull()
                            & (F.col("asset_class") != inst_ops.MBS_CLASS))
            .join(cohorts, ["counterpartyName", "asset_class"], "left")
            .select("line_no", F.col("counterpartyName").alias("Name"), "asset_class",
                    F.coalesce("has_pd_curve", F.lit(False)).alias("has_pd_curve")))


def duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct issuers rows whose name is shared with another distinct row."""
    rows = distinct_first(book(spark, root, "issuers").issuers).drop("line_no")
    counts = (rows.where(F.col("counterpartyName").isNotNull()).groupBy("counterpartyName")
              .agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") > 1))
    return (rows.join(counts, "counterpartyName")
            .select(F.col("counterpartyName").alias("Name"), "asset_class", "pid", "CreditClass",
                    "RSQ", "n_variants"))


def route_children(spark: SparkSession, root: str) -> DataFrame:
    """Where each loading, PD, LGD, principal and coupon row is routed."""
    b = book(spark, root, "issuers", "pd_points", "factor_loadings", "instruments", "lgd_points",
             "cashflows", "coupon_payments")
    cohorts = inst_ops.issuer_cohorts(b.issuers, b.pd_points)
    loading = (b.factor_loadings.join(cohorts, ["counterpartyName", "asset_class"], "left")
               .select(F.lit("loading").alias("child"), "line_no", "has_pd_curve",
                       F.lit(None).cast("string").alias("Type"),
                       F.col("has_pd_curve").isNotNull().alias("routed")))
    pd = b.pd_points.select(F.lit("pd").alias("child"), "line_no",
                            F.lit(True).alias("has_pd_curve"),
                            F.lit(None).cast("string").alias("Type"), F.lit(True).alias("routed"))
    resolved = (b.instruments.where(F.col("asset_class") != inst_ops.MBS_CLASS)
                .select(instrument_key().alias("Name"), "counterpartyName", "asset_class",
                        inst_ops.style_type().alias("Type"), "line_no")
                .where(F.col("Type").isNotNull() & F.col("Name").isNotNull())
                .join(cohorts, ["counterpartyName", "asset_class"], "inner")
                .select("Name", "Type", "has_pd_curve", "line_no"))
    # One way for each key: the first row in file order decides.
    resolved = first_in_order(resolved, ["Name"], "line_no").drop("line_no")

    def by_instrument(df: DataFrame, child: str, types: tuple[str, ...] | None) -> DataFrame:
        rows = df.select("line_no", instrument_key().alias("Name")).join(resolved, "Name", "left")
        ok = F.col("Type").isNotNull()
        if types is not None:
            ok = ok & F.col("Type").isin(*types)
        return rows.select(F.lit(child).alias("child"), "line_no", "has_pd_curve", "Type",
                           F.coalesce(ok, F.lit(False)).alias("routed"))

    return union_all([loading, pd,
                      by_instrument(b.lgd_points, "lgd", None),
                      by_instrument(b.cashflows, "principal", inst_ops.AMORTISING_TYPES),
                      by_instrument(b.coupon_payments, "coupon", ("AmortisingBond",))])


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per asset class and cohort: distinct issuers loaded and instruments with
    a parent among them, plus a total row."""
    b = book(spark, root, "issuers", "pd_points", "instruments")
    first = first_issuer_per_name(b.issuers).select("Name", "asset_class")
    curves = (b.pd_points.select(strip_ws("counterpartyName").alias("Name"), "asset_class")
              .distinct().withColumn("_pd", F.lit(True)))
    folders = (first.join(curves, ["Name", "asset_class"], "left")
               .select("Name", "asset_class", F.coalesce("_pd", F.lit(False)).alias("has_pd_curve")))
    inst = (b.instruments.select(strip_ws("counterpartyName").alias("Name"),
                                 instrument_key().alias("Key"))
            .where(F.col("Key").isNotNull()).distinct())
    joined = folders.join(inst, "Name", "left")
    per = joined.groupBy("asset_class", "has_pd_curve").agg(
        F.count_distinct("Name").alias("n_issuers"), F.count_distinct("Key").alias("n_instruments"))
    total = per.agg(F.sum("n_issuers").alias("n_issuers"), F.sum("n_instruments").alias("n_instruments"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias("asset_class"),
                                        F.lit(None).cast("boolean").alias("has_pd_curve"),
                                        F.col("n_issuers").cast("bigint"),
                                        F.col("n_instruments").cast("bigint")))
