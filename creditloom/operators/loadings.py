"""Factor loadings: family split, normalisation to one and weight checks.

Loading groups (an issuer's codes within one family) are small and bounded by
the number of factor codes, so per-group windows are safe here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Family of a loading code by asset class: (substring, family), tried in order,
# case-sensitive.
FAMILY_RULES: dict[str, list[tuple[str, str]]] = {
    "GC": [("N", "industry")],
    "GCCRE": [("CREG", "geography"), ("CREP", "property")],
    "GCRETAIL": [("RETGU", "region"), ("RETPU", "product")],
}


def family_of(code: str | Column = "factors", asset_class: str | Column = "asset_class") -> Column:
    """Factor family of a code for the issuer's asset class; null if none."""
    code = F.col(code) if isinstance(code, str) else code
    ac = F.col(asset_class) if isinstance(asset_class, str) else asset_class
    expr = None
    for cls, rules in FAMILY_RULES.items():
        for sub, fam in rules:
            cond = (ac == cls) & code.contains(sub)
            expr = F.when(cond, F.lit(fam)) if expr is None else expr.when(cond, F.lit(fam))
    return expr


def split_factor_families(loadings: DataFrame) -> DataFrame:
    """Loading rows whose code belongs to a family of their asset class."""
    return (loadings.select("line_no", F.col("counterpartyName").alias("Name"), "asset_class",
                            F.col("factors").alias("Code"), family_of().alias("family"))
            .where(F.col("family").isNotNull()))


def normalised_exposure(df: DataFrame, group: list[str], order: list[str], weight: str) -> DataFrame:
    """Add ``Exposure`` and ``violation`` to rows of loading groups.

    In a group with no negative weight and a positive total T of non-null
    weights, Exposure = weight / T, and the last row (by ``order``) with a
    non-null weight takes 1 minus the others' sum so the group sums to one.
    Other groups get violation = true and null Exposure."""
    whole = Window.partitionBy(*group)
    from_end = Window.partitionBy(*group).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    w = F.col(weight)
    t = F.coalesce(F.sum(w).over(whole), F.lit(0.0))  # without any weight, nothing to share out
    neg = F.max((w < 0).cast("int")).over(whole)
    tagged = df.withColumn("_T", t).withColumn("_neg", F.coalesce(neg, F.lit(0)))
    tagged = tagged.withColumn(
        "_last", w.isNotNull() & (F.sum(w.isNotNull().cast("int")).over(
            from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)) == 1))
    share = F.try_divide(w, F.col("_T"))
    others = F.sum(F.when(~F.col("_last"), share)).over(whole)
    bad = (F.col("_neg") == 1) | (F.col("_T") <= 0)
    exposure = (F.when(bad, F.lit(None).cast("double"))
                .when(F.col("_last"), 1 - F.coalesce(others, F.lit(0.0)))
                .otherwise(share))
    return (tagged.withColumn("Exposure", exposure)
            .withColumn("violation", F.coalesce(bad, F.lit(False)))
            .drop("_T", "_neg", "_last"))


def normalise_loadings(loadings: DataFrame) -> DataFrame:
    """Per kept loading row: line_no, Name, family, Exposure, violation."""
    fam = (loadings.select("line_no", "counterpartyName", "asset_class", "factors", "weights",
                           family_of().alias("family"))
           .where(F.col("family").isNotNull()))
    out = normalised_exposure(fam, ["counterpartyName", "asset_class", "family"],
                              ["factors", "line_no"], "weights")
    return out.select("line_no", F.col("counterpartyName").alias("Name"), "family",
                      "Exposure", "violation")


def weight_violations(loadings: DataFrame, cashflows: DataFrame | None,
                      coupons: DataFrame | None) -> DataFrame:
    """Negative loadings or payments and loading groups with a total <= 0."""
    name = F.col("counterpartyName")
    key = F.concat(name, F.lit("."), F.col("instrumentName"))
    parts = [loadings.where(F.col("weights") < 0).select(
        F.lit("factor_loadings").alias("table"), F.lit("negative").alias("finding"),
        "line_no", name.alias("Name"), F.lit(None).cast("string").alias("family"))]
    if cashflows is not None:
        parts.append(cashflows.where(F.col("cashflowAmount") < 0).select(
            F.lit("cashflows").alias("table"), F.lit("negative").alias("finding"),
            "line_no", key.alias("Name"), F.lit(None).cast("string").alias("family")))
    if coupons is not None:
        parts.append(coupons.where(F.col("PaymentAmount") < 0).select(
            F.lit("coupon_payments").alias("table"), F.lit("negative").alias("finding"),
            "line_no", key.alias("Name"), F.lit(None).cast("string").alias("family")))
    groups = (loadings.withColumn("family", family_of()).where(F.col("family").isNotNull())
              .groupBy("counterpartyName", "asset_class", "family")
              .agg(F.sum("weights").alias("_t"))
              .where(F.col("_t") <= 0)
              .select(F.lit("factor_loadings").alias("table"),
                      F.lit("non_positive_total").alias("finding"),
                      F.lit(None).cast("bigint").alias("line_no"), name.alias("Name"), "family"))
    parts.append(groups)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
