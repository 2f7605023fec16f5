"""Instrument classification, maturity and pool filters, and removal cascades.

An instrument is identified by its dotted key ``issuer.instrument``. Removal
decisions are made once per key and applied to child tables with anti joins,
never by collecting key lists to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date_literal, parse_date
from ..functions.keys import instrument_key

AS_OF = dt.date(2025, 6, 30)

# Output instrument type for each (instrumentType, interestType) pair, exact text.
INSTRUMENT_TYPES = {
    ("Bullet", "Fixed"): "Bond",
    ("Bullet", "Floating"): "FRN",
    ("Amortising", "Fixed"): "AmortisingBond",
    ("Amortising", "Floating"): "AmortisingFRN",
}
AMORTISING_TYPES = ("AmortisingBond", "AmortisingFRN")
MBS_CLASS = "AGENCYMBS"
MBS_TYPE = "MBS"
PRICING_CURVE_SUFFIX = ".NominalYieldCurves.NominalYieldCurve"


def style_type(instrument_type: str | Column = "instrumentType",
               interest_type: str | Column = "interestType") -> Column:
    """Type from the amortisation and interest style; null for any other pair."""
    it = F.col(instrument_type) if isinstance(instrument_type, str) else instrument_type
    rt = F.col(interest_type) if isinstance(interest_type, str) else interest_type
    expr = None
    for (a, b), t in INSTRUMENT_TYPES.items():
        cond = (it == a) & (rt == b)
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def instrument_type(asset_class: str | Column = "asset_class") -> Column:
    """Type of an instruments row: ``MBS`` for agency pools, else ``style_type``."""
    ac = F.col(asset_class) if isinstance(asset_class, str) else asset_class
    return F.when(ac == MBS_CLASS, F.lit(MBS_TYPE)).otherwise(style_type())


def pricing_curve(economy: str | Column = "Economy") -> Column:
    e = F.col(economy) if isinstance(economy, str) else economy
    return F.concat(e, F.lit(PRICING_CURVE_SUFFIX))


def classify_instruments(instruments: DataFrame) -> DataFrame:
    """Per instruments row: line_no, Name, Type and PricingCurve."""
    return instruments.select(
        "line_no", instrument_key().alias("Name"), instrument_type().alias("Type"),
        pricing_curve().alias("PricingCurve"))


def maturity_flags(instruments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per instruments row: parsed MaturityDate and ``matured`` (strictly before
    the as-of date). Unparseable or missing dates are live."""
    d = parse_date("MaturityDate")
    return instruments.select(
        "line_no", instrument_key().alias("Name"), d.alias("MaturityDate"),
        F.coalesce(d < as_date_literal(as_of), F.lit(False)).alias("matured"))


def exhausted_flags(instruments: DataFrame) -> DataFrame:
    """Per agency pool row: ``exhausted`` when SurvivalFactor is exactly 0."""
    return (instruments.where(F.col("asset_class") == MBS_CLASS)
            .select("line_no", instrument_key().alias("Name"), "SurvivalFactor",
                    F.coalesce(F.col("SurvivalFactor") == 0, F.lit(False)).alias("exhausted")))


def matured_keys(instruments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct keys with at least one matured instruments row."""
    return (instruments.where(parse_date("MaturityDate") < as_date_literal(as_of))
            .select(instrument_key().alias("Name")).where(F.col("Name").isNotNull()).distinct())


def exhausted_keys(instruments: DataFrame) -> DataFrame:
    """Distinct keys with a pool row whose SurvivalFactor is 0."""
    return (instruments.where(F.col("SurvivalFactor") == 0)
            .select(instrument_key().alias("Name")).where(F.col("Name").isNotNull()).distinct())


def removed_keys(instruments: DataFrame, as_of: dt.date = AS_OF,
                 include_exhausted: bool = True) -> DataFrame:
    """Removed keys with a reason: ``matured`` wins over ``exhausted``."""
    m = matured_keys(instruments, as_of).withColumn("reason", F.lit("matured"))
    if not include_exhausted:
        return m
    e = exhausted_keys(instruments).join(m, "Name", "left_anti").withColumn("reason", F.lit("exhausted"))
    return m.unionByName(e)


def drop_removed(child: DataFrame, removed: DataFrame, key: Column | None = None) -> DataFrame:
    """Child rows whose instrument key is not removed (null keys are kept)."""
    key = instrument_key() if key is None else key
    tagged = child.withColumn("_rm_key", key)
    kept = tagged.join(removed.select(F.col("Name").alias("_rm_key")), "_rm_key", "left_anti")
    return kept.drop("_rm_key")


def cascade_removals(instruments: DataFrame, children: dict[str, DataFrame],
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Child rows deleted because their instrument matured (any child) or is an
    exhausted pool (holdings only): child, line_no, Name, reason."""
    matured = removed_keys(instruments, as_of, include_exhausted=False)
    both = removed_keys(instruments, as_of, include_exhausted=True)
    parts = []
    for name, df in children.items():
        removed = both if name == "holdings" else matured
        rows = df.select("line_no", instrument_key().alias("Name"))
        parts.append(rows.join(removed, "Name", "inner")
                     .select(F.lit(name).alias("child"), "line_no", "Name", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issuer_cohorts(issuers: DataFrame, pd_points: DataFrame | None) -> DataFrame:
    """Distinct known issuers ``(counterpartyName, asset_class)`` with
    ``has_pd_curve``: the issuer has at least one PD point under the same name
    and class. No PD table means no issuer has a curve."""
    known = issuers.select("counterpartyName", "asset_class").distinct()
    if pd_points is None:
        return known.withColumn("has_pd_curve", F.lit(False))
    curves = (pd_points.select("counterpartyName", "asset_class").distinct()
              .withColumn("has_pd_curve", F.lit(True)))
    return (known.join(curves, ["counterpartyName", "asset_class"], "left")
            .withColumn("has_pd_curve", F.coalesce("has_pd_curve", F.lit(False))))


def live_typed_keys(instruments: DataFrame, issuers: DataFrame, pd_points: DataFrame | None,
                    as_of: dt.date = AS_OF, types: tuple[str, ...] | None = None,
                    with_class: bool = False) -> DataFrame:
    """Distinct ``(Name, Type, has_pd_curve)`` of instruments with a known type
    and a known issuer (same name and class) whose key has not matured; with
    ``with_class`` the asset class is carried too."""
    cohorts = issuer_cohorts(issuers, pd_points)
    typed = (instruments.where(F.col("asset_class") != MBS_CLASS)
             .select(instrument_key().alias("Name"), "counterpartyName", "asset_class",
                     style_type().alias("Type"))
             .where(F.col("Type").isNotNull() & F.col("Name").isNotNull()))
    if types is not None:
        typed = typed.where(F.col("Type").isin(*types))
    extra = ["asset_class"] if with_class else []
    keyed = (typed.join(cohorts, ["counterpartyName", "asset_class"], "inner")
             .select("Name", "Type", "has_pd_curve", *extra).distinct())
    return keyed.join(matured_keys(instruments, as_of), "Name", "left_anti")


def instrument_type_index(instruments: DataFrame, as_of: dt.date = AS_OF,
                          remove_matured: bool = False) -> DataFrame:
    """Distinct (Name, Type) over all instruments, pools included."""
    rows = instruments
    if remove_matured:
        rows = drop_removed(rows, matured_keys(instruments, as_of))
    return (rows.select(instrument_key().alias("Name"), instrument_type().alias("Type"))
            .where(F.col("Name").isNotNull() & F.col("Type").isNotNull()).distinct())
