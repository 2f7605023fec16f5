"""Instrument jobs: maturity and pool filters, classification, the type index,
removal cascades, parent resolution, fallback names and parameter triples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.keys import instrument_key, local_id_of, parent_of, strip_ws
from ..functions.text import number_text, safe_object_name, value_text
from ..operators import instruments as ops
from ..operators.indexing import distinct_first, first_in_order, first_k_in_order, index_in_order
from ..operators.instruments import AS_OF
from ..sources.templates import RISK_FACTORS_SINCE
from ..sources.book import Book
from .common import book


def split_matured(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every instruments row with its parsed maturity and whether it matured
    strictly before the as-of date (unreadable dates stay live)."""
    return ops.maturity_flags(book(spark, root, "instruments").instruments, as_of)


def exhausted_pools(spark: SparkSession, root: str) -> DataFrame:
    """Every agency pool row with whether its survival factor is exactly zero."""
    return ops.exhausted_flags(book(spark, root, "instruments").instruments)


def cascade_removals(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Child rows deleted with their matured instrument (any child) or exhausted
    pool (holdings only), with the reason."""
    b = book(spark, root, "instruments", "lgd_points", "cashflows", "coupon_payments", "holdings")
    children = {"lgd_points": b.lgd_points, "cashflows": b.cashflows,
                "coupon_payments": b.coupon_payments, "holdings": b.holdings}
    return ops.cascade_removals(b.instruments, children, as_of)


def classify_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Type and pricing curve of every instruments row."""
    return ops.classify_instruments(book(spark, root, "instruments").instruments)


def instrument_type_index(spark: SparkSession, root: str, remove_matured: bool = False,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct (Name, Type) pairs over all instruments, pools included."""
    return ops.instrument_type_index(book(spark, root, "instruments").instruments, as_of,
                                     remove_matured)


def _parents(b: Book) -> tuple[DataFrame, DataFrame]:
    names = (b.instruments.select(instrument_key().alias("Name"))
             .where(F.col("Name").isNotNull()).distinct()
             .select("Name", parent_of("Name").alias("parent"), local_id_of("Name").alias("local_id")))
    issuers = (b.issuers.select(strip_ws("counterpartyName").alias("_p"))
               .where(F.length("_p") > 0).distinct())
    return names, issuers


def attach_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instrument names whose parent (text before the first dot) is a known
    issuer, with parent and local id (text after the last dot)."""
    names, issuers = _parents(book(spark, root, "instruments", "issuers"))
    return names.join(issuers, strip_ws("parent") == issuers["_p"], "left_semi")


def instruments_without_parent(b: Book) -> DataFrame:
    """Rejects of ``attach_instruments``: Name, reason 'no parent'."""
    names, issuers = _parents(b)
    return (names.join(issuers, strip_ws("parent") == issuers["_p"], "left_anti")
            .select("Name", F.lit("no parent").alias("reason")))


def safe_instrument_names(spark: SparkSession, root: str) -> DataFrame:
    """A fallback object name per (Name, Type) of the type index."""
    idx = ops.instrument_type_index(book(spark, root, "instruments").instruments)
    return idx.select("Name", "Type", safe_object_name("Name", "Type").alias("safe_name"))


# Instrument term columns written as parameter triples, in this order.
PARAMETER_COLUMNS = ("Economy", "Coupon", "CouponFrequency", "Margin", "RBCFactors",
                     "MaturityDate", "SurvivalFactor")


def parameter_rows(df: DataFrame, name: F.Column, columns: tuple[str, ...],
                   keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Rows ``(*keep, Name, parameter, value)`` for every non-blank cell of
    ``columns``; numbers and numeric text lose a trailing ``.0``."""
    types = dict(df.dtypes)
    cells = [F.struct(F.lit(c).alias("parameter"),
                      (number_text(c) if types[c] in ("double", "float", "int", "bigint")
                       else value_text(c)).alias("value")) for c in columns]
    return (df.select(*keep, name.alias("Name"), F.explode(F.array(*cells)).alias("_c"))
            .select(*keep, "Name", "_c.parameter", "_c.value")
            .where(F.col("value").isNotNull() & (F.length(strip_ws("value")) > 0)))


def parameter_table(spark: SparkSession, root: str) -> DataFrame:
    """Instrument terms as (line_no, Name, parameter, value) text triples."""
    inst = book(spark, root, "instruments").instruments
    return parameter_rows(inst, instrument_key(), PARAMETER_COLUMNS)


# Columns of the instrument terms tables, in output order.
TERM_COLUMNS = ("Economy", "PricingCurve", "MaturityDate", "Coupon", "CouponFrequency",
                "Margin", "RBCFactors")


def _typed_terms(b, as_of: dt.date) -> DataFrame:
    """Distinct non-pool instruments rows of known issuers whose key has not
    matured, with Name, Type (null if unknown), has_pd_curve and first line_no."""
    inst = b.instruments.where(F.col("asset_class") != ops.MBS_CLASS)
    rows = distinct_first(inst)
    cohorts = ops.issuer_cohorts(b.issuers, b.pd_points)
    rows = rows.join(cohorts, ["counterpartyName", "asset_class"], "inner")
    rows = rows.withColumn("Name", instrument_key()).where(F.col("Name").isNotNull())
    rows = rows.join(ops.matured_keys(b.instruments, as_of), "Name", "left_anti")
    return rows.select("Name", ops.style_type().alias("Type"), "has_pd_curve", "line_no",
                       "asset_class",
                       "Economy", ops.pricing_curve().alias("PricingCurve"),
                       parse_date("MaturityDate").alias("MaturityDate"), "Coupon",
                       "CouponFrequency", "Margin", "RBCFactors")


def instrument_terms(b, as_of: dt.date = AS_OF) -> DataFrame:
    """Live instrument terms with Type, cohort and within-name index."""
    rows = _typed_terms(b, as_of).where(F.col("Type").isNotNull())
    out = index_in_order(rows, ["Name", "Type"], "line_no")
    return out.select("Name", "Type", "has_pd_curve", "ParameterSetIndex", *TERM_COLUMNS)


def instrument_tables(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Live instrument terms per type, as the conversion writes them."""
    return instrument_terms(book(spark, root, "instruments", "issuers", "pd_points"), as_of)


# Format versions checked by ``conform_to_template``.
FORMAT_VERSIONS = ("10.5", "10.6", "10.7", "11.0", "10", "", None)
# The four instrument types whose tables carry a risk-factor column.
TERM_TYPES = ("Bond", "FRN", "AmortisingBond", "AmortisingFRN")


def version_keeps_rbc(version: F.Column) -> F.Column:
    """True when the version text is ``major.minor`` at or above 10.6."""
    m = F.regexp_extract(version, r"^([0-9]+)[.]([0-9]+)$", 1)
    n = F.regexp_extract(version, r"^([0-9]+)[.]([0-9]+)$", 2)
    major, minor = m.try_cast("int"), n.try_cast("int")
    ok = (major > RISK_FACTORS_SINCE[0]) | ((major == RISK_FACTORS_SINCE[0]) & (minor >= RISK_FACTORS_SINCE[1]))
    return F.coalesce(ok, F.lit(False))


def conform_to_template(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """For each format version and instrument type: whether the risk-factor
    column survives, the rows of that type and how many carry a value."""
    terms = instrument_tables(spark, root, as_of)
    counts = terms.groupBy("Type").agg(F.count(F.lit(1)).alias("_n"),
                                       F.count("RBCFactors").alias("_nr"))
    grid = (spark.range(1).select(F.explode(F.array(*[F.lit(v).cast("string") for v in FORMAT_VERSIONS]))
                                  .alias("version"))
            .select("version", F.explode(F.array(*[F.lit(t) for t in TERM_TYPES])).alias("Type")))
    keeps = version_keeps_rbc(F.col("version"))
    return (grid.join(F.broadcast(counts), "Type", "left")
            .select("version", "Type", keeps.alias("keeps_rbc"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.when(keeps, F.coalesce("_nr", F.lit(0))).otherwise(0).cast("bigint").alias("n_rbc")))


# Instrument columns profiled for missing values, in report order.
PROFILE_COLUMNS = ("instrumentType", "interestType", "Economy", "MaturityDate", "Coupon",
                   "CouponFrequency", "Margin", "RBCFactors", "SurvivalFactor")


def missing_value_profile(spark: SparkSession, root: str, sample_size: int = 10) -> DataFrame:
    """Per instrument column: instruments with a null or blank value and the
    names of the first ``sample_size`` of them in file order."""
    inst = book(spark, root, "instruments").instruments
    named = inst.withColumn("Name", instrument_key()).where(F.col("Name").isNotNull())
    first = first_in_order(named, ["Name"], "line_no")
    types = dict(inst.dtypes)
    flags = [F.struct(F.lit(c).alias("column"),
                      (F.col(c).isNull() if types[c] != "string"
                       else F.coalesce(F.length(strip_ws(c)) == 0, F.lit(True))).alias("missing"))
             for c in PROFILE_COLUMNS]
    cells = (first.select("Name", "line_no", F.explode(F.array(*flags)).alias("_f"))
             .select("Name", "line_no", "_f.column", "_f.missing").where("missing"))
    counts = cells.groupBy("column").agg(F.count(F.lit(1)).alias("n_missing"))
    samples = first_k_in_order(cells, ["column"], "line_no", "Name", sample_size, "sample")
    cols = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in PROFILE_COLUMNS])).alias("column"))
    return (cols.join(counts, "column", "left").join(samples, "column", "left")
            .select("column", F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
                    F.coalesce("sample", F.array().cast("array<string>")).alias("sample")))
