"""The whole conversion of a raw book into a load-ready bundle.

Every bundle table is a DataFrame tagged with its asset class and PD cohort
(columns, not separate plans), so one plan covers all classes; tables are
split only when written. Matured instruments and exhausted pools are removed
everywhere before anything is indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrichment as enrich
from ..operators import instruments as inst_ops
from ..operators import portfolios as port_ops
from ..operators.indexing import index_in_order
from ..operators.schedules import ValidationError, capped_schedule
from ..options import ConvertOptions
from ..sources.book import Book, read_book
from ..sources.bundle import (read_report, scan_bundle, write_bundle, write_empty_coupons,
                              write_report)
from ..sources.templates import TEMPLATES
from .curves import lgd_of, repaired_pd_points
from .dropped import DROPPED, dropped
from .instruments import _typed_terms, instruments_without_parent
from .issuers import issuer_rows
from .loadings import loading_table_rows, rejected_groups
from .mbs import mbs_tables
from .outputs import scratch_folder

DEFAULTS = ConvertOptions()
# Bundle table kinds in write (dependency) order; loading kinds are
# ``loading_<family>`` and terms kinds ``terms_<Type>``.
FAMILIES = ("geography", "property", "region", "product", "industry")
TERM_TYPES = ("Bond", "FRN", "AmortisingBond", "AmortisingFRN")
WRITE_ORDER = (("issuer",) + tuple(f"loading_{f}" for f in FAMILIES) + ("pd_curve", "type_index")
               + tuple(x for t in TERM_TYPES
                       for x in (f"terms_{t}", f"principal_{t}", f"coupon_{t}",
                                 f"mean_lgd_{t}", f"k_{t}")))
MBS_TABLES = {"issuer": "mbs_issuer", "laggard": "laggard", "pool": "pool", "type_index": "mbs_type_index"}


@dataclass(frozen=True)
class Bundle:
    """Frames of bundle tables. A frame's ``table`` column names the table of
    each row; asset_class and has_pd_curve say where a table is split."""

    tables: dict[str, DataFrame]
    shared: tuple[DataFrame, ...] = ()  # persisted while the bundle is in use
    audit: DataFrame | None = None  # findings about corporate issuers
    in_ranges: frozenset[str] = frozenset()  # tables whose tasks have ranges of Name and index

    def release(self) -> None:
        for df in self.shared:
            df.unpersist()


def enriched_issuers(b: Book, options: ConvertOptions) -> DataFrame:
    """Issuers rows with corporate attributes replaced by the enrichment
    waterfall's results; other classes unchanged."""
    model = enrich.FactorModel.of(b.firm_factors, b.factor_codes)
    gc = enrich.resolve_attributes(enrich.gc_issuers(b.issuers, options.peer_column), model, options)
    rsq = F.coalesce("RSQ_model", F.lit(options.default_rsq)) if options.fill_rsq_with_constant \
        else F.col("RSQ_model")
    gc = gc.withColumn("RSQ", rsq).select(*b.issuers.columns)
    return gc.unionByName(b.issuers.where(~F.coalesce(F.col("asset_class") == enrich.GC,
                                                      F.lit(False))))


def corporate_waterfall(b: Book, options: ConvertOptions) -> tuple[DataFrame, DataFrame]:
    """The final corporate loadings and the audit of how they came about."""
    model = enrich.FactorModel.of(b.firm_factors, b.factor_codes)
    decisions = enrich.loading_decisions(enrich.gc_issuers(b.issuers, options.peer_column), b.factor_loadings, model, options)
    final = enrich.corporate_loadings(decisions, b.factor_loadings, model, options)
    return final, enrich.enrichment_audit(decisions, final)


def with_corporate(loadings: DataFrame, final: DataFrame) -> DataFrame:
    """Loading rows with the corporate ones replaced by the waterfall's result."""
    corp = final.select(F.col("Name").alias("counterpartyName"), F.lit(enrich.GC).alias("asset_class"),
                        F.col("Code").alias("factors"), F.col("Weight").alias("weights"),
                        F.lit(0).cast("bigint").alias("line_no"))
    return loadings.where(~F.coalesce(F.col("asset_class") == enrich.GC, F.lit(False))).unionByName(corp)


def converted_loadings(b: Book, options: ConvertOptions) -> DataFrame:
    """All loading rows after the corporate waterfall."""
    return with_corporate(b.factor_loadings, corporate_waterfall(b, options)[0])


def convert(b: Book, options: ConvertOptions = DEFAULTS) -> Bundle:
    """All bundle tables of a book (see ``convert_book``)."""
    b.require("issuers", "factor_loadings", "instruments", "lgd_points")
    as_of = options.as_of
    issuers, loadings, audit, shared = b.issuers, b.factor_loadings, None, ()
    if b.firm_factors is not None:
        final, audit = corporate_waterfall(b, options)
        issuers, loadings, shared = enriched_issuers(b, options), with_corporate(loadings, final), (final.persist(),)
    issuers = issuer_rows(issuers, b.pd_points, options)
    cohorts = inst_ops.issuer_cohorts(b.issuers, b.pd_points).withColumnRenamed("counterpartyName", "Name")
    loadings = loading_table_rows(loadings, b.issuers)
    # Frames that feed several tables are computed once.
    terms = _typed_terms(b, as_of).where(F.col("Type").isNotNull()).persist()
    kept = terms.select("Name", "Type", "has_pd_curve", "asset_class").distinct().persist()
    lgd = lgd_of(b, kept, as_of, options.interpolate_lgd, in_ranges=not options.interpolate_lgd).persist()

    def of_type(stem: str, df: DataFrame) -> DataFrame:
        return df.withColumn("table", F.concat(F.lit(f"{stem}_"), "Type"))

    tables = {
        "issuer": issuers.withColumn("table", F.lit("issuer")),
        "loading": loadings.join(cohorts, ["Name", "asset_class"])
                           .withColumn("table", F.concat(F.lit("loading_"), "family")).drop("family"),
        "type_index": kept.withColumn("table", F.lit("type_index")),
        "terms": of_type("terms", index_in_order(terms, ["Name", "Type"], "line_no")).drop("line_no"),
        "mean_lgd": of_type("mean_lgd", lgd).drop("K"),
        "k": of_type("k", lgd).drop("LGD"),
    }
    if b.pd_points is not None:
        tables["pd_curve"] = (repaired_pd_points(b.pd_points).drop("line_no", "adjusted", "invalid")
                              .withColumns({"has_pd_curve": F.lit(True), "table": F.lit("pd_curve")}))
    if b.cashflows is not None:
        tables["principal"] = of_type("principal", capped_schedule(
            b.cashflows, kept.where(F.col("Type").isin(*inst_ops.AMORTISING_TYPES)),
            "cashflowDate", "cashflowAmount", "cashflows", in_ranges=True).rows)
    if b.coupon_payments is not None:
        tables["coupon"] = of_type("coupon", capped_schedule(
            b.coupon_payments, kept.where(F.col("Type") == "AmortisingBond"),
            "Date", "PaymentAmount", "coupon_payments", in_ranges=True).rows)
    if b.laggard_shares is not None:
        mbs = mbs_tables(b.issuers, b.laggard_shares, b.instruments)
        for kind, table in MBS_TABLES.items():
            tables[table] = mbs.where(F.col("kind") == kind).withColumns(
                {"asset_class": F.lit(inst_ops.MBS_CLASS), "table": F.lit(table)}).drop("kind")
    if b.portfolios is not None and b.holdings is not None:
        tables["portfolio_header"] = port_ops.portfolio_headers(b.portfolios).withColumn(
            "table", F.lit("portfolio_header"))
        tables["holding"] = port_ops.plain_holdings(b.holdings, b.instruments, as_of).drop("line_no").withColumn(
            "table", F.lit("holding"))
    in_ranges = {"principal", "coupon"} | (set() if options.interpolate_lgd else {"mean_lgd", "k"})
    return Bundle(tables, (terms, kept, lgd, *shared), audit, frozenset(in_ranges & tables.keys()))


def strict_check(b: Book) -> None:
    """Stop before writing when a loading or payment is negative or a loading
    group's total is not positive."""
    from ..operators.loadings import weight_violations
    found = weight_violations(b.factor_loadings, b.cashflows, b.coupon_payments)
    if not found.isEmpty():
        raise ValidationError("weights or payments break the rules; see weight_violations")


def write_coupon_headers(spark: SparkSession, out: str) -> None:
    """Write a coupon table without rows beside each principal one that lacks one."""
    coupon = "coupon_AmortisingBond"
    write_empty_coupons(spark, out, f"{WRITE_ORDER.index(coupon) + 1:02d}_{coupon}", TEMPLATES["coupon"])


def write_converted(b: Book, out: str, options: ConvertOptions = DEFAULTS) -> None:
    """Convert a book and write the bundle under ``out``, a new folder, with
    reports of what was left out: ``dropped_rows`` and their number by reason,
    ``removed_instruments``, ``loading_rejects``, ``instruments_without_parent`` (no
    issuer has the name before their first dot), and ``enrichment_audit`` with
    findings about corporate issuers. A strict run stops before anything is
    written."""
    spark = b.issuers.sparkSession
    if options.strict:
        strict_check(b)
    bundle = convert(b, options)
    write_bundle(bundle.tables, out, WRITE_ORDER, options.format_version, bundle.in_ranges)
    write_coupon_headers(spark, out)
    if bundle.audit is not None:
        write_report(bundle.audit, out, "enrichment_audit")
    bundle.release()
    write_report(inst_ops.removed_keys(b.instruments, options.as_of), out, "removed_instruments")
    write_report(rejected_groups(b.factor_loadings, b.issuers), out, "loading_rejects")
    write_report(instruments_without_parent(b), out, "instruments_without_parent")
    if b.cashflows is not None and b.coupon_payments is not None:
        write_report(dropped(b, options.as_of), out, "dropped_rows")
        listed = read_report(spark, out, "dropped_rows", DROPPED)
        write_report(listed.groupBy("table", "reason").agg(F.count(F.lit(1)).alias("rows")), out, "dropped_counts")


def converted(b: Book, out: str, options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Write the bundle and count its tables, from the files and as a report."""
    write_converted(b, out, options)
    spark = b.issuers.sparkSession
    write_report(scan_bundle(spark, out).coalesce(1), out, "summary")
    return read_report(spark, out, "summary", "asset_class string, has_pd_curve boolean, table_kind string, "
                                              "row_count bigint, distinct_names bigint")


def convert_book(spark: SparkSession, root: str, options: ConvertOptions = DEFAULTS,
                 out: str | None = None) -> DataFrame:
    """Rows and distinct names of every bundle table that the conversion writes
    under ``out``, by default a new folder beside the checkpoints."""
    return converted(read_book(spark, root), out or scratch_folder(spark, "bundle"), options)
