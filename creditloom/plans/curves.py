"""Term-structure jobs: LGD tenors and curves, PD curve repair and its report,
monthly LGD interpolation, and the orders the bundle sink writes them in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date, tenor_columns
from ..functions.keys import instrument_key
from ..operators import curves as ops
from ..operators import instruments as inst_ops
from ..operators.indexing import index_in_order
from ..operators.instruments import AS_OF
from ..operators.ordering import global_position
from .common import book


def assign_tenors(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Whole-month tenor and years of every LGD point from the as-of date."""
    return ops.assign_tenors(book(spark, root, "lgd_points").lgd_points, as_of)


def repaired_pd_points(pd_points: DataFrame) -> DataFrame:
    """Repaired PD rows keeping ``line_no`` for reports."""
    return ops.repair_pd_curves(pd_points)


def repair_pd_curves(spark: SparkSession, root: str) -> DataFrame:
    """Every PD point with its repaired PD, floored tenor and flags."""
    rows = repaired_pd_points(book(spark, root, "pd_points").pd_points)
    return rows.drop("line_no")


def pd_repair_report(spark: SparkSession, root: str) -> DataFrame:
    """Per asset class: points, adjusted and invalid points, and the first ten
    adjusted issuers."""
    return ops.pd_repair_report(repaired_pd_points(book(spark, root, "pd_points").pd_points))


def lgd_rows(b, kept: DataFrame, as_of: dt.date = AS_OF, in_ranges: bool = False) -> DataFrame:
    """LGD points of the instruments in ``kept`` (Name, Type and columns to
    carry), indexed in file order, with Years, LGD, K and line_no. With ``in_ranges``
    tasks have ranges of Name and index, one after another."""
    months, years = tenor_columns("lgdDate", as_of, "_date")
    pts = b.lgd_points.withColumn("_date", parse_date("lgdDate")).select(
        instrument_key().alias("Name"), "line_no", years.alias("Years"),
        F.col("lgd").alias("LGD"), F.col("lgdVariance").alias("K"))
    out = index_in_order(pts, ["Name"], "line_no", attach=kept, in_ranges=in_ranges)
    return out.select(*kept.columns, "ParameterSetIndex", "Years", "LGD", "K", "line_no")


def lgd_of(b, kept: DataFrame, as_of: dt.date = AS_OF, interpolate: bool = False, in_ranges: bool = False) -> DataFrame:
    """Mean-LGD and K curves of the instruments in ``kept``. With
    ``interpolate`` those of amortising types are put on a monthly grid from
    their first to their last point, without it ``in_ranges`` is kept (see ``lgd_rows``)."""
    rows = lgd_rows(b, kept, as_of, in_ranges)
    if not interpolate:
        return rows.drop("line_no")
    amort = F.col("Type").isin(*inst_ops.AMORTISING_TYPES)
    pts = rows.where(amort & F.col("Years").isNotNull())
    grid = ops.interpolate_monthly(pts.select("Name", "Years", "line_no", "LGD", "K"))
    plain = rows.where(~amort).drop("line_no")
    return plain.unionByName(grid.join(pts.select(*kept.columns).distinct(), "Name").select(*plain.columns))


def lgd_curves(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
               interpolate: bool = False) -> DataFrame:
    """Mean-LGD and K term structures of every live instrument with known type."""
    b = book(spark, root, "instruments", "issuers", "pd_points", "lgd_points")
    return lgd_of(b, inst_ops.live_typed_keys(b.instruments, b.issuers, b.pd_points, as_of), as_of, interpolate)


def interpolate_lgd_monthly(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """LGD and K of live amortising instruments on a monthly tenor grid."""
    b = book(spark, root, "instruments", "lgd_points")
    targets = (b.instruments.where(F.col("instrumentType") == "Amortising")
               .select(instrument_key().alias("Name")).where(F.col("Name").isNotNull())
               .distinct().join(inst_ops.matured_keys(b.instruments, as_of), "Name", "left_anti"))
    months, years = tenor_columns("lgdDate", as_of)
    pts = (b.lgd_points.select(instrument_key().alias("Name"), "line_no", years.alias("Years"),
                               F.col("lgd").alias("LGD"), F.col("lgdVariance").alias("K"))
           .where(F.col("Years").isNotNull())
           .join(targets, "Name", "left_semi"))
    return ops.interpolate_monthly(pts)


def canonical_order(spark: SparkSession, root: str) -> DataFrame:
    """Repaired PD rows with their write position: by Name, asset class and
    numeric index."""
    rows = repair_pd_curves(spark, root).select("Name", "asset_class", "ParameterSetIndex")
    return global_position(rows, [F.col("Name").asc_nulls_first(),
                                  F.col("asset_class").asc_nulls_first(),
                                  F.col("ParameterSetIndex")])


def parent_order(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """LGD curve rows with their write position: by the parent instrument's
    first file position, then by index."""
    b = book(spark, root, "instruments", "issuers", "pd_points", "lgd_points")
    kept = inst_ops.live_typed_keys(b.instruments, b.issuers, b.pd_points, as_of)
    rows = lgd_rows(b, kept, as_of).select("Name", "Type", "ParameterSetIndex")
    rank = (b.instruments.select(instrument_key().alias("Name"), "line_no")
            .groupBy("Name").agg(F.min("line_no").alias("_parent_rank")))
    ranked = rows.join(rank, "Name", "left")
    out = global_position(ranked, ["_parent_rank", "ParameterSetIndex", "Type"])
    return out.select("Name", "ParameterSetIndex", "position")
