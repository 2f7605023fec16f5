"""Term structures: LGD tenors, PD curve repair and monthly LGD interpolation.

Curves are long tables keyed by issuer or instrument. Repair and
interpolation look at neighbouring points only, so they are window functions
over a key ordered by tenor, with no collection of a curve into one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import tenor_columns
from ..functions.keys import instrument_key
from .indexing import index_in_order
from .instruments import AS_OF

# PD repair constants: cap on the first cumulative PD, cap on later ones,
# the largest step a floor adds above an earlier point, the change that
# counts as an adjustment, and the shortest tenor written.
FIRST_CAP = 1 - 1e-7
LATER_CAP = 1 - 1e-9
FLOOR_STEP = 1e-7
ADJUST_TOLERANCE = 1e-8
MIN_TENOR = 0.25

# Tolerance for a grid tenor to count as sitting on a curve point.
GRID_EPS = 1e-9


def assign_tenors(lgd_points: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per LGD point: line_no, Name, months and Years from the as-of date."""
    months, years = tenor_columns("lgdDate", as_of)
    return lgd_points.select("line_no", instrument_key().alias("Name"),
                             months.alias("months"), years.alias("Years"))


def repair_pd_curves(pd_points: DataFrame) -> DataFrame:
    """Make cumulative PD non-decreasing in tenor per issuer.

    Returns Name, asset_class, ParameterSetIndex (file order, assigned before
    repair), Years, PD, adjusted, invalid. Invalid points (tenor not positive
    or PD outside [0, 1]) pass through unchanged and take no part."""
    rows = pd_points.select(F.col("counterpartyName").alias("Name"), "asset_class",
                            "Years", F.col("pd").alias("pd_in"), "line_no")
    rows = index_in_order(rows, ["Name", "asset_class"], "line_no")
    valid = (F.col("Years") > 0) & (F.col("pd_in") >= 0) & (F.col("pd_in") <= 1)
    rows = rows.withColumn("invalid", ~F.coalesce(valid, F.lit(False)))

    curve = (Window.partitionBy("Name", "asset_class", "invalid")
             .orderBy("Years", "line_no"))
    before = curve.rowsBetween(Window.unboundedPreceding, -1)
    c = 1 - F.pow(1 - F.col("pd_in"), F.col("Years"))
    first = F.row_number().over(curve) == 1
    rows = rows.withColumn("_c", F.when(first, F.least(c, F.lit(FIRST_CAP))).otherwise(c))
    step = F.col("_c") + F.least(F.lit(FLOOR_STEP), (1 - F.col("_c")) / 2)
    rows = rows.withColumn("_lo", F.max(step).over(before))
    repaired_c = F.when(F.col("_lo").isNull(), F.col("_c")).otherwise(
        F.greatest(F.col("_lo"), F.least(F.col("_c"), F.lit(LATER_CAP))))
    pd_out = 1 - F.pow(1 - repaired_c, 1 / F.col("Years"))
    inv = F.col("invalid")
    return rows.select(
        "Name", "asset_class", "ParameterSetIndex",
        F.when(~inv & (F.col("Years") < MIN_TENOR), F.lit(MIN_TENOR))
         .otherwise(F.col("Years")).alias("Years"),
        F.when(inv, F.col("pd_in")).otherwise(pd_out).alias("PD"),
        F.when(inv, F.lit(False))
         .otherwise(F.abs(pd_out - F.col("pd_in")) > ADJUST_TOLERANCE).alias("adjusted"),
        "invalid", "line_no")


def pd_repair_report(repaired: DataFrame) -> DataFrame:
    """Per asset class: points, adjusted and invalid points, issuers adjusted,
    and the first ten adjusted issuers by their first file position."""
    per_class = repaired.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("adjusted").alias("n_adjusted"),
        F.count_if("invalid").alias("n_invalid"),
        F.count_distinct(F.when(F.col("adjusted"), F.col("Name"))).alias("n_issuers_adjusted"))
    first_seen = repaired.groupBy("asset_class", "Name").agg(
        F.min("line_no").alias("first_line"), F.max(F.col("adjusted").cast("int")).alias("adj"))
    ranked = (first_seen.where((F.col("adj") == 1) & F.col("Name").isNotNull())
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("asset_class").orderBy("first_line"))))
    # Only the first ten names per class are ever gathered into the list.
    top = (ranked.where(F.col("_r") <= 10).groupBy("asset_class")
           .agg(F.sort_array(F.collect_list(F.struct("_r", "Name"))).alias("_l"))
           .select("asset_class", F.transform("_l", lambda s: s["Name"]).alias("first_adjusted")))
    return (per_class.join(top, "asset_class", "left")
            .withColumn("first_adjusted",
                        F.coalesce("first_adjusted", F.array().cast("array<string>"))))


def interpolate_monthly(points: DataFrame, values: tuple[str, ...] = ("LGD", "K")) -> DataFrame:
    """Linear interpolation of curve values onto a monthly grid per Name.

    ``points`` holds Name, Years, line_no and the value columns, Years not
    null. A tenor repeated within a Name keeps its last row by line_no. The
    grid runs ``y0 + j/12`` from the first tenor while not past the last.
    Each point expands to the grid tenors of the segment up to the next point,
    so a curve is never gathered into a single row."""
    dedup = (points.groupBy("Name", "Years")
             .agg(F.max_by(F.struct(*values), "line_no").alias("_v"))
             .select("Name", "Years", *[F.col(f"_v.{v}").alias(v) for v in values]))
    ordered = Window.partitionBy("Name").orderBy("Years")
    whole = Window.partitionBy("Name")
    seg = dedup.select(
        "Name", "Years", *values,
        F.min("Years").over(whole).alias("_y0"),
        F.lead("Years").over(ordered).alias("_ny"),
        *[F.lead(v).over(ordered).alias(f"_n_{v}") for v in values])
    start = F.ceil((F.col("Years") - F.col("_y0") - GRID_EPS) * 12)
    end_seg = F.ceil((F.col("_ny") - F.col("_y0") - GRID_EPS) * 12) - 1
    end_last = F.floor((F.col("Years") - F.col("_y0") + GRID_EPS) * 12)
    end = F.when(F.col("_ny").isNull(), end_last).otherwise(end_seg)
    grid = seg.where(end >= start).withColumn(
        "_j", F.explode(F.sequence(start.cast("int"), end.cast("int"))))
    g = F.col("_y0") + F.col("_j") / F.lit(12.0)
    on_point = F.abs(g - F.col("Years")) <= GRID_EPS
    frac = (g - F.col("Years")) / (F.col("_ny") - F.col("Years"))
    out = [F.when(on_point, F.col(v))
           .otherwise(F.col(v) + (F.col(f"_n_{v}") - F.col(v)) * frac).alias(v) for v in values]
    return grid.select("Name", (F.col("_j") + 1).cast("int").alias("ParameterSetIndex"),
                       g.alias("Years"), *out)
