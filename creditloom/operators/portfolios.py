"""Portfolio building blocks: plain and structured holdings, index
assignment, set fingerprints and composition.

A holding is the triple (Asset, Weight, CurrencyHedge); triples compare with
nulls equal. Portfolios can be very unequal in size (a whole-book portfolio
may hold most rows), so every index is assigned by ``index_in_order`` and
every set comparison is an aggregate or an equi-join on the triple, never a
window over one portfolio or a pairing of rows within it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import instrument_key
from .indexing import distinct_first, index_in_order
from .instruments import AS_OF, removed_keys

TRIPLE = ("Asset", "Weight", "CurrencyHedge")
PLAIN_FOLDER = "portfolio"
# Structured holdings sources, in the order they are combined, and the
# folder names (without any _PDTS part, compared in upper case) that feed them.
SOURCE_ORDER = ("Agency_CMBS", "Structured_CLO", "Structured_CRE", "Structured_RETAIL")
AGENCY_FOLDERS = ("GCP_CLO", "GC_MERGED")
SOURCE_FOLDERS = {"GCP_CLO": "Structured_CLO", "GCP_CRE": "Structured_CRE",
                  "GCP_RETAIL": "Structured_RETAIL"}
ALL_STRUCTURED = "All_Structured"
SELECTED_STRUCTURED = "All_Structured_Selected"
WHOLE_BOOK = "All_Structured_NonStructured"
# Bits kept for a position when a rank is packed above it into one order value: for
# line numbers below the few sources, and for indexes below the members of a portfolio.
LINE_BITS, INDEX_BITS = 60, 32


@dataclass(frozen=True)
class StructuredSpec:
    """Currency and weight definition of structured portfolios, and which
    sources are enabled."""

    economy: str = "USD"
    weight_definition: str = "MarketValue"
    enabled: tuple[str, ...] = SOURCE_ORDER


def source_of(folder: str | Column = "folder") -> Column:
    """Structured source named by a holdings folder; null for any other."""
    f = F.col(folder) if isinstance(folder, str) else folder
    bare = F.upper(F.regexp_replace(f, "(?i)_PDTS", ""))
    expr = F.when(F.upper(f).isin(*AGENCY_FOLDERS), F.lit("Agency_CMBS"))
    for name, source in SOURCE_FOLDERS.items():
        expr = expr.when(bare == name, F.lit(source))
    return expr


def source_rank(source: str | Column = "source") -> Column:
    s = F.col(source) if isinstance(source, str) else source
    expr = None
    for i, name in enumerate(SOURCE_ORDER):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr


def packed_order(rank: Column, place: Column, bits: int = LINE_BITS) -> Column:
    """One sortable long from a small rank and a place below it."""
    return F.shiftleft(rank.cast("long"), bits) + place


def as_holdings(df: DataFrame) -> DataFrame:
    """Holdings rows with Asset, Weight and CurrencyHedge added."""
    return df.select("*", instrument_key().alias("Asset"), F.col("Weights").alias("Weight"))


def plain_holdings(holdings: DataFrame, instruments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Plain holdings after removing matured and exhausted instruments, indexed
    per portfolio in file order: Name, ParameterSetIndex, Asset, Weight,
    CurrencyHedge, line_no."""
    plain = as_holdings(holdings.where(F.col("folder") == PLAIN_FOLDER))
    removed = removed_keys(instruments, as_of).select(F.col("Name").alias("Asset"))
    kept = plain.join(removed, "Asset", "left_anti").withColumnRenamed("portfolioName", "Name")
    out = index_in_order(kept.select("Name", "line_no", *TRIPLE), ["Name"], "line_no")
    return out.select("Name", "ParameterSetIndex", *TRIPLE, "line_no")


def structured_rows(holdings: DataFrame) -> DataFrame:
    """Structured holdings rows with their source (null when none)."""
    return (as_holdings(holdings.where(F.col("folder") != PLAIN_FOLDER))
            .select("line_no", "folder", source_of().alias("source"), *TRIPLE))


def structured_portfolios(holdings: DataFrame, spec: StructuredSpec = StructuredSpec()) -> DataFrame:
    """One portfolio per enabled source, indexed in file order."""
    rows = (structured_rows(holdings).where(F.col("source").isin(*spec.enabled))
            .withColumnRenamed("source", "Name"))
    out = index_in_order(rows.select("Name", "line_no", *TRIPLE), ["Name"], "line_no")
    return out.select("Name", "ParameterSetIndex", *TRIPLE, F.lit(spec.economy).alias("Economy"),
                      F.lit(spec.weight_definition).alias("WeightDefinition"), "line_no")


def single_portfolio(rows: DataFrame, name: str, order: str) -> DataFrame:
    """All rows as one portfolio ``name``, indexed by the unique ``order``."""
    tagged = rows.select(F.lit(name).alias("Name"), order, *TRIPLE)
    out = index_in_order(tagged, ["Name"], order)
    return out.select("Name", "ParameterSetIndex", *TRIPLE)


def _assets(df: DataFrame) -> DataFrame:
    return df.select("Asset").where(F.col("Asset").isNotNull()).distinct()


def same_assets(a: DataFrame, b: DataFrame) -> bool:
    """Whether two row sets hold the same non-null Assets (two small anti-join
    checks; no rows come to the driver)."""
    x, y = _assets(a), _assets(b)
    return x.join(y, "Asset", "left_anti").isEmpty() and y.join(x, "Asset", "left_anti").isEmpty()


def all_structured(holdings: DataFrame, spec: StructuredSpec = StructuredSpec()) -> DataFrame:
    """Every structured holding as one portfolio, unless its assets equal
    those of the enabled sources together (then empty)."""
    rows = structured_rows(holdings)
    sourced = rows.where(F.col("source").isin(*spec.enabled))
    if same_assets(rows, sourced):
        return single_portfolio(rows.limit(0), ALL_STRUCTURED, "line_no")
    return single_portfolio(rows, ALL_STRUCTURED, "line_no")


def selected_structured(holdings: DataFrame, spec: StructuredSpec = StructuredSpec()) -> DataFrame:
    """The enabled sources together as one portfolio, in source then file
    order; built only when at least two sources have rows.

    It would also be skipped as a twin of the all-structured portfolio, but
    that one is only built when its assets differ from the enabled sources'
    assets, so the two can never hold the same asset set."""
    rows = structured_rows(holdings).where(F.col("source").isin(*spec.enabled))
    rows = rows.withColumn("_order", packed_order(source_rank(), F.col("line_no")))
    built = rows.select("source").distinct().limit(2).count() >= 2
    return single_portfolio(rows if built else rows.limit(0), SELECTED_STRUCTURED, "_order")


def first_per_triple(rows: DataFrame, order: str) -> DataFrame:
    """One row per distinct triple (nulls equal), the first by ``order``."""
    return rows.groupBy(*TRIPLE).agg(F.min(order).alias(order))


def whole_book(plain: DataFrame, structured: DataFrame) -> DataFrame:
    """Plain then structured holdings as one portfolio, distinct on the
    triple by first occurrence; empty unless both parts have rows."""
    p = plain.select(packed_order(F.lit(0), F.col("line_no")).alias("_order"), *TRIPLE)
    s = structured.select(packed_order(source_rank("Name") + 1, F.col("line_no")).alias("_order"),
                          *TRIPLE)
    rows = first_per_triple(p.unionByName(s), "_order")
    if plain.isEmpty() or structured.isEmpty():
        rows = rows.limit(0)
    return single_portfolio(rows, WHOLE_BOOK, "_order")


def triple_hash(prefix: str = "") -> Column:
    """A 64-bit hash of the triple; nulls hash distinctly from values."""
    return F.xxhash64(*[F.col(f"{prefix}{c}") for c in TRIPLE],
                      *[F.col(f"{prefix}{c}").isNull() for c in TRIPLE])


def set_fingerprints(holdings: DataFrame) -> DataFrame:
    """Per portfolio Name: the number of distinct triples and two order-free
    hashes of the set (sum and xor of per-triple hashes)."""
    return _fingerprints(holdings.select("Name", *TRIPLE).distinct())


def _fingerprints(distinct: DataFrame) -> DataFrame:
    """``set_fingerprints`` of rows that are distinct within each portfolio."""
    return (distinct.withColumn("_h", triple_hash())
            .groupBy("Name").agg(F.count(F.lit(1)).alias("n_triples"),
                                 F.sum(F.col("_h").cast("decimal(38,0)")).alias("_hsum"),
                                 F.bit_xor("_h").alias("_hxor")))


def equal_classes(holdings: DataFrame) -> DataFrame:
    """Portfolios that hold the same set of triples as another one: Name, leader (the
    first Name of the class, itself included) and n_triples.

    Portfolios with the same fingerprint are compared with the first of them, by
    joining each one's triples once to the leader's (nulls equal). Names go to the
    holdings, since one portfolio may hold most of them."""
    prints = set_fingerprints(holdings).where(F.col("Name").isNotNull())
    same = ["n_triples", "_hsum", "_hxor"]
    leaders = prints.groupBy(*same).agg(F.min("Name").alias("leader"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    members = prints.join(leaders.drop("_n"), same).select("Name", "leader", "n_triples")
    sets = holdings.select("Name", *TRIPLE).distinct()
    own = sets.join(F.broadcast(members), "Name").select("Name", "leader", "n_triples", *[F.col(c).alias(f"_{c}") for c in TRIPLE])
    lead = sets.join(F.broadcast(leaders.select(F.col("leader").alias("Name"))), "Name").withColumnRenamed("Name", "_leader")
    found = own.join(lead, [own["leader"] == lead["_leader"], *[own[f"_{c}"].eqNullSafe(lead[c]) for c in TRIPLE]])
    return (found.groupBy("Name", "leader", "n_triples").agg(F.count(F.lit(1)).alias("_m"))
            .where("_m = n_triples").drop("_m"))


def identical_pairs(holdings: DataFrame) -> DataFrame:
    """Pairs of different portfolio names whose sets of triples are equal:
    Name_a < Name_b, n_triples."""
    classes = equal_classes(holdings)
    a = classes.select("leader", F.col("Name").alias("Name_a"), "n_triples")
    b = classes.select("leader", F.col("Name").alias("Name_b"))
    return a.join(b, "leader").where("Name_a < Name_b").select("Name_a", "Name_b", "n_triples")


def holdings_count(plain: DataFrame) -> DataFrame:
    """Non-null assets per portfolio and a total row with a null Name."""
    per = plain.groupBy("Name").agg(F.count("Asset").alias("n_assets"))
    total = per.agg(F.sum("n_assets").cast("bigint").alias("n_assets"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias("Name"), "n_assets"))


def portfolio_headers(portfolios: DataFrame) -> DataFrame:
    return distinct_first(portfolios).select(F.col("portfolioName").alias("Name"), "Economy",
                                             "WeightDefinition")


@dataclass(frozen=True)
class Composition:
    """Created composite holdings and the specs skipped, with the reason."""

    holdings: DataFrame
    skipped: list[tuple[str, str]]


def compose(base: DataFrame, specs: list[tuple[str, list[str]]], checkpoint) -> Composition:
    """Build composite portfolios in sequence; each spec sees earlier results.

    ``base`` holds Name, ParameterSetIndex and the triple. A spec's result is
    its members' rows, distinct on the triple keeping the first by (member
    order, ParameterSetIndex), indexed in that order. A spec is skipped when a
    member is missing, its result is empty, or another portfolio holds the
    same set of triples. The loop runs on the driver over the (few) specs; all
    rows stay distributed, and ``checkpoint`` stores the base and each result
    once. Only portfolios with a result's fingerprint are compared with it."""
    spark = base.sparkSession
    current = checkpoint(base.select("Name", "ParameterSetIndex", *TRIPLE))
    prints = checkpoint(set_fingerprints(current))
    created: list[DataFrame] = []
    skipped: list[tuple[str, str]] = []
    for name, members in specs:
        wanted = spark.createDataFrame([(m, i) for i, m in enumerate(members)],
                                       "Name string, _member int")
        present = prints.select("Name").join(wanted, "Name").count()
        if present < len(set(members)):
            skipped.append((name, "missing member"))
            continue
        rows = current.join(F.broadcast(wanted), "Name").select(
            packed_order(F.col("_member"), F.col("ParameterSetIndex").cast("long"), INDEX_BITS).alias("_order"),
            *TRIPLE)
        result = single_portfolio(first_per_triple(rows, "_order"), name, "_order")
        result = checkpoint(result)
        if result.isEmpty():
            skipped.append((name, "empty"))
            continue
        own = checkpoint(_fingerprints(result))
        others = prints.where(F.col("Name") != name)
        alike = others.join(own.drop("Name"), ["n_triples", "_hsum", "_hxor"]).select("Name")
        if not alike.isEmpty():
            twins = identical_pairs(current.join(F.broadcast(alike), "Name", "left_semi").unionByName(result))
            if not twins.where((F.col("Name_a") == name) | (F.col("Name_b") == name)).isEmpty():
                skipped.append((name, "identical to an existing portfolio"))
                continue
        created.append(result)
        current = current.where(F.col("Name") != name).unionByName(result)
        prints = others.unionByName(own)
    if created:
        out = created[0]
        for c in created[1:]:
            out = out.unionByName(c)
    else:
        out = current.limit(0)
    return Composition(out, skipped)
