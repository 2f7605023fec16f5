"""Corporate issuer enrichment from a caller-supplied factor model.

The factor model is a wide table by firm id (``pid``) with one-hot country
columns ``cwgt1..`` and industry weights ``iwgt1..``. It is unpivoted once to
a sparse long form and joined to issuers; every step is a join or an
aggregate, and the small fixed code mapping is the only broadcast side.

Order of the waterfall: match ids, take the model country, rewrite score
models to the model country's region, take the model RSQ, fall back to the
two-letter country code, fill RSQ, then replace, impute or equal-weight
loadings of issuers that ask for imputation (a loading row with a null code).

Where an issuer's loadings come from is decided once, in the table that
`loading_decisions` writes; the loadings and the audit both read it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import normalise_pid, numbered_code
from ..options import ConvertOptions
from ..session import checkpoint_dir
from ..sources.schemas import N_COUNTRY_FACTORS, N_INDUSTRY_FACTORS

GC = "GC"


def weight_columns(model: DataFrame, stem: str) -> list[str]:
    """Model columns of one kind (``cwgt`` or ``iwgt``) found by name in any
    case, in numeric order."""
    found = [(int(c[len(stem):]), c) for c in model.columns
             if c.lower().startswith(stem) and c[len(stem):].isdigit()]
    return [c for _, c in sorted(found)]


def decode_country(model: DataFrame) -> F.Column:
    """``C`` + two-digit k of the largest k whose cwgtk equals 1; null if none."""
    cols = weight_columns(model, "cwgt") or [f"cwgt{k}" for k in range(1, N_COUNTRY_FACTORS + 1)]
    return F.coalesce(*[F.when(F.col(c) == 1, numbered_code("C", int(c[4:]))) for c in reversed(cols)])


def industry_weights(model: DataFrame) -> Column:
    """The positive industry weights of a row as an array of (Code, Weight)."""
    cols = weight_columns(model, "iwgt") or [f"iwgt{k}" for k in range(1, N_INDUSTRY_FACTORS + 1)]
    pairs = F.array(*[F.struct(numbered_code("N", int(c[4:])).alias("Code"),
                               F.col(c).cast("double").alias("Weight")) for c in cols])
    return F.filter(pairs, lambda p: p["Weight"] > 0)


def industry_weights_long(model: DataFrame, id_cols: list[str]) -> DataFrame:
    """Wide industry weights as rows ``(*id_cols, Code, Weight)`` with Weight > 0."""
    return model.select(*id_cols, F.inline(industry_weights(model)))


@dataclass(frozen=True)
class FactorModel:
    """The firm factor model with normalised ids."""

    firms: DataFrame          # every firm row, with pid_n
    codes: DataFrame          # factorcode, family, Region, TwoLetterCode, description

    @staticmethod
    def of(firm_factors: DataFrame, factor_codes: DataFrame) -> "FactorModel":
        return FactorModel(firm_factors.withColumn("pid_n", normalise_pid("pid")), factor_codes)

    def latest(self) -> DataFrame:
        """One row per normalised pid, the last by line_no: pid_n, model_rsq,
        model_country. Used for lookups, where repeated ids resolve last-wins."""
        packed = F.struct(F.col("RSQ").alias("model_rsq"),
                          decode_country(self.firms).alias("model_country"))
        return (self.firms.groupBy("pid_n").agg(F.max_by(packed, "line_no").alias("_m"))
                .select("pid_n", "_m.model_rsq", "_m.model_country"))

    def country_regions(self) -> DataFrame:
        """factorcode -> Region of the fixed code mapping (bounded size)."""
        return self.codes.select(F.col("factorcode").alias("model_country"), F.col("Region").alias("_region"))

    def two_letter_codes(self) -> DataFrame:
        return (self.codes.where(F.col("TwoLetterCode").isNotNull())
                .groupBy(F.col("TwoLetterCode").alias("country"))
                .agg(F.min("factorcode").alias("_fallback_country")))

    def industry_codes(self) -> DataFrame:
        return self.codes.where(F.col("factorcode").startswith("N")).select(
            F.col("factorcode").alias("Code")).distinct()

    def industry_code_list(self) -> Column:
        """The industry codes of the code mapping, in order, as one array."""
        return self.industry_codes().agg(F.sort_array(F.collect_list("Code"))).scalar()


def gc_issuers(issuers: DataFrame, peers: str = "securityType") -> DataFrame:
    """Corporate issuers with their normalised pid. ``peers`` names the column
    that groups them for means."""
    return issuers.where(F.col("asset_class") == GC).withColumns(
        {"pid_n": normalise_pid("pid"), "securityType": F.col(peers)})


def _public_join(issuers_gc: DataFrame, model: FactorModel) -> DataFrame:
    latest = model.latest().withColumn("_present", F.lit(True))
    return (issuers_gc.join(latest, "pid_n", "left")
            .withColumn("public", F.coalesce(F.col("_present"), F.lit(False)))
            .drop("_present"))


def resolve_attributes(issuers_gc: DataFrame, model: FactorModel,
                       options: ConvertOptions = ConvertOptions()) -> DataFrame:
    """Enriched GC issuer rows: adds pid_n, public, CountryCode, ZScoreModel,
    RSQ_model and the country fallback, in the waterfall's order."""
    df = _public_join(issuers_gc, model)
    pub = F.col("public")
    # 1. Model country: always for public issuers in prefer mode, else only
    #    where the user left it empty.
    if options.prefer_model_country:
        country = F.when(pub, F.col("model_country")).otherwise(F.col("CountryCode"))
    else:
        country = F.when(pub & F.col("CountryCode").isNull(),
                         F.col("model_country")).otherwise(F.col("CountryCode"))
    df = df.withColumn("CountryCode", country)
    # 2. Score model takes the region of the model country.
    df = df.join(model.country_regions(), "model_country", "left")
    prefix = r"(?i)^(na|row|eur)"
    rewritten = F.when(F.col("_region").isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(F.col("ZScoreModel"), prefix, F.col("_region")))
    df = df.withColumn("ZScoreModel", F.when(pub & F.col("ZScoreModel").rlike(prefix), rewritten)
                       .otherwise(F.col("ZScoreModel")))
    # 3. Model RSQ.
    if options.prefer_model_rsq:
        rsq = F.when(pub, F.col("model_rsq")).otherwise(F.col("RSQ"))
    else:
        rsq = F.when(pub & F.col("RSQ").isNull(), F.col("model_rsq")).otherwise(F.col("RSQ"))
    df = df.withColumn("RSQ_model", rsq)
    # 4. Two-letter country fallback.
    df = (df.join(model.two_letter_codes(), "country", "left")
          .withColumn("CountryCode", F.coalesce("CountryCode", "_fallback_country"))
          .drop("_fallback_country", "_region"))
    return df


def loading_decisions(issuers_gc: DataFrame, loadings: DataFrame, model: FactorModel,
                      options: ConvertOptions = ConvertOptions()) -> DataFrame:
    """Where the loadings of each corporate issuer come from: Name, pid_n,
    securityType, public (in the factor model), had_loadings, and origin:

    * ``model``: the factor model's weights replace the user's,
    * ``impute``: the user asks for weights that the model lacks,
    * ``user``: the user's own, if any.

    All but pid_n and securityType hold for the whole issuer; one with several
    of these has a row for each. Issuers without a name are left out. The table
    is written to the checkpoint folder, so its readers share one computation.
    """
    named = issuers_gc.where(F.col("counterpartyName").isNotNull()).select(
        F.col("counterpartyName").alias("Name"), "pid_n", "securityType").distinct()
    firms = model.firms.select("pid_n").distinct().withColumn("_firm", F.lit(True))
    no = F.lit(False)
    seen = named.join(firms, "pid_n", "left").select(
        "Name", F.lit(True).alias("issuer"), F.coalesce("_firm", no).alias("public"), no.alias("had_loadings"), no.alias("asks"))
    held = loadings.where((F.col("asset_class") == GC) & F.col("counterpartyName").isNotNull()).select(
        F.col("counterpartyName").alias("Name"), no.alias("issuer"), no.alias("public"), F.lit(True).alias("had_loadings"),
        F.col("factors").isNull().alias("asks"))
    flags = seen.union(held).groupBy("Name").agg(*[F.bool_or(c).alias(c) for c in ("issuer", "public", "had_loadings", "asks")])
    replaced = F.col("public") & (F.lit(options.prefer_model_industry) | F.col("asks"))
    decided = flags.where("issuer").select("Name", "public", "had_loadings", F.when(replaced, "model").when(
        F.col("asks"), "impute").otherwise("user").alias("origin"))
    checkpoint_dir(issuers_gc.sparkSession)
    return named.join(decided, "Name").checkpoint()


@dataclass(frozen=True)
class LoadingSources:
    """Rows that replace or fill the users' loadings."""

    model_rows: DataFrame      # Name, Code, Weight
    peer_means: DataFrame      # securityType, Code, Weight, RSQ
    peer_rsq: DataFrame        # securityType, RSQ
    peer_rows: DataFrame       # Name, securityType, Code, Weight
    equal_rows: DataFrame      # Name, Code, Weight


def loading_sources(decisions: DataFrame, model: FactorModel, options: ConvertOptions = ConvertOptions()) -> LoadingSources:
    """What the factor model, peer means and equal weights give to the issuers
    that ``loading_decisions`` sends there."""
    # Every model row of the pid takes part, so repeated ids fan out here.
    wcols = weight_columns(model.firms, "iwgt")
    pairs = (decisions.where("origin = 'model'").select("Name", "pid_n", "securityType")
             .join(model.firms.select("pid_n", "RSQ", *wcols), "pid_n"))
    model_rows = industry_weights_long(pairs, ["Name"]).distinct()

    # Peer means over the replaced issuers, zeros counted, on the wide table.
    means = pairs.where(F.col("securityType").isNotNull()).groupBy("securityType").agg(
        *[F.avg(c).alias(c) for c in wcols], F.avg("RSQ").alias("RSQ"))
    peer_means = industry_weights_long(means, ["securityType", "RSQ"]).select("securityType", "Code", "Weight", "RSQ")

    targets = decisions.where("origin = 'impute'").select("Name", "securityType").distinct()
    if options.fill_loadings_from_peers:
        targets = targets.join(means.select("securityType", industry_weights(means).alias("_peers")), "securityType", "left")
    else:
        targets = targets.withColumn("_peers", F.array().cast("array<struct<Code:string,Weight:double>>"))
    peer_rows = targets.select("Name", "securityType", F.inline("_peers"))
    unserved = targets.groupBy("Name").agg(F.max(F.coalesce(F.size("_peers"), F.lit(0))).alias("_n")).where("_n <= 0")
    equal_rows = (unserved.withColumn("_codes", model.industry_code_list())
                  .select("Name", F.explode("_codes").alias("Code"), (1 / F.size("_codes")).alias("Weight")))
    return LoadingSources(model_rows, peer_means, means.select("securityType", "RSQ"), peer_rows, equal_rows)


def corporate_loadings(decisions: DataFrame, loadings: DataFrame, model: FactorModel,
                       options: ConvertOptions = ConvertOptions()) -> DataFrame:
    """Final GC loadings: Name, Code, Weight, source (user, model, peers, equal)."""
    src = loading_sources(decisions, model, options)
    # A null code asks for other weights, which the issuer gets or has by now.
    user = (loadings.where((F.col("asset_class") == GC) & F.col("factors").isNotNull())
            .select(F.col("counterpartyName").alias("Name"), F.col("factors").alias("Code"), F.col("weights").alias("Weight"))
            .join(decisions.where("origin <> 'model'"), "Name", "left_semi"))
    parts = {"user": user, "model": src.model_rows, "peers": src.peer_rows.drop("securityType"), "equal": src.equal_rows}
    return reduce(DataFrame.unionByName, [rows.withColumn("source", F.lit(name)) for name, rows in parts.items()]).distinct()


def enrich_corporates(issuers: DataFrame, loadings: DataFrame, model: FactorModel,
                      options: ConvertOptions = ConvertOptions()) -> DataFrame:
    """GC issuer rows after the waterfall, one per distinct input row."""
    rows = gc_issuers(issuers.drop("line_no").distinct())
    attrs = resolve_attributes(rows, model, options)
    if options.fill_rsq_with_constant:
        rsq = F.coalesce(F.col("RSQ_model"), F.lit(options.default_rsq))
    else:
        src = loading_sources(loading_decisions(rows, loadings, model, options), model, options)
        attrs = attrs.join(src.peer_rsq.withColumnRenamed("RSQ", "_peer_rsq"),
                           "securityType", "left")
        rsq = F.coalesce(F.col("RSQ_model"), F.col("_peer_rsq"))
    return attrs.withColumn("RSQ", rsq)


def enrichment_audit(decisions: DataFrame, final: DataFrame) -> DataFrame:
    """Findings about corporate issuers, by the decisions on their loadings and
    the final loadings: finding (private, no_loadings, lost, still_null), Name."""
    issuers = decisions.select("Name", "public", "had_loadings").distinct()
    rows = final.groupBy("Name").agg(F.bool_or(F.col("Code").isNull() | F.col("Weight").isNull()).alias("_null"))
    has = F.col("_null").isNotNull()
    findings = {"private": ~F.col("public"), "no_loadings": ~F.col("had_loadings") & ~has,
                "lost": F.col("had_loadings") & ~has, "still_null": F.col("_null")}
    listed = F.array_compact(F.array(*[F.when(found, name) for name, found in findings.items()]))
    return issuers.join(rows, "Name", "left").select(F.explode(listed).alias("finding"), "Name")
