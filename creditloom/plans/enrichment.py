"""Corporate enrichment jobs: id normalisation, matching against the vendor
factor model, country, score-model and R-squared resolution, and the loading
waterfall (model replacement, peer means, equal weights)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import normalise_pid
from ..operators import enrichment as ops
from ..operators.enrichment import FactorModel
from ..options import ConvertOptions
from ..sources.book import Book
from .common import book

DEFAULTS = ConvertOptions()


def _model(b) -> FactorModel:
    return FactorModel.of(b.firm_factors, b.factor_codes)


def standardise_pids(spark: SparkSession, root: str) -> DataFrame:
    """Raw and normalised firm ids of every issuers and firm_factors row."""
    b = book(spark, root, "issuers", "firm_factors")
    def ids(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "line_no", F.col("pid").alias("pid_raw"),
                         normalise_pid("pid").alias("pid"))
    return ids(b.issuers, "issuers").unionByName(ids(b.firm_factors, "firm_factors"))


def match_public_issuers(spark: SparkSession, root: str) -> DataFrame:
    """Whether each corporate issuers row's firm id is in the factor model."""
    b = book(spark, root, "issuers", "firm_factors")
    firms = (b.firm_factors.select(normalise_pid("pid").alias("pid_n")).distinct()
             .withColumn("_hit", F.lit(True)))
    return (ops.gc_issuers(b.issuers).join(firms, "pid_n", "left")
            .select("line_no", F.col("counterpartyName").alias("Name"), F.col("pid_n").alias("pid"),
                    F.coalesce("_hit", F.lit(False)).alias("public")))


def _attributes(spark: SparkSession, root: str, options: ConvertOptions) -> DataFrame:
    b = book(spark, root, "issuers", "firm_factors", "factor_codes")
    return ops.resolve_attributes(ops.gc_issuers(b.issuers, options.peer_column), _model(b), options)


def resolve_country(spark: SparkSession, root: str, options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Country factor of each corporate issuers row: the model's for public
    issuers, then the two-letter country mapping where still empty."""
    return _attributes(spark, root, options).select(
        "line_no", F.col("counterpartyName").alias("Name"), "CountryCode")


def regionalise_score_model(spark: SparkSession, root: str,
                            options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Score-model name of each corporate issuers row, rewritten to the region
    of the model country for public issuers."""
    return _attributes(spark, root, options).select(
        "line_no", F.col("counterpartyName").alias("Name"), "ZScoreModel")


def resolve_rsq(spark: SparkSession, root: str, options: ConvertOptions = DEFAULTS) -> DataFrame:
    """R-squared of each corporate issuers row: after the model fill, then
    filled by the constant, and alternatively by the peer-group mean."""
    b = book(spark, root, "issuers", "firm_factors", "factor_codes", "factor_loadings")
    model = _model(b)
    gc = ops.gc_issuers(b.issuers)
    attrs = ops.resolve_attributes(gc, model, options)
    decisions = ops.loading_decisions(gc, b.factor_loadings, model, options)
    peers = ops.loading_sources(decisions, model, options).peer_rsq
    out = attrs.join(peers.withColumnRenamed("RSQ", "_peer_rsq"), "securityType", "left")
    return out.select("line_no", F.col("counterpartyName").alias("Name"), "RSQ_model",
                      F.coalesce("RSQ_model", F.lit(options.default_rsq)).alias("RSQ_constant"),
                      F.coalesce("RSQ_model", "_peer_rsq").alias("RSQ_peers"))


def decode_country_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Country factor code of every factor-model row from its one-hot columns."""
    ff = book(spark, root, "firm_factors").firm_factors
    return ff.select("line_no", "pid", ops.decode_country(ff).alias("CountryCode"))


def unpivot_industry_weights(spark: SparkSession, root: str) -> DataFrame:
    """Positive industry weights of every factor-model row as long rows."""
    ff = book(spark, root, "firm_factors").firm_factors
    return ops.industry_weights_long(ff, ["line_no", "pid"])


def load_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """The factor model per row: normalised id, R-squared, decoded country and
    the count and total of its positive industry weights."""
    ff = book(spark, root, "firm_factors").firm_factors
    cols = ops.weight_columns(ff, "iwgt")
    pos = [F.when(F.col(c) > 0, F.col(c)) for c in cols]
    n = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in cols), F.lit(0))
    total = F.aggregate(F.array(*pos), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return ff.select("line_no", normalise_pid("pid").alias("pid"), "RSQ",
                     ops.decode_country(ff).alias("CountryCode"), n.cast("int").alias("n_industries"),
                     total.alias("industry_total"))


def _decided(spark: SparkSession, root: str, options: ConvertOptions) -> tuple[Book, FactorModel, DataFrame]:
    b = book(spark, root, "issuers", "firm_factors", "factor_codes", "factor_loadings")
    model = _model(b)
    return b, model, ops.loading_decisions(ops.gc_issuers(b.issuers, options.peer_column), b.factor_loadings, model, options)


def _sources(spark: SparkSession, root: str, options: ConvertOptions) -> ops.LoadingSources:
    _, model, decisions = _decided(spark, root, options)
    return ops.loading_sources(decisions, model, options)


def apply_public_loadings(spark: SparkSession, root: str,
                          options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Model industry weights replacing the loadings of public issuers that
    ask for imputation."""
    return _sources(spark, root, options).model_rows


def peer_group_means(spark: SparkSession, root: str,
                     options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Mean industry weights and R-squared per peer group of model-loaded issuers."""
    return _sources(spark, root, options).peer_means


def impute_loadings(spark: SparkSession, root: str, options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Peer-group mean weights for issuers still asking for imputation."""
    return _sources(spark, root, options).peer_rows


def equal_weight_loadings(spark: SparkSession, root: str,
                          options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Equal industry weights for issuers with neither model data nor peers."""
    return _sources(spark, root, options).equal_rows


def corporate_loadings(spark: SparkSession, root: str,
                       options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Corporate loadings after the whole waterfall, with their source."""
    b, model, decisions = _decided(spark, root, options)
    return ops.corporate_loadings(decisions, b.factor_loadings, model, options)


def enrich_corporates(spark: SparkSession, root: str, options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Corporate issuer attributes after the enrichment waterfall."""
    b = book(spark, root, "issuers", "firm_factors", "factor_codes", "factor_loadings")
    rows = ops.enrich_corporates(b.issuers, b.factor_loadings, _model(b), options)
    return rows.select(F.col("counterpartyName").alias("Name"), F.col("pid_n").alias("pid"),
                       "public", "CountryCode", "ZScoreModel", "RSQ", "CreditClass", "securityType")


def enrichment_audit(spark: SparkSession, root: str, options: ConvertOptions = DEFAULTS) -> DataFrame:
    """Corporate issuers treated as private, without loadings, with lost
    loadings or with loadings still null."""
    b, model, decisions = _decided(spark, root, options)
    return ops.enrichment_audit(decisions, ops.corporate_loadings(decisions, b.factor_loadings, model, options))
