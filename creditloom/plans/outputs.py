"""Import-side jobs: models a book refers to and their registration against a
stored catalogue, and the output requests for issuers and instruments."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import instrument_key, strip_ws
from ..operators import instruments as inst_ops
from ..session import checkpoint_dir
from ..sources.requests import RequestFormat, write_request_documents
from .common import book, union_all

BASE_MODEL = "Base"
# Model kinds in the order they claim names.
MODEL_KINDS = ("economy", "transition_matrix", "mpr", "score_model")
# Output types produced per issuer, and per instrument.
ISSUER_OUTPUTS = ("CreditClass", "DefaultFlag")
INSTRUMENT_OUTPUTS = ("TotalValue", "Price", "Interest", "Principal", "Recovery", "TotalReturn",
                      "TotalReturnIndex")
# Output types that agency MBS entities never produce.
NO_MBS_OUTPUTS = ("CreditClass", "DefaultFlag", "TotalValue", "Recovery")
# Member names of output types: for ordinary entities and for agency MBS.
VALUE_MEMBERS = ("Interest", "Principal", "Recovery", "TotalReturnIndex")
MBS_MEMBERS = {"Price": "PriceOutput", "Interest": "InterestPrime", "Principal": "PrincipalPrime",
               "TotalReturn": "TotalReturn.Value", "TotalReturnIndex": "TotalReturnIndex.Value"}
# Output types reported per period: ordinary entities, and agency MBS.
PERIOD_OUTPUTS = ("Interest", "Principal", "Recovery", "TotalReturn")
MBS_PERIOD_OUTPUTS = ("TotalReturn",)
ALL_FOLDERS = "All"


def _used(df: DataFrame, col: str, kind: str, excluded: tuple[str, ...]) -> DataFrame:
    v = F.col(col)
    keep = v.isNotNull() & (F.length(strip_ws(v)) > 0) & ~v.isin(*excluded)
    return df.where(keep).select(F.lit(kind).alias("kind"), v.alias("name"))


def referenced_model_rows(issuers: DataFrame, pd_points: DataFrame, instruments: DataFrame,
                          portfolios: DataFrame, base_economy: str = "USD") -> DataFrame:
    """Distinct (kind, name, order) of models the book uses."""
    curves = pd_points.select("counterpartyName", "asset_class").distinct()
    no_curve = issuers.join(curves, ["counterpartyName", "asset_class"], "left_anti")
    parts = [_used(instruments, "Economy", "economy", (BASE_MODEL, base_economy)),
             _used(portfolios, "Economy", "economy", (BASE_MODEL, base_economy)),
             _used(issuers, "TransitionMatrix", "transition_matrix", (BASE_MODEL,)),
             _used(issuers, "MPR", "mpr", (BASE_MODEL,)),
             _used(no_curve, "ZScoreModel", "score_model", (BASE_MODEL,))]
    order = None
    for i, k in enumerate(MODEL_KINDS):
        cond = F.col("kind") == k
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    return union_all(parts).distinct().withColumn("order", order.cast("int"))


def referenced_models(spark: SparkSession, root: str, base_economy: str = "USD") -> DataFrame:
    """Economies, transition matrices, MPR and score models the book uses,
    less the base economy and base model."""
    b = book(spark, root, "issuers", "pd_points", "instruments", "portfolios")
    return referenced_model_rows(b.issuers, b.pd_points, b.instruments, b.portfolios, base_economy)


def register_models(referenced: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Status of each referenced model against a stored catalogue (name, kind):
    existing, conflict (stored as another kind, or claimed by an earlier kind)
    or created. Names ``N/A`` are ignored."""
    refs = referenced.where(F.col("name") != "N/A")
    first = refs.groupBy("name").agg(F.min("order").alias("_first"))
    stored = catalogue.groupBy("name").agg(
        F.collect_set("kind").alias("_kinds"))
    out = refs.join(first, "name").join(stored, "name", "left")
    kinds = F.coalesce(F.col("_kinds"), F.array().cast("array<string>"))
    status = (F.when(F.array_contains(kinds, F.col("kind")), F.lit("existing"))
              .when(F.size(kinds) > 0, F.lit("conflict"))
              .when(F.col("_first") < F.col("order"), F.lit("conflict"))
              .otherwise(F.lit("created")))
    return out.select("kind", "name", status.alias("status"))


def folder_key(asset_class: Column, has_pd_curve: Column) -> Column:
    return F.concat(asset_class, F.when(has_pd_curve, F.lit("PD")).otherwise(F.lit("")))


def output_entities(issuers: DataFrame, pd_points: DataFrame, instruments: DataFrame) -> DataFrame:
    """Issuers and instruments with their folder key: (level, entity, folder, is_mbs)."""
    cohorts = inst_ops.issuer_cohorts(issuers, pd_points)
    iss = (cohorts.where(F.col("counterpartyName").isNotNull())
           .select(F.lit("issuer").alias("level"), F.col("counterpartyName").alias("entity"),
                   folder_key(F.col("asset_class"), F.col("has_pd_curve")).alias("folder"),
                   (F.col("asset_class") == inst_ops.MBS_CLASS).alias("is_mbs")))
    # Also instruments of unlisted issuers have curves.
    curves = (pd_points.select("counterpartyName", "asset_class").distinct()
              .withColumn("has_pd_curve", F.lit(True)))
    typed = (instruments.select(instrument_key().alias("entity"), "counterpartyName", "asset_class",
                                inst_ops.instrument_type().alias("Type"))
             .where(F.col("entity").isNotNull() & F.col("Type").isNotNull())
             .join(curves, ["counterpartyName", "asset_class"], "left"))
    ins = typed.select(F.lit("instrument").alias("level"), "entity",
                       folder_key(F.col("asset_class"), F.coalesce("has_pd_curve", F.lit(False)))
                       .alias("folder"),
                       (F.col("asset_class") == inst_ops.MBS_CLASS).alias("is_mbs"))
    return iss.unionByName(ins).distinct()


def select_output_rows(entities: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests (output_type, folder or ``All``) expanded to entities.

    Requests are settings, so they go to the entities: dealing entities by their
    level or folder would put most of them in one task."""
    level = (F.when(F.col("output_type").isin(*ISSUER_OUTPUTS), F.lit("issuer"))
             .when(F.col("output_type").isin(*INSTRUMENT_OUTPUTS), F.lit("instrument")))
    req = requests.select("output_type", F.col("folder").alias("_want"), level.alias("level"))
    req = req.where(F.col("level").isNotNull())
    exact = entities.join(F.broadcast(req.where(F.col("_want") != ALL_FOLDERS)),
                          (entities["level"] == req["level"]) & (entities["folder"] == req["_want"]))
    everyone = entities.join(F.broadcast(req.where(F.col("_want") == ALL_FOLDERS)), "level")
    pick = [F.col("output_type"), F.col("entity"), F.col("is_mbs")]
    rows = exact.select(*pick).unionByName(everyone.select(*pick))
    return (rows.where(~(F.col("is_mbs") & F.col("output_type").isin(*NO_MBS_OUTPUTS)))
            .distinct())


def select_outputs(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Issuers and instruments whose outputs the requests ask for."""
    b = book(spark, root, "issuers", "pd_points", "instruments")
    return select_output_rows(output_entities(b.issuers, b.pd_points, b.instruments), requests)


def describe_output_rows(selected: DataFrame, root_path: str = "Book") -> DataFrame:
    """Selected outputs with parameter path, member name and period flag."""
    t, mbs = F.col("output_type"), F.col("is_mbs")
    mapped = F.when(t == "TotalValue", F.lit("RolledUpTotalValue")).otherwise(t)
    plain = (F.when(t.isin(*VALUE_MEMBERS), F.concat(t, F.lit(".Value")))
             .when(t == "TotalValue", F.lit("RolledUpTotalValue")).otherwise(t))
    mbs_member = None
    for k, v in MBS_MEMBERS.items():
        mbs_member = (F.when(t == k, F.lit(v)) if mbs_member is None
                      else mbs_member.when(t == k, F.lit(v)))
    member = F.when(mbs, mbs_member.otherwise(t)).otherwise(plain)
    period = F.when(mbs, t.isin(*MBS_PERIOD_OUTPUTS)).otherwise(t.isin(*PERIOD_OUTPUTS))
    return selected.select("output_type", "entity",
                           F.concat_ws(".", F.lit(root_path), F.col("entity"), mapped).alias("path"),
                           member.alias("member"), period.alias("period"))


def describe_outputs(spark: SparkSession, root: str, requests: DataFrame,
                     root_path: str = "Book") -> DataFrame:
    return describe_output_rows(select_outputs(spark, root, requests), root_path)


def write_output_requests(described: DataFrame, folder: str, layout: RequestFormat = RequestFormat()) -> DataFrame:
    """Write one request document per output type under ``folder``, a new one, and
    return the number of parameters in each, read back from the files."""
    write_request_documents(described, folder, layout)
    back = described.sparkSession.read.schema("_id string, output_type string").option("rowTag", "parameter").format("xml").load(folder)
    return back.groupBy("output_type").agg(F.count(F.lit(1)).alias("n_parameters"))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
