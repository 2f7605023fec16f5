"""The corpus jobs over a folder of Parquet tables: each takes the session and
the folder that holds `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import shared_passages
from .id_store import read_digests, write_ids
from .language_id import identify_languages
from .mixing import mixing_plan, shares_up_to, topic
from .near_duplicates import near_duplicates
from .packing import packed_checksums
from .pseudo_likelihood import score_likelihood
from .quality import score_quality
from .top_scores import top_scores


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.85 or more on three-word
    shingles."""
    return near_duplicates(table(spark, root, "documents"), size=3, percent=85)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all."""
    return top_scores(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return packed_checksums(table(spark, root, "documents"), length=1024)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to an id store and read back."""
    return read_digests(write_ids(table(spark, root, "documents")))


def learnable() -> Column:
    """Rows that models learn from; the others are held out to judge them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


#: Largest token share of one source in the training mix.
SOURCE_CEILING = 0.15
#: Token shares of the training mix. What a dimension leaves goes to the rest.
MIX = {"lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
       "topic": {"licences": 0.01, "listings": 0.02, "slogans": 0.01}}
TOPICS = {"licences": "icensed under/All rights reserved", "listings": " | ", "slogans": "!!"}


def training_mix(docs: DataFrame) -> dict[str, dict[str, float]]:
    """The targets of the training mix for these documents."""
    return {"source": shares_up_to(docs, "source", SOURCE_CEILING), **MIX}


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's part in a training mix of half the corpus's tokens."""
    docs = table(spark, root, "documents")
    return mixing_plan(docs, training_mix(docs), 0.5, {"topic": topic(TOPICS)})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all documents, learnt from the labelled ones."""
    return score_quality(table(spark, root, "documents"), table(spark, root, "labels"), learnable())


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words fit their neighbours."""
    return score_likelihood(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents."""
    return identify_languages(table(spark, root, "documents"), learnable())


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and a
    digest of these items."""
    found = shared_passages(table(spark, root, "documents"), table(spark, root, "benchmark"), length=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
