"""Prepares a document corpus for training: keeps good documents in a known
language, one of each group of near copies, mixes sources to target shares and
packs what is left into sequences.

STAGES lists the steps in order. Each takes the session, the documents that the
step before kept, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm import queries
from creditloom.llm.language_id import in_known_language
from creditloom.llm.mixing import mixed_sample, topic
from creditloom.llm.near_duplicates import one_of_each_group
from creditloom.llm.packing import pack
from creditloom.llm.quality import good_documents
from creditloom.llm.workspace import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good."""
    return good_documents(docs, queries.table(spark, sf_dir, "labels"), queries.learnable())


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known."""
    return in_known_language(docs, queries.learnable())


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, size=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return mixed_sample(docs, queries.training_mix(docs), 0.5, {"topic": topic(queries.TOPICS)})


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 1024."""
    return pack(docs, length=1024)


STAGES = [("quality", quality), ("language", language), ("near_copies", near_copies), ("mix", mix), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written and reread."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
