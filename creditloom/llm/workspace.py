"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back. This cuts the
    lineage, and the rows outlive the executors that made them."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
