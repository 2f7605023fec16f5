"""Small helpers shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..sources.book import Book, read_book


def book(spark: SparkSession, root: str, *tables: str) -> Book:
    """The named raw tables under ``root``; all of them must be there."""
    b = read_book(spark, root, tables)
    b.require(*tables)
    return b


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union by column name; columns missing from a part are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
