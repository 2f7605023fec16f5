"""The raw credit book: one lazily scanned DataFrame per table."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from .files import exists
from .schemas import BOOK_SCHEMAS, DEAL_SCHEMAS


@dataclass(frozen=True)
class Book:
    """The input tables of a conversion. Any table may be ``None`` (absent)."""

    issuers: DataFrame | None = None
    factor_loadings: DataFrame | None = None
    pd_points: DataFrame | None = None
    instruments: DataFrame | None = None
    lgd_points: DataFrame | None = None
    cashflows: DataFrame | None = None
    coupon_payments: DataFrame | None = None
    laggard_shares: DataFrame | None = None
    firm_factors: DataFrame | None = None
    factor_codes: DataFrame | None = None
    portfolios: DataFrame | None = None
    holdings: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)
                if getattr(self, f.name) is not None}

    def require(self, *names: str) -> None:
        missing = [n for n in names if getattr(self, n) is None]
        if missing:
            raise ValueError(f"book lacks required tables: {', '.join(missing)}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema. Parquet scans keep filter
    pushdown and column pruning, so later steps only read what they use."""
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    schema = {**BOOK_SCHEMAS, **DEAL_SCHEMAS}[name]
    if name == "firm_factors" and fmt == "parquet":  # a model may have more factors
        known = {c.lower() for c in schema.names}
        more = [c for c in spark.read.parquet(path).columns if re.fullmatch("(?i)[ci]wgt[0-9]+", c) and c.lower() not in known]
        schema = StructType([*schema.fields, *(StructField(c, DoubleType()) for c in more)])
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.option("header", True).csv(path)


def read_book(spark: SparkSession, root: str, tables: tuple[str, ...] | None = None) -> Book:
    """All book tables found under ``root`` (``<table>.parquet`` each). Tables
    that are not there are ``None``."""
    wanted = tables or tuple(BOOK_SCHEMAS)
    found = {}
    for name in wanted:
        if exists(spark, f"{root.rstrip('/')}/{name}.parquet"):
            found[name] = read_table(spark, root, name)
    return Book(**found)
