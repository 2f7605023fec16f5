"""Row order of files without line numbers, and rows that belong to no group."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditloom.operators.indexing import index_in_order
from creditloom.operators.loadings import normalise_loadings
from creditloom.plans.outputs import output_entities


def test_missing_order_fails(spark):
    rows = spark.createDataFrame([("a", None)], "k string, line_no bigint")
    with pytest.raises(Exception, match="line_no is null"):
        index_in_order(rows, ["k"], "line_no").collect()


def test_group_without_weights_is_a_violation(spark):
    rows = [("A", "GC", "N01", None, 1), ("A", "GC", "N02", None, 2), ("B", "GC", "N01", 2.0, 3), ("B", "GC", "N02", None, 4)]
    df = spark.createDataFrame(rows, "counterpartyName string, asset_class string, factors string, weights double, line_no bigint")
    got = {r.line_no: (r.Exposure, r.violation) for r in normalise_loadings(df).collect()}
    assert got == {1: (None, True), 2: (None, True), 3: (1.0, False), 4: (None, False)}


def test_instruments_of_unlisted_issuers_have_curves(spark):
    issuers = spark.createDataFrame([("A", "GC")], "counterpartyName string, asset_class string")
    curves = spark.createDataFrame([("Gone", "GC")], "counterpartyName string, asset_class string")
    instruments = spark.createDataFrame(
        [(n, "x", "GC", "Bullet", "Fixed") for n in ("A", "Gone")],
        "counterpartyName string, instrumentName string, asset_class string, instrumentType string, interestType string")
    got = output_entities(issuers, curves, instruments).where(F.col("level") == "instrument")
    assert {(r.entity, r.folder) for r in got.collect()} == {("A.x", "GC"), ("Gone.x", "GCPD")}
