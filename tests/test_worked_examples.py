"""Worked examples and laws of the term-structure, loading and schedule
operators on small hand-built rows, including odd ones (nulls, ties, a
repeated key and out-of-range values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditloom.functions.dates import tenor_columns
from creditloom.operators import indexing
from creditloom.operators.curves import interpolate_monthly, repair_pd_curves
from creditloom.operators.indexing import index_in_order
from creditloom.operators.loadings import normalised_exposure

PD_SCHEMA = "counterpartyName string, asset_class string, Years double, pd double, line_no bigint"


def test_tenor_month_end_rule(spark):
    dates = ["2025-05-15", "2025-06-15", "2025-06-30", "2025-07-15", "2025-07-31",
             "2026-06-29", "2026-06-30", None, " 6/30/2026 ", "2.50", "TBD"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    months, years = tenor_columns("d", dt.date(2025, 6, 30))
    got = [tuple(r) for r in df.select(months, years).collect()]
    assert [g[0] for g in got] == [-1, 0, 1, 1, 2, 12, 13, None, 13, None, None]
    assert got[6][1] == pytest.approx(13 / 12) and got[9][1] == 2.5 and got[10][1] is None


def test_pd_repair_worked_example(spark):
    rows = [("A", "GC", 1.0, 0.10, 1), ("A", "GC", 2.0, 0.02, 2), ("A", "GC", 3.0, 0.01, 3),
            ("A", "GC", 4.0, 0.05, 4), ("B", "GC", 0.1, 0.02, 5), ("B", "GC", 1.0, 0.03, 6),
            ("C", "GC", 1.0, 1.0, 7), ("C", "GC", 2.0, 0.5, 8),
            ("D", "GC", 1.0, 0.1, 9), ("D", "GC", 2.0, 1.0, 10), ("D", "GC", 3.0, 0.1, 11),
            # Out of range and missing values stay as given and are flagged.
            ("E", "GC", 1.0, 1.5, 12), ("E", "GC", None, 0.1, 13), ("E", "GC", -1.0, 0.1, 14)]
    out = {r["line_no"]: r for r in repair_pd_curves(spark.createDataFrame(rows, PD_SCHEMA)).collect()}
    want = {1: 0.1, 2: 0.0513167547, 3: 0.0345106512, 4: 0.05, 5: 0.02, 6: 0.03,
            7: 0.9999999, 8: 0.9997763932, 9: 0.1, 10: 0.9999683772, 11: 1.0}
    for line, pd in want.items():
        assert out[line]["PD"] == pytest.approx(pd, abs=1e-10), line
    assert out[5]["Years"] == 0.25 and not out[5]["adjusted"]
    assert out[2]["adjusted"] and not out[4]["adjusted"]
    assert all(out[n]["invalid"] and out[n]["PD"] in (1.5, 0.1) for n in (12, 13, 14))
    assert [out[n]["ParameterSetIndex"] for n in (12, 13, 14)] == [1, 2, 3]


def test_interpolation_worked_example(spark):
    pts = spark.createDataFrame(
        [("X", 1 / 12, 0.4, 1.0, 1), ("X", 4 / 12, 0.7, None, 2), ("X", 6 / 12, 0.5, 3.0, 3),
         ("Y", 2.0, 0.3, 2.0, 4),
         # A repeated tenor keeps its last row.
         ("Z", 1.0, 0.9, 1.0, 5), ("Z", 1.0, 0.1, 1.0, 6), ("Z", 1.25, 0.4, 1.0, 7)],
        "Name string, Years double, LGD double, K double, line_no bigint")
    got = {(r["Name"], r["ParameterSetIndex"]): r for r in interpolate_monthly(pts).collect()}
    assert [round(got[("X", i)]["LGD"], 10) for i in range(1, 7)] == [0.4, 0.5, 0.6, 0.7, 0.6, 0.5]
    assert got[("X", 2)]["K"] is None and got[("X", 6)]["K"] == 3.0
    assert [k for k in got if k[0] == "Y"] == [("Y", 1)]
    assert got[("Z", 1)]["LGD"] == 0.1 and got[("Z", 4)]["LGD"] == pytest.approx(0.4)


def test_normalise_and_violations(spark):
    df = spark.createDataFrame(
        [("a", "N01", 2.0, 1), ("a", "N02", 1.0, 2), ("a", "N03", 1.0, 3), ("a", "N04", None, 4),
         ("b", "N01", 0.0, 5), ("b", "N02", 0.0, 6), ("c", "N01", -1.0, 7), ("c", "N02", 3.0, 8)],
        "g string, factors string, weights double, line_no bigint")
    out = {r["line_no"]: r for r in normalised_exposure(df, ["g"], ["factors", "line_no"],
                                                        "weights").collect()}
    assert [out[i]["Exposure"] for i in (1, 2, 3)] == [0.5, 0.25, 0.25]
    assert out[4]["Exposure"] is None and not out[4]["violation"]
    assert all(out[i]["violation"] and out[i]["Exposure"] is None for i in (5, 6, 7, 8))


def test_index_survives_small_buckets(spark):
    df = spark.range(1, 501).select(F.lit("k").alias("key"), F.col("id").alias("line_no"))
    out = index_in_order(df, ["key"], "line_no", bucket_width=7)
    assert all(r["ParameterSetIndex"] == r["line_no"] for r in out.collect())


def test_numbering_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(indexing, "TASK_ROWS", 10)
    df = spark.range(1, 501).select(F.when(F.col("id") % 5 > 0, "k").alias("key"), F.col("id").alias("line_no"))
    kinds = spark.createDataFrame([("k", "a"), ("k", "b"), ("other", "a"), (None, "a")], "key string, kind string")
    out = index_in_order(df, ["key"], "line_no", attach=kinds, bucket_width=7)
    assert out.rdd.getNumPartitions() == 51
    lines = [n for n in range(1, 501) if n % 5]
    expected = [(kind, n, k) for kind in "ab" for k, n in enumerate(lines, 1)]
    assert sorted((r["kind"], r["line_no"], r["ParameterSetIndex"]) for r in out.collect()) == expected
