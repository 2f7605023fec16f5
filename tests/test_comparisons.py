"""Row differences of tables, classes of equal portfolios, first rows and lookups by
pattern. All rows are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from creditloom.operators.indexing import first_k_in_order
from creditloom.operators.portfolios import compose, identical_pairs


def test_portfolios_in_one_class_make_all_pairs(spark):
    sets = {"A": [("x", 1.0, None)], "B": [("x", 1.0, None)] * 2, "C": [("x", 1.0, None)], "D": [("x", None, None)], "E": [("x", 1.0, "USD")],
            "F": [("x", None, None), ("y", 1.0, None)], "G": [("y", 1.0, None), ("x", None, None)], None: [("x", 1.0, None)]}
    rows = spark.createDataFrame([(n, *t) for n, s in sets.items() for t in s], "Name string, Asset string, Weight double, CurrencyHedge string")
    assert {tuple(r) for r in identical_pairs(rows).collect()} == {("A", "B", 1), ("A", "C", 1), ("B", "C", 1), ("F", "G", 2)}


def test_first_rows_over_many_ranges(spark):
    lines = random.Random(1).sample(range(10 ** 6), 500)
    rows = spark.createDataFrame([("ab"[n % 2], n, str(n)) for n in lines], "k string, line_no bigint, v string")
    got = {r.k: r.v for r in first_k_in_order(rows, ["k"], "line_no", "v", 7, "v", bucket_width=16).collect()}
    assert got == {k: [str(n) for n in sorted(lines) if "ab"[n % 2] == k][:7] for k in "ab"}


def test_composites_store_each_portfolio_once(spark):
    """A composite must not cost another copy or comparison of all portfolios. Names are made up."""
    base = spark.createDataFrame([(n, k, f"{n}{k}", 1.0, None) for n in ("A", "B", "C") for k in range(1, 101)],
                                 "Name string, ParameterSetIndex int, Asset string, Weight double, CurrencyHedge string")
    stored = []

    def store(df):
        stored.append(df.count())
        return df.localCheckpoint()

    built = compose(base, [("AB", ["A", "B"]), ("Twin", ["C"]), ("BA", ["B", "A"]), ("ABC", ["AB", "C"]), ("None", ["Twin"])], store)
    assert {r.Name: r["count"] for r in built.holdings.groupBy("Name").count().collect()} == {"AB": 200, "ABC": 300}
    assert built.skipped == [("Twin", "identical to an existing portfolio"), ("BA", "identical to an existing portfolio"), ("None", "missing member")]
    # The base, four results, and a fingerprint for each of the portfolios.
    assert sum(stored) == 300 + 200 + 100 + 200 + 300 + 3 + 4
