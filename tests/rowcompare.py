"""Row comparison of a Spark result with a DuckDB query over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

BOOK_TABLES = ("issuers", "factor_loadings", "pd_points", "instruments", "lgd_points",
               "cashflows", "coupon_payments", "laggard_shares", "firm_factors",
               "factor_codes", "portfolios", "holdings", "deal_counterparties", "deal_factors",
               "deal_loans", "deal_points")


def book_dirs(root: str) -> list[str]:
    return [os.path.join(root, d) for d in ("sf0.001", "odd")]


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    for t in BOOK_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (2, repr(v)) for v in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, tol: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset of rows, columns
    compared by name and doubles within ``tol``."""
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = sorted((tuple(_norm(v, 15) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v, 15) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
