"""Best scores against a brute-force ranking."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from creditloom.llm import top_scores as ts


def brute(rows, k):
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
               if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in sorted({i for i, _ in vectors if i % 20 == 0}):
        own = min(v for i, v in vectors if i == q)
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q and len(v) == len(own))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ts, "_BLOCK", 50)
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 420)]  # ties
    rows += [(420, None), (421, [None] * 6), (422, [float("nan")] * 6), (440, [float("inf")] * 6), (None, [1.0] * 6),
             (460, []), (480, [1.0, 2.0]), (481, [1.0, 2.0]), (20, [0.1] * 6), (7, rows[7][1]), (500, [3e7] * 6)]
    df = spark.createDataFrame([(i, v, 1.5) for i, v in rows], "vec_id long, embedding array<double>, score double").repartition(4)
    got = ts.top_scores(df, F.col("vec_id") % 20 == 0, k=15)
    assert sorted(map(tuple, got.collect())) == brute(rows, 15)
    assert ts.top_scores(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
