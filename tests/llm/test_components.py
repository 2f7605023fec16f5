"""Components of chains, stars and cliques."""

from __future__ import annotations

import random

from creditloom.llm.components import components


def test_components(spark):
    draw = random.Random(0)
    groups = [range(0, 40), range(100, 130), range(200, 203), range(300, 302)]
    edges = [(k, k + 1) for k in groups[0][:-1]] + [(100, k) for k in groups[1][1:]] + [(300, 301), (301, 300), (7, 7), (None, 3)]
    edges += [(a, b) for a in groups[2] for b in groups[2]]
    draw.shuffle(edges)
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(k, g[0]) for g in groups for k in g]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
