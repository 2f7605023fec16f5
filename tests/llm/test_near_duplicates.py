"""Near-duplicate groups against a brute-force comparison of all texts."""

from __future__ import annotations

import random
import re

import pytest

from creditloom.llm import near_duplicates as nd


def brute(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = ({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if len(words) >= size
                   else {tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def corpus():
    """Made-up texts: copies, near copies with a few changed words, odd ones."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(800)]
    rows = []
    for _ in range(30):
        base = draw.choices(words, k=draw.choice((4, 20, 60, 150)))
        for _ in range(draw.choice((1, 2, 6, 25))):
            copy = list(base)
            for _ in range(draw.choice((0, 0, 1, 2, 4))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "One two", "one  TWO", "É a b", "é a b", "one", "x" * 3_000_000, "a\x0bb c d"]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size,percent,crowded", [(3, 85, 2048), (5, 80, 2048), (5, 80, 12)])
def test_groups_match_brute_force(spark, monkeypatch, size, percent, crowded):
    monkeypatch.setattr(nd, "CROWDED", crowded)
    rows = corpus()
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, rep int")
    got = {tuple(r) for r in nd.near_duplicates(df, size, percent).collect()}
    assert got == brute(rows, size, percent)


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (4, "a b c d"), (5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, nd.near_duplicates(df).collect()), key=str)
    assert got == [(3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True), (None, 1, None, True)]
    assert sorted(map(tuple, nd.one_of_each_group(df).collect()), key=str) == [(3, "a b c d"), (5, None), (None, "a b c d")]
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_large_family_with_a_template(spark, monkeypatch):
    """Made-up texts from one template: most differ too much from each other,
    and pairs just at the threshold must be found among them."""
    monkeypatch.setattr(nd, "CROWDED", 60)
    draw = random.Random(5)
    template = [f"t{k}" for k in range(88)]
    rows = []
    for pair in range(400):
        both = [f"p{pair}_{k}" for k in range(4)]
        rows += [" ".join(template + both + [f"o{pair}_{side}_{k}" for k in range(8)]) for side in "ab"]
    draw.shuffle(rows)
    rows = list(enumerate(rows))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in nd.near_duplicates(df, 1, 85).collect()}
    assert got == brute(rows, 1, 85)


def test_repeated_rows_with_a_near_copy(spark):
    """Made-up texts: each row comes back once, whichever of them is repeated."""
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text + " x"), (2, text + " x"), (3, text + " y")]
    got = sorted((r.doc_id, r.component_id) for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1)]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    """Made-up texts: a copy goes, other texts with its doc_id stay."""
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (2, text + " x"), (2, "a text of its own"), (2, "and one more"), (2, "and one more"), (3, None), (3, None), (None, text)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    got = sorted(((r.doc_id, r.text) for r in nd.one_of_each_group(docs).collect()), key=str)
    assert got == sorted([(1, text), (2, "a text of its own"), (2, "and one more"), (3, None), (None, text)], key=str)
