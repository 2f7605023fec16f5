"""Shared passages against a search for every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from creditloom.llm.contamination import shared_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, length):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, passage in items:
            p = words(passage)
            n = min(length, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    if item_id is not None:
                        found.add(item_id)
        spans = [(i, next(k for k in range(i, len(w) + 1) if k not in hit) - i) for i in sorted(hit) if i - 1 not in hit]
        out.append((doc_id, len(w), spans, sorted(found)))
    return sorted(out, key=repr)


def result(spark, docs, items, **how):
    rows = shared_passages(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, row string, hash int"),
                           spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, doc_id int"), **how).collect()
    return sorted([(r.doc_id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in rows], key=repr)


@pytest.mark.parametrize("most_copied", [0, 1_000_000])
def test_passages_match_brute_force(spark, most_copied):
    """Made-up texts over few words, so that grams repeat, with copied passages of
    many lengths, short items and odd rows."""
    draw = random.Random(4)
    names = ["a", "b", "c", "É", "é", "7", "日本"] + [f"w{k}" for k in range(40)]
    items = [(k, " ".join(draw.choices(names, k=draw.choice((1, 4, 6, 9, 10, 11, 40))))) for k in range(3, 30)]
    items = [i for i in items if len(words(i[1])) > 1] + [(30, items[-1][1]), (30, items[5][1]), (31, None), (32, "... !"), (None, items[6][1]), (33, "a " * 30)]
    docs = []
    for k in range(120):
        text = draw.choices(names, k=draw.choice((0, 3, 9, 30, 200)))
        for _ in range(draw.choice((0, 1, 3))):
            p = words(draw.choice(items)[1])
            at, cut = draw.randrange(len(text) + 1), draw.randrange(len(p) + 1)
            text[at:at] = p[cut // 2:cut // 2 + draw.choice((5, 9, 10, 12, 50))]
        docs.append((k, draw.choice((" ", "-", ", ")).join(text).upper().replace("É", "é")))
    docs += [(None, items[0][1]), (None, "x"), (5, items[1][1]), (5, items[1][1]), (200, None), (201, ""), (202, "a " * 5000)]
    assert result(spark, docs, items, most_copied=most_copied) == brute(docs, items, 10)


def test_empty_tables(spark):
    docs, items = [(1, "one two three")], [(1, "two")]
    assert result(spark, docs, []) == [(1, 3, [], [])]
    assert result(spark, [], items) == []
    assert result(spark, docs, items) == [(1, 3, [(1, 1)], [1])]
