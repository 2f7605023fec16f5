"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from creditloom.llm.spelling import count_words, near_words, spelling_variants


def differ_by_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def brute(words: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in words if differ_by_one(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= times * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def test_variants_match_brute_force(spark):
    """Made-up words: edits of a few stems over a small alphabet, repeated letters
    and ties in number."""
    draw = random.Random(11)
    words = {"aaaa": 5, "aaaaa": 50, "aaaaaa": 500, "abababab": 40, "babababa": 4, "ababababa": 4000, "x" * 400: 3, "x" * 399: 30}
    for _ in range(60):
        stem = "".join(draw.choices("abcdé", k=draw.randint(4, 12)))
        for _ in range(14):
            w, at = stem, draw.randrange(len(stem))
            for _ in range(draw.choice((0, 1, 1, 2))):
                at = draw.randrange(len(w))
                w = draw.choice((w[:at] + w[at + 1:], w[:at] + draw.choice("abcdé") + w[at:], w[:at] + draw.choice("abcdé") + w[at + 1:]))
            if len(w) >= 4:
                words[w] = draw.choice((1, 2, 2, 20, 20, 200, 3000))
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants(df).collect()} == brute(words, 10)


def test_odd_rows(spark):
    rows = [("words", 1, "x"), ("words", None, "y"), ("word", 10, None), (None, 5, "z"), ("wor", 1000, "z")]
    df = spark.createDataFrame(rows, "word string, n long, form string")
    assert {tuple(r) for r in spelling_variants(df).collect()} == {("words", "word", "word", 1, 1, 10), ("word", None, "word", 10, 1, None)}
    assert spelling_variants(df.limit(0)).count() == 0
    assert near_words(df.select("word", "n").limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([("ÉTUDIER étudier Étudier1étudier",), ("É_tudiante tudiante",), (None,), ("",), ("a" * 70000 + " " + "A" * 70000,)], "text string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("Étudier", 2), ("étudier", 2), ("tudiante", 2), ("a" * 70000, 2)}


def test_long_words_with_one_letter(spark):
    """Made-up words that consist of the same bigram many times."""
    words = spark.createDataFrame([("a" * 70000, 2), ("a" * 69999, 40), ("a" * 69998, 5)], "word string, n long")
    assert {(len(r.word), len(r.root), r.n_near) for r in spelling_variants(words).collect()} == {(70000, 69999, 1), (69999, 69999, 2), (69998, 69998, 1)}
