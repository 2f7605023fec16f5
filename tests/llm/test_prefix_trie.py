"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from creditloom.llm import prefix_trie as pt


def brute(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    leaves, saved, children = ({p: 0 for p in members} for _ in range(3))
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = leaves[p] if children[p] else 1
        saved[p] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        if p:
            children[p[:-1]] += 1
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    ends = {p: ",".join(str(c) for c in sorted(m) if len(chats[c]) == len(p)) for p, m in members.items()}
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("cells", [1, 40, 1 << 21])
def test_nodes_match_brute_force(spark, cells):
    """Made-up chats over few turns, many of them equal, one very long and some
    without turns."""
    draw = random.Random(cells)
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("user", "é" * 9)]
    chats = {c: draw.choices(said, k=draw.choice((0, 1, 1, 2, 3, 4, 6))) for c in draw.sample(range(-5, 400), 300)}
    chats |= {c: [said[0], said[1]] for c in range(500, 600)} | {700: said * 40, 701: said * 40 + said[:1]}
    rows = [(c, k, role or None, text or None, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    got = [tuple(r) for r in pt.trie_digests(turns, ids, cells).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(chats)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "lost"), (1, 2, "user", "b"), (1, None, None, "a"), (2, 1, "", "a"), (2, 1, "", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("", "a")]}
    assert {tuple(r) for r in pt.trie_digests(turns).collect()} == brute(chats)
    assert pt.trie_digests(turns.limit(0)).count() == 0
