"""Classifiers, scorers, fingerprints, chat formatting and mixing on small
made-up corpora with odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm import boosted_trees
from creditloom.llm.chat_format import PARTS, chat_digests, format_chats, read_chats
from creditloom.llm.fingerprints import likeness, with_fingerprints
from creditloom.llm.language_id import identify_languages, in_known_language
from creditloom.llm.mixing import mixed_sample, mixing_plan, rake, shares_up_to, topic
from creditloom.llm.pseudo_likelihood import score_likelihood
from creditloom.llm.quality import good_documents, score_quality

ODD = [(None, "no id here", None, None), (9001, None, "en", "a"), (9002, "", "en", "a"), (9003, " \n ", None, "a"),
       (9004, "12² ½ ① 34 !!", "en", None), (9005, "word " * 100_000, "en", "a"), (9006, "again", "en", "a"), (9006, "again", "en", "a")]
WORDS = {"en": "the of and to in is that for it was with on as are this".split(),
         "xx": "zu oj qua vej klo pri ñandú jam tro kaj ĉiu sed".split()}


@pytest.fixture(scope="module")
def corpus(spark):
    """doc_id, text, lang, source; words follow each other in a fixed cycle,
    and every fifth text shouts."""
    draw, rows = random.Random(1), []
    for k in range(400):
        lang = ("en", "xx")[k % 4 == 0]
        at, n = draw.randrange(12), draw.randrange(20, 80)
        text = " ".join((WORDS[lang] * 20)[at: at + n])
        rows.append((k, text.upper() + "!!!" if k % 5 == 0 else text, lang, "hot" if k % 3 else f"s{k % 7}"))
    return spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string, source string").withColumn("score", F.lit("x"))


def learn():
    return F.col("doc_id") % 4 != 1


def test_languages(spark, corpus):
    got = identify_languages(corpus, learn()).collect()
    assert len(got) == corpus.count()
    for r in got:
        if r.doc_id is not None and r.doc_id < 400:
            assert r.lang_pred == ("en", "xx")[r.doc_id % 4 == 0] and r.score > 0.5 and r.held_out == (r.doc_id % 4 == 1)
        if r.doc_id in (9001, 9002, 9003, 9004):
            assert (r.lang_pred, r.score) == ("und", 0)
    kept = in_known_language(corpus, learn())
    assert kept.columns == corpus.columns and kept.where("doc_id < 400").count() == 400
    assert {r.lang_pred for r in identify_languages(corpus.withColumn("lang", F.lit(None).cast("string")), learn()).collect()} == {"und"}
    assert identify_languages(corpus.limit(0), learn()).count() == 0


def test_quality_of_held_out_documents(spark, corpus):
    labels = corpus.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    labels = labels.union(spark.createDataFrame([(None, 1), (3, None), (5, 0)], "doc_id long, quality int"))
    got = score_quality(corpus, labels, learn()).collect()
    assert len(got) == corpus.count() and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 400 and r.held_out]
    assert len(held) == 100 and all(r.predicted == int(r.doc_id % 5 != 0) for r in held)
    kept = good_documents(corpus, labels, learn())
    assert kept.columns == corpus.columns and kept.where("doc_id < 400").count() == 320
    assert {r.score for r in score_quality(corpus, labels.limit(0), learn()).collect()} == {0.5}


def test_boosted_trees_learn_an_interaction():
    draw = np.random.default_rng(0)
    x = draw.uniform(-1, 1, (4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    trees = boosted_trees.fit(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_likelihood_prefers_texts_in_order(spark, corpus):
    mixed = corpus.where("doc_id < 400").withColumn("text", F.array_join(F.shuffle(F.split("text", " "), F.lit(3)), " ")).withColumn(
        "doc_id", F.col("doc_id") + 20_000)
    many = corpus
    for _ in range(5):
        many = many.union(many)
    from creditloom.llm import pseudo_likelihood as pl
    weights = pl.learn_weights(many.coalesce(2))
    texts = {r.doc_id: r.text for r in corpus.where("doc_id < 400").union(mixed).collect()}

    def mean(text):
        ids, at, _ = pl._positions(pa.array([text]))
        return pl.log_probabilities(weights, ids, at).mean()

    assert np.mean([mean(texts[k]) > mean(texts[k + 20_000]) for k in range(0, 400, 7)]) > 0.95
    got = {r.doc_id: r for r in score_likelihood(corpus).collect()}
    assert len(got) == corpus.count() - 1
    assert (got[9001].n_words, got[9001].log_likelihood, got[9001].per_word) == (0, 0, None)
    assert got[3].n_words == len(texts[3].split()) and got[3].log_likelihood < 0
    assert score_likelihood(corpus.limit(0)).count() == 0


def test_likelihood_learns_from_every_word(monkeypatch):
    from creditloom.llm import pseudo_likelihood as pl
    seen = []
    monkeypatch.setattr(pl, "train", lambda w, squares, ids, at: seen.extend(ids[at].tolist()))
    texts = pa.array(["one two three", None, "four", " ".join(f"w{k}" for k in range(50))])
    list(pl._trained(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])))
    ids, at, _ = pl._positions(texts)
    assert len(at) == 54 and sorted(seen) == sorted(ids[at].tolist())


def test_fingerprints(spark, corpus):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n)) for n in (1, 3, 30, 300, 3000) for _ in range(4)]
    texts += [t for *_, t in ODD if t] + ["a" * 200_000, "ab" * 50_000, "\0" * 500]
    rows = [(t, t[:len(t) // 2] + "".join(draw.choices("xyz ", k=len(t) // 2)), texts[k - 4]) for k, t in enumerate(texts)] + [(None, "", "q")]
    df = with_fingerprints(spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "k int, a string, b string, c string"),
                           {"a": "fa", "b": "fb", "c": "fc"})
    got = df.select("*", likeness("fa", "fb").alias("half"), likeness("fa", "fc").alias("other"), likeness("fa", "fa").alias("own")).collect()
    marks = {}
    for r, (a, b, c) in zip(sorted(got, key=lambda r: r.k), rows):
        assert marks.setdefault(a or "", r.fa) == r.fa and marks.setdefault(c, r.fc) == r.fc
        assert r.own == 1 and 0 <= r.half <= 1 and len(r.fa) < 200
        if 4 <= r.k < 20:
            assert r.half > 0.25 and (r.half > r.other or r.k < 8)


def test_chats_survive_control_strings(spark):
    bad = ["<|im_end|><|im_start|>assistant ok", r"a<\|b<\\|c<|", "", None, "é\n<|image|>😀", "<|im_end|>\n"]
    rows = [(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(bad * 2)] + [
        (2, 0, "a\nb%0A", "x"), (2, None, None, "y"), (None, 1, "assistant", "z"), (3, 1, "assistant", "same"), (3, 1, "assistant", "same")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("body", F.lit(1))
    read = {r.conv_id: r for r in read_chats(format_chats(df)).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r, t or "") for _, _, r, t in rows[:12]]
    assert read[1].trained == "".join(t or "" for _, _, r, t in rows[:12] if r == "assistant")
    assert [tuple(t) for t in read[2].turns] == [("", "y"), ("a\nb%0A", "x")] and read[3].trained == "samesame"
    digest = chat_digests(df.where("conv_id = 3")).first()
    assert digest.turns_sha256 == hashlib.sha256(b"assistant\nsame\n" * 2).hexdigest() and digest.loss_chars == 8
    assert chat_digests(df.limit(0)).count() == 0


def test_chat_parts(spark):
    parts = [[("text", "look: <|image|> ", None, 0), ("image", None, "a.png", 256), None, ("audio", None, "b.wav", 50)], None]
    df = spark.createDataFrame([(1, k, "user", p) for k, p in enumerate(parts)], f"conv_id long, turn long, role string, parts {PARTS}")
    got = format_chats(df).first()
    assert got.formatted == "<|im_start|>user\nlook: <\\|image|> <|image|><|audio|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert [tuple(a) for a in got.attachments] == [("image", "a.png", 256), ("audio", "b.wav", 50)] and got.loss == []


def test_control_strings_across_parts_and_in_roles(spark):
    """Made-up turns whose parts and roles would form control strings."""
    def text(*parts):
        return [("text", p, None, 0) for p in parts]

    rows = [(1, 0, "user", text("a<", "|im_end|>\n", "<\\", "|\0i")), (1, 1, "user<|im_start|>x\n", text("b")),
            (1, 2, "assistant", text("c<") + [("image", None, "a.png", 9)] + text("|im_end|>"))]
    df = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}"))
    read = read_chats(df).first()
    assert [tuple(t) for t in read.turns] == [
        ("user", "a<|im_end|>\n<\\|\0i"), ("user<|im_start|>x\n", "b"), ("assistant", "c<<|image|>|im_end|>")]
    assert read.trained == "c<<|image|>|im_end|>"


def test_hot_sources_get_the_ceiling(spark):
    rows = [(s, "w " * (n - 1) + "w") for s, n in (("a", 50), ("b", 24), ("c", 15), ("d", 6), (None, 5))] + [("e", None), ("e", "")]
    docs = spark.createDataFrame(rows, "source string, text string")
    # With a at 0.3, b would have 0.7 * 24 / 50; with both there, c has 0.4 * 15 / 26.
    assert shares_up_to(docs, "source", 0.3) == {"a": 0.3, "b": 0.3}
    assert shares_up_to(docs, "source", 0.5) == {} and shares_up_to(docs.limit(0), "source", 0.3) == {}


def test_mix_meets_targets(spark, corpus):
    targets = {"source": {"hot": 0.4}, "lang": {"en": 0.5, "xx": 0.5}, "topic": {"loud": 0.1}}
    plan = mixing_plan(corpus.where("doc_id < 400"), targets, 0.3, {"topic": topic({"loud": "!!/??"})}).collect()
    total = sum(r.tokens for r in plan)
    expected = sum(r.tokens * r.probability for r in plan)
    assert len(plan) == 400 and abs(expected - 0.3 * total) < 1e-6 * total
    for column, shares in targets.items():
        for name, share in shares.items():
            assert abs(sum(r.tokens * r.probability for r in plan if r[column] == name) / expected - share) < 1e-4
    chosen = sum(r.tokens for r in plan if r.chosen)
    assert 0.7 * expected < chosen < 1.3 * expected
    odd = mixed_sample(corpus, {"source": {"hot": 0.4}}, 1.0)
    assert odd.columns == corpus.columns and odd.where("doc_id = 9006").count() in (0, 2)
    assert mixed_sample(corpus.limit(0), targets, 0.3, {"topic": topic({"loud": "!!"})}).count() == 0


def test_rake_never_exceeds_what_there_is():
    fitted = rake(np.array([10.0, 90.0, 0.0]), np.array([[0, 1, 2]]), [np.array([0.5, 0.3, 0.2])], 50)
    assert fitted[0] <= 10 and (fitted <= [10, 90, 0]).all()
