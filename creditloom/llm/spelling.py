"""Groups spelling variants: words that differ from a far more frequent one by a
single inserted, deleted or replaced character.

Pairs are found by pivotal grams. A word's bigrams are ranked from rare to
frequent, repeated ones by place, and the first three are its prefix. Dynamic
programming picks two disjoint ones of them, the pivots, so that one edit leaves
at least one intact. An edit does not change the order of the bigrams that it
leaves intact, so of two near words at least one has an intact pivot that is in
the other's prefix.

An edit beside an intact pivot leaves the text on its other side as it is, so a
pivot only meets grams with the same text there. It also leaves one half of the
text on its own side, so that half has to agree as well. This keeps the lists
short where millions of words share a few hundred bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .letters import small_letters
from .workspace import stored

#: Bigram counts are kept by hash, so that their table has a fixed size.
GRAM_SLOTS = 1 << 16
#: Letters of western European languages.
LETTERS = "[A-Za-z\u00C0-\u00FF]+"
#: Grams in a prefix, and characters that a word needs to have that many.
PREFIX, SHORTEST = 3, 4


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n) for all words of `text` with `shortest` characters and `least`
    occurrences or more. A null text has no words."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    words = runs.where(F.length("word") >= shortest).select(small_letters(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _slot(gram: str) -> int:
    return crc32(gram.encode("utf-8", "surrogatepass")) % GRAM_SLOTS


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of the words fall into each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAM_SLOTS, np.int64)
        for batch in batches:
            chars = np.frombuffer(" ".join(batch.column("word").to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
            pairs, n = np.unique((chars[:-1] << np.uint64(32)) | chars[1:], return_counts=True)
            for pair, k in zip(pairs.tolist(), n.tolist()):
                total[_slot(chr(pair >> 32) + chr(pair & 0xFFFFFFFF))] += k
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    rows = words.select("word").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(GRAM_SLOTS, np.int64)
    for row in rows:
        out[row.slot] = row.n
    return out


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two disjoint bigrams with the least total count. `prefix` has
    place and count of each bigram, by place."""
    cheapest: list[tuple[int, int]] = []  # count and place of the best one up to each gram
    best = None
    for k, (at, count) in enumerate(prefix):
        clear = k - 1
        while clear >= 0 and prefix[clear][0] > at - 2:
            clear -= 1
        if clear >= 0:
            pair = (cheapest[clear][0] + count, cheapest[clear][1], at)
            best = pair if best is None else min(best, pair)
        cheapest.append(min(cheapest[-1], (count, at)) if cheapest else (count, at))
    return best[1], best[2]


class GramIndex:
    """Keys by which words ask for near ones (`asked`, from pivots) and under which
    they are found (`listed`, from prefix grams)."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.known = counts.tolist(), {}

    def _rank(self, gram: str) -> tuple[int, str]:
        rank = self.known.get(gram)
        if rank is None:
            if len(self.known) > GRAM_SLOTS:
                self.known.clear()
            rank = self.known[gram] = (self.counts[_slot(gram)], gram)
        return rank

    def _prefix(self, word: str) -> list[tuple[int, int]]:
        grams = sorted([(self._rank(word[i:i + 2]), i) for i in range(len(word) - 1)])
        return sorted([(i, rank[0]) for rank, i in grams[:PREFIX]])

    def asked(self, word: str) -> list[str]:
        """An edit right of the first pivot leaves that one intact, and any other
        edit leaves the second one intact and is left of it."""
        first, second = pivots(self._prefix(word))
        return [*_right(word, first, (0,)), *_left(word, second, (0,))]

    def listed(self, word: str) -> set[str]:
        """Keys for partners that are as long, or longer or shorter by one."""
        return {key for at, _ in self._prefix(word) for side in (_right, _left) for key in side(word, at, (-1, 0, 1))}


def _right(word: str, at: int, longer: tuple[int, ...]) -> Iterator[str]:
    """Keys for an edit right of the gram: the text up to its end, and one half of
    the rest of a partner whose rest is longer by so many characters."""
    end = at + 2
    rests = [len(word) - end + d for d in longer if len(word) - end + d >= 0]
    for near in {m // 2 for m in rests}:
        yield f"{at}>{word[:end + near]}"
    for far in {m - m // 2 for m in rests}:
        if far <= len(word) - end:
            yield f"{at}>{word[:end]}>{word[len(word) - far:]}"


def _left(word: str, at: int, longer: tuple[int, ...]) -> Iterator[str]:
    """The same for an edit left of the gram."""
    after = len(word) - at
    rests = [at + d for d in longer if at + d >= 0]
    for near in {m // 2 for m in rests}:
        if near <= at:
            yield f"{after}<{word[at - near:]}"
    for far in {m - m // 2 for m in rests}:
        if far <= at:
            yield f"{after}<{word[at:]}<{word[:far]}"


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two different texts are equal but for one character. The general
    edit distance takes a time that grows with the square of the length, so long
    texts are compared behind their common start, found in ever smaller steps."""
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])
    start = F.aggregate(steps, F.lit(0), lambda at, n: F.when(F.substring(a, at + 1, n) == F.substring(b, at + 1, n), at + n).otherwise(at))
    skip = start + 1

    def rest(text: Column, other: Column) -> Column:
        return F.substring(text, skip + (F.length(text) >= F.length(other)).cast("int"), F.length(text))

    return F.when(F.length(a) <= 64, F.levenshtein(a, b, 1) == 1).otherwise((a != b) & (rest(a, b) == rest(b, a)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words that differ by exactly one inserted,
    deleted or replaced character, in both directions. `words` has distinct words
    of four characters or more and their n."""
    counts = gram_counts(words)

    def keyed(side: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys_of = getattr(GramIndex(counts), side)
            for batch in batches:
                keys = [list(keys_of(w)) for w in batch.column("word").to_pylist()]
                source = pa.array(np.repeat(np.arange(batch.num_rows), [len(k) for k in keys]))
                yield pa.RecordBatch.from_arrays([pa.array([k for own in keys for k in own], pa.string()),
                                                  *(batch.column(c).take(source) for c in ("word", "n"))], names=["key", "word", "n"])
        rows = words.select("word", "n").mapInArrow(run, "key string, word string, n long")
        return rows.select(F.xxhash64("key").alias("key"), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"))

    a, b = F.col("asked_word"), F.col("listed_word")
    pairs = keyed("asked").join(keyed("listed"), "key").where((F.abs(F.length(a) - F.length(b)) <= 1) & _one_edit(a, b))
    both = F.array(F.struct(F.col("asked_word").alias("word"), F.col("listed_word").alias("other"), F.col("listed_n").alias("other_n")),
                   F.struct(F.col("listed_word").alias("word"), F.col("asked_word").alias("other"), F.col("asked_n").alias("other_n")))
    return pairs.select(F.inline(both)).repartition("word").distinct()


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word on the way from form to form.
    Each step doubles the length of the way behind it."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every word. A word's form is its near word (see
    `near_words`) with the largest n, the first in code-point order if several
    have it, provided that it is `times` as frequent or more.

    Needs word and n; other columns are left out. Rows of the same word add up,
    null words and words under four characters take no part, and a null n counts
    as 0. Returns word, form, root (where the way from form to form ends; the word
    itself if it has no form), n, n_near and form_n."""
    words = stored(words.where(F.length("word") >= SHORTEST).groupBy("word")
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = _with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
