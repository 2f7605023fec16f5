"""Finds passages of benchmark items in training documents by winnowing.

All runs of five words are hashed, and of every six neighbouring hashes only the
least is kept. Two texts that share ten words keep the same hash there, wherever
the passage stands, so no shared passage is missed although only about two of
seven hashes are compared. Where one is shared, the passages around it are then
compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .letters import computed_once, small_letters
from .workspace import stored

#: Runs of ASCII letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words hashed together, or the whole passage if that is shorter.
GRAM = 5
_MARKS = "array<struct<hash:bigint,length:int,first:int,last:int>>"


def words_of(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(small_letters(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def marks(words: Column, length: int) -> Column:
    """The fingerprints of a text: the least hash of every window of `length`
    words, with the first and last window in a row that have it."""
    size = min(GRAM, length)
    wide = length - size + 1

    def places(n: Column) -> Column:
        return F.sequence(F.lit(0), n - 1)

    def grams(h: Column) -> Column:
        return F.transform(places(F.size(h) - size + 1), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))

    def least(g: Column) -> Column:
        return g if wide == 1 else F.transform(places(F.size(g) - wide + 1), lambda i: F.least(*[F.get(g, i + k) for k in range(wide)]))

    def runs(m: Column) -> Column:
        new = F.filter(places(F.size(m)), lambda i: (i == 0) | (F.get(m, i) != F.get(m, i - 1)))
        return computed_once(new, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(m, i).alias("hash"), F.lit(length).alias("length"), i.alias("first"),
            (F.coalesce(F.get(at, k + 1), F.size(m)) - 1).alias("last"))))

    found = computed_once(F.transform(words, lambda w: F.xxhash64(w)),
                          lambda h: computed_once(grams(h), lambda g: computed_once(least(g), runs)))
    return F.when(F.size(words) >= length, found).otherwise(F.array().cast(_MARKS))


def passages(words: Column, places: Column) -> Column:
    """The windows that fingerprints stand for: hash, length, at (the first word's
    place) and passage."""
    return F.flatten(F.transform(places, lambda p: F.transform(F.sequence(p["first"], p["last"]), lambda i: F.struct(
        p["hash"].alias("hash"), p["length"].alias("length"), i.alias("at"),
        F.array_join(F.slice(words, i + 1, p["length"]), " ").alias("passage")))))


def benchmark_passages(items: DataFrame, length: int) -> tuple[DataFrame, DataFrame, list[int]]:
    """All passages of the items with hash and group, the passages of the same
    items making one group; item_id by group; and the lengths in words that occur."""
    texts = items.select("item_id", words_of(F.col("text")).alias("words")).withColumn("length", F.least(F.size("words"), F.lit(length)))
    texts = stored(texts.where("length > 0"), "items")
    lengths = sorted(r.length for r in texts.select("length").distinct().collect())

    def windows(n: int) -> DataFrame:
        return texts.where(F.col("length") == n).select(
            "item_id", F.inline(computed_once(F.col("words"), lambda w: passages(w, marks(w, n)))))

    rows = reduce(DataFrame.union, [windows(n) for n in lengths or [length]])
    known = rows.groupBy("passage").agg(F.min("hash").alias("hash"), F.sort_array(F.collect_set("item_id")).alias("items"))
    known = stored(known.withColumn("group", F.min("passage").over(Window.partitionBy("items"))), "passages")
    groups = known.where("passage = group").select("group", F.explode("items").alias("item_id"))
    return known.select("passage", "hash", "group"), groups, lengths


def _beside_marks(rows: DataFrame, hashes: DataFrame, lengths: list[int]) -> DataFrame:
    """The passages of documents at fingerprints that benchmark items have too. Each
    fingerprint takes the words around it along, and tasks look it up in a copy of
    the hashes, so no text is moved."""
    def around(words: Column) -> Column:
        return F.transform(F.concat(*[marks(words, n) for n in lengths]), lambda m: F.struct(
            m["hash"].alias("hash"), m["length"].alias("length"), m["first"].alias("first"),
            F.array_join(F.slice(words, m["first"] + 1, m["last"] - m["first"] + m["length"]), " ").alias("text")))

    def windows(words: Column) -> Column:
        return passages(words, F.array(F.struct("hash", "length", F.lit(0).alias("first"), (F.size(words) - F.col("length")).alias("last"))))

    kept = rows.select("row", F.inline(computed_once(words_of(F.col("text")), around))).join(F.broadcast(hashes), "hash")
    found = kept.select("row", "first", F.inline(computed_once(F.split("text", " "), windows)))
    return found.select("row", (F.col("first") + F.col("at")).alias("at"), "length", "passage")


def _beside_many_marks(rows: DataFrame, hashes: DataFrame, lengths: list[int]) -> DataFrame:
    """The same for hashes of any number: bare fingerprints meet them in a shuffle,
    and the texts of documents that have some are read again."""
    kept = rows.select("row", F.inline(computed_once(words_of(F.col("text")), lambda w: F.concat(*[marks(w, n) for n in lengths]))))
    hits = stored(kept.join(hashes, "hash").groupBy("row").agg(
        F.collect_set(F.struct("hash", "length", "first", "last")).alias("places")), "hits")
    return rows.join(hits, "row").select("row", F.inline(computed_once(
        words_of(F.col("text")), lambda w: passages(w, F.col("places"))))).drop("hash")


def shared_passages(docs: DataFrame, items: DataFrame, length: int = 10, most_copied: int = 1_000_000) -> DataFrame:
    """What each document shares with benchmark items: any `length` words in a row,
    or all words of a shorter item. Words are runs of letters and digits, A-Z
    counting as a-z.

    Needs doc_id and text, and item_id and text; other columns are left out.
    Returns for every row of docs doc_id, n_words, spans (start and length, in
    words, of the parts that lie in shared passages) and items (item_id of all items
    with a shared passage). Null and empty texts have no words and share nothing.
    Repeated rows come back as often. Items without id count for the spans only.
    Up to `most_copied` benchmark passages are copied to all executors; more are
    shuffled."""
    known, groups, lengths = benchmark_passages(items, length)
    # doc_id may be null or repeated, so rows are told apart by their text too.
    rows = docs.select("doc_id", "text", F.concat_ws(":", F.xxhash64("text"), F.col("doc_id").cast("string")).alias("row"))
    beside = _beside_marks if known.count() <= most_copied else _beside_many_marks
    around = beside(rows, known.select("hash").distinct(), lengths or [length])
    found = stored(around.join(known.select("passage", "group"), "passage").select("row", "at", "length", "group").distinct(), "found")
    hit = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("length") - 1)))))
    spans = found.groupBy("row").agg(hit.alias("hit"))
    named = found.select("row", "group").distinct().join(groups, "group").groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    result = spans.join(named, "row", "left").select("row", _spans(F.col("hit")).alias("spans"), "items")
    no_items = F.array().cast(f"array<{dict(groups.dtypes)['item_id']}>")
    return rows.select("doc_id", "row", F.size(words_of(F.col("text"))).cast("long").alias("n_words")).join(result, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce("items", no_items).alias("items"))


def _spans(hit: Column) -> Column:
    """Start and length of each run in ascending places."""
    def between(h: Column, at: Column) -> Column:
        return F.transform(at, lambda i, k: F.struct(F.get(h, i).alias("start"), (F.coalesce(F.get(at, k + 1), F.size(h)) - i).alias("length")))

    def new(h: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: (i == 0) | (F.get(h, i) != F.get(h, i - 1) + 1))

    return computed_once(hit, lambda h: computed_once(new(h), lambda at: between(h, at)))
