"""Chat conversations as training text, with typed content parts.

Every turn is a list of parts. A visitor turns them into one string: text is
escaped, and an image, audio clip or document leaves a placeholder. What it
stood for is recorded beside the text, in order, with the number of tokens
that a model puts in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PARTS = "array<struct<type:string,text:string,ref:string,tokens:bigint>>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}


def escaped(text: Column) -> Column:
    """Text without control strings: each `<|` gets a backslash between its two
    signs, and one more if some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of `escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _one_line(role: Column) -> Column:
    """A role without line ends and control strings."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(line: Column) -> Column:
    """The inverse of `_one_line`."""
    return F.replace(F.replace(unescaped(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _body(parts: Column) -> Column:
    """All parts as one string. A control string may begin in one text part and end
    in the next, so texts are escaped after they are joined. Until then a NUL and
    a letter stand for each placeholder, and for each NUL in a text."""
    def visited(part: Column) -> Column:
        out = F.replace(F.coalesce(part["text"], F.lit("")), F.lit("\0"), F.lit("\0t"))
        for kind in PLACEHOLDERS:
            out = F.when(part["type"] == kind, F.lit("\0" + kind[0])).otherwise(out)
        return out

    out = escaped(F.array_join(F.transform(parts, visited), ""))
    for kind, sign in PLACEHOLDERS.items():
        out = F.replace(out, F.lit("\0" + kind[0]), F.lit(sign))
    return F.replace(out, F.lit("\0t"), F.lit("\0"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: formatted (the training text), n_turns, loss
    (start and length, in characters, of each assistant text in it) and
    attachments (type, ref and tokens in the order of their placeholders).

    Needs conv_id, turn, role and either `parts` (of type PARTS) or `text`, one
    text part. Turns are ordered by turn, then role and content, and repeated
    rows are turns of their own. Null texts are empty, a null role is an empty
    one, null parts are left out, and rows without conv_id make one conversation.
    """
    parts = (F.coalesce(F.filter("parts", lambda p: p.isNotNull()), F.array().cast(PARTS)) if "parts" in turns.columns
             else F.array(F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                                   F.lit(0).cast("long").alias("tokens"))))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    rows = rows.withColumn("body", _body(F.col("parts"))).withColumn(
        "head", F.concat(F.lit(START), _one_line(F.col("role")), F.lit("\n")))
    rows = rows.select("conv_id", "turn", "role", "body", F.length("head").alias("skip"),
                       F.concat("head", "body", F.lit(f"{END}\n")).alias("piece"),
                       F.filter("parts", lambda p: p["type"].isin(*PLACEHOLDERS)).alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "conv_id", F.row_number().over(order).alias("k"), "piece", "attached",
        F.when(F.col("role") == "assistant", F.struct(
            (F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("skip")).alias("start"),
            F.length("body").cast("long").alias("length"))).alias("span"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("k", "piece", "span", "attached"))).alias("t")).select(
        "conv_id", F.array_join("t.piece", "").alias("formatted"), F.size("t").cast("long").alias("n_turns"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss"),
        F.transform(F.flatten("t.attached"), lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
        .alias("attachments"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, turns (role and text, in
    order), trained (all text under the loss mask, in order) and formatted_chars."""
    def turn(piece: Column) -> Column:
        role, body = F.substring_index(piece, "\n", 1), F.substring_index(piece, END, 1)
        return F.struct(_role(role).alias("role"),
                        unescaped(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    pieces = F.split("formatted", START.replace("|", r"\|"))
    return formatted.select(
        "conv_id", F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn).alias("turns"),
        F.array_join(F.transform("loss", lambda s: unescaped(
            F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read: conv_id,
    n_turns, turns_sha256 (of role, line end, text, line end for each turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars."""
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256)
        .alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
