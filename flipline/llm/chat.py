"""Conversations as training text, with DataFrame functions only.

A turn's content is a list of typed parts.  Flattening visits them in order:
text stays text, every image, audio or document becomes a placeholder, and a
reference records what stands there and how many tokens it will expand to.

The template puts each turn between marks.  Strings in texts that look like
marks, or like those of other common templates, are escaped by a backslash, so
they can't end a turn, and :func:`read_turns` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a control string begins: marks like <|end|>, and <s>, </s>, [INST] and [/INST].
CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\]))"
#: A content part; ``size`` is an image's pixels, an audio clip's milliseconds, a document's pages.
PARTS = "array<struct<kind:string,text:string,uri:string,size:bigint>>"
#: Size that one token covers, by kind of part.
PER_TOKEN = {"image": 28 * 28, "audio": 40}
TOKENS_PER_PAGE = 1024


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A turn that is plain text, as a list of parts; null is the empty text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("bigint").alias("size"))).cast(PARTS)


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes once it replaces its placeholder, at least one."""
    size = F.coalesce(part["size"], F.lit(0))
    by_kind = F.lit(None).cast("bigint")
    for kind, covered in PER_TOKEN.items():
        by_kind = F.when(part["kind"] == kind, F.ceil(size / covered)).otherwise(by_kind)
    return F.greatest(F.coalesce(by_kind, size * TOKENS_PER_PAGE), F.lit(1)).cast("bigint")


def is_text(part: Column) -> Column:
    return F.coalesce(part["kind"] == "text", F.lit(False))


def flattened(parts: Column) -> Column:
    """The parts as one template text: escaped texts and placeholders such as ``<|image|>``, in order.

    Neighbouring texts are joined before they are escaped, as a control string may begin in one and end in the next.
    """
    def placeholder(part: Column) -> Column:
        return F.concat(F.lit("<|"), F.regexp_replace(F.coalesce(part["kind"], F.lit("unknown")), r"\W", "_"), F.lit("|>"))

    def visit(seen: Column, part: Column) -> Column:
        text = F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(is_text(part), F.struct(seen["done"].alias("done"), text.alias("text"))).otherwise(
            F.struct(F.concat(seen["done"], escaped(seen["text"]), placeholder(part)).alias("done"), F.lit("").alias("text")))

    return F.aggregate(F.coalesce(parts, F.array().cast(PARTS)), F.struct(F.lit("").alias("done"), F.lit("").alias("text")), visit,
                       lambda seen: F.concat(seen["done"], escaped(seen["text"])))


def attachments(parts: Column) -> Column:
    """References of the parts that aren't text: ``part`` (its place), ``kind``, ``uri`` and ``tokens``."""
    numbered = F.transform(F.coalesce(parts, F.array().cast(PARTS)), lambda p, i: F.struct(
        i.alias("part"), p["kind"].alias("kind"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens"), is_text(p).alias("text")))
    return F.transform(F.filter(numbered, lambda p: ~p["text"]), lambda p: F.struct(p["part"], p["kind"], p["uri"], p["tokens"]))


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    Columns: ``conv_id``; ``formatted``, the training text; ``loss``, the stretches
    (``start`` from 0, ``length``, in characters) that the role ``learned`` wrote;
    ``attachments`` with the turn each belongs to; ``expanded_tokens``, their sum.

    Turns are ordered by ``turn``, then role and content, nulls first; repeated rows
    stay.  A null role is the empty role, null content is empty.  Rows without
    ``conv_id`` form one conversation.
    """
    content = flattened(F.col("parts"))
    role = F.coalesce("role", F.lit(""))
    lead = F.concat(F.lit(ROLE), escaped(role), F.lit(TEXT))
    pieces = turns.select("conv_id", "turn", role.alias("role"), lead.alias("lead"), content.alias("content"), attachments(F.col("parts")).alias("files"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.to_json("files"))
    size = F.length("lead") + F.length("content") + len(END)
    placed = pieces.withColumn("place", F.row_number().over(order)).withColumn("start", F.sum(size).over(
        order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len(END))
    turn = F.struct("place", F.concat("lead", "content", F.lit(END)).alias("text"), "start", F.length("content").cast("bigint").alias("length"),
                    (F.col("role") == learned).alias("learned"), "turn", "files")
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    files = F.flatten(F.transform("t", lambda t: F.transform(t["files"], lambda f: F.struct(
        t["turn"].alias("turn"), f["part"].alias("part"), f["kind"].alias("kind"), f["uri"].alias("uri"), f["tokens"].alias("tokens")))))
    return grouped.select(
        "conv_id", F.array_join(F.transform("t", lambda t: t["text"]), "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        files.alias("attachments")).withColumn(
        "expanded_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, f: n + f["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, unescaped, placeholders as written."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(ROLE) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, TEXT) + len(TEXT), F.lit(1 << 30))).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss mask, stretch after stretch."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text (``conv_id``, ``turn``, ``role``, ``text``) and
    summarise what the formatted texts say when read back."""
    made = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read, learned = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", "formatted", read.alias("turns"), learned.alias("learned")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
