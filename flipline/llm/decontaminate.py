"""Finding benchmark passages in documents, with DataFrame functions only.

An item's text is cut into windows of ``window`` consecutive words (one shorter
window if it has fewer), and a document is searched for whole occurrences of
them.  An occurrence holds all words of its window, so it also holds the rarest
one: windows are joined to documents by that word alone, at the one place that
the word's offset allows, and only then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipline.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words once A-Z are lower case: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most bytes of window text that one broadcast carries; more windows go in several.
BROADCAST_BYTES = 32 << 20


def words(text: Column) -> Column:
    """Lower-case words of a text; null has none."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of every item: ``item_id``, ``window`` (array of words)."""
    cut = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return cut.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window")).distinct()


def in_broadcasts(df: DataFrame, key: str, size: Column) -> list[DataFrame]:
    """``df`` in parts of a bounded size, each to be broadcast: one part unless it is large."""
    total = df.agg(F.sum(size)).first()[0] or 0
    parts = -(-total // BROADCAST_BYTES) or 1
    return [F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i) if parts > 1 else df) for i in range(parts)]


def union(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first


def keyed_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows with their rarest word in ``docs`` as ``key`` and its 0-based place as ``at``."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    spoken = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counts = union([spoken.join(part, "word").groupBy("word").count()
                    for part in in_broadcasts(vocabulary, "word", F.length("word") + 16)])
    placed = windows.select("item_id", "window", F.posexplode("window").alias("at", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "word", "at"))
    return placed.groupBy("item_id", "window").agg(rarest.alias("r")).select("item_id", "window", F.col("r.word").alias("key"), F.col("r.at").alias("at"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Each document's overlap with the benchmark items.

    Columns: ``doc_id``; ``n_words``; ``n_hit``, words inside any occurrence of a
    window; ``n_items``, items with an occurring window; ``items``, their sorted
    ids as strings; ``contaminated``, whether at least one word in ``one_in`` is hit.

    A null or empty text has no words and is clean.  Repeated rows (same id and
    text) give one row; rows that share only the id give one each.  Items without
    words match nothing, an item without id is hit but not listed.
    """
    windows = materialize(keyed_windows(docs, materialize(item_windows(benchmark, window))))
    # Every text ends with an empty word, which no window holds: it meets only the
    # closing row, so that a document without any hit keeps its row too.
    closing = windows.sparkSession.range(1).select(
        F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id"),
        F.lit(None).cast("array<string>").alias("window"), F.lit("").alias("key"), F.lit(0).alias("at"))
    spread = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words")).select(
        "*", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("place", "key"))
    length = F.size("window")
    start = F.col("place") - F.col("at")
    occurs = (start >= 0) & (start + length <= F.size("words")) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    sized = F.length(F.concat_ws(" ", "window")) + 16 * F.greatest(length, F.lit(1))
    found = union([spread.join(part, "key").where((F.col("key") == "") | occurs).select(
        "doc_id", "text_hash", F.size("words").alias("n_words"), "item_id",
        F.when(F.col("key") != "", F.struct(start.alias("a"), (start + length).alias("b"))).alias("span"))
        for part in in_broadcasts(windows.unionByName(closing), "key", sized)])
    per_doc = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda seen, x: F.struct((seen.hit + F.greatest(x.b - F.greatest(x.a, seen.end), F.lit(0))).alias("hit"),
                                 F.greatest(x.b, seen.end).alias("end")), lambda seen: seen.hit.cast("long"))
    return per_doc.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` without the contaminated ones, all columns kept; rows without an id stay."""
    found = benchmark_overlap(docs, benchmark, window, one_in).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")
