"""Listings for source items without a usable UPC, found by their names.

A name and the title most like it share some set of words.  Of all titles that hold
that set, the shortest fits best, so one title for each set of words will do: every
name looks up its own parts and is never compared with all titles that share a word.
Long names and titles have too many parts and meet by a few of their rarest words instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipline.functions.text import clean_upc
from flipline.operators.matching import words
from flipline.operators.merge import left_join_skipping_null_keys
from flipline.operators.ordering import global_row_number
from flipline.sources.tables import materialize

#: Sets of up to so many words are taken apart; one of 14 words has 9,908 parts of half its words or more.
SHORT = 14
#: For pairs whose longer set has more than so many words, up to so many: how many rare words they meet by.
LONG = ((SHORT, 20, 5), (20, 40, 3), (40, 1 << 30, 2))
#: A title's size and number in one whole number, which sorts by size first.
NUMBERS = 1 << 40


def parts(sets: DataFrame) -> DataFrame:
    """``part`` and its number of words ``shared`` for each choice of at least half the ``words`` of each short set.

    Sets with a score of 0.5 or more have at least half of either's words in common.
    """
    size = F.size("words")
    last = F.pow(F.lit(2), F.least(size, F.lit(SHORT))).cast("int") - 1
    choices = F.filter(F.sequence(F.lit(1), last), lambda c: 2 * F.bit_count(c) >= size)
    chosen = F.filter("words", lambda w, i: F.getbit("choice", i) == 1)
    return sets.where(size <= SHORT).withColumn("choice", F.explode(choices)).select(
        *[c for c in sets.columns if c != "words"], size.alias("size"), F.bit_count("choice").alias("shared"), F.array_join(chosen, " ").alias("part"))


def rare_words(sets: DataFrame, counts: DataFrame, over: int, up_to: int, together: int) -> DataFrame:
    """Each set with every choice of ``together`` words (``part``) from those it must share with a set at least half alike.

    Holds for pairs whose longer set has more than ``over`` words, up to ``up_to``.  Words go from the rarest to the
    most frequent: of n words in common, the first few stand before the last n - ``together`` of either set.
    """
    size = F.size("words")
    able = sets.where((2 * size > over) & (size <= up_to))
    counted = able.select("number", F.explode("words").alias("word")).join(counts, "word", "left")
    ordered = counted.groupBy("number").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))["word"].alias("first"))
    common = F.when(size > over, F.ceil(size / 2)).otherwise(F.ceil((size + over + 1) / 3)).cast("int")
    rows = able.join(ordered, "number").select(
        "number", "words", F.slice("first", 1, size - common + together).alias("first"), F.lit(0).alias("at"), F.array().cast("array<string>").alias("part"))
    for _ in range(together):
        rows = rows.select("*", F.posexplode(F.slice("first", F.col("at") + 1, F.size("first"))).alias("i", "word")).select(
            "number", "words", "first", (F.col("at") + F.col("i") + 1).alias("at"), F.array_append("part", F.col("word")).alias("part"))
    return rows.select("number", "words", F.array_join("part", " ").alias("part"))


def score(shared: Column, size: Column, t_size: Column) -> Column:
    """The part of all words of two sets that both have."""
    return shared / (size + t_size - shared)


def most_alike(names: DataFrame, titles: DataFrame) -> DataFrame:
    """For each ``number`` of ``names`` the ``title`` (its number) with the highest ``score``, the smallest number of equals.

    Both have a ``number`` and distinct, sorted ``words``.  Names without a score of 0.5 or more are left out.
    """
    # Parts are many times larger than the sets, by whose size Spark would choose to broadcast them: merge.
    shortest = parts(titles).groupBy("part").agg(F.min(F.col("size") * F.lit(NUMBERS) + F.col("number")).alias("t"))
    t_size = F.floor(F.col("t") / NUMBERS)
    found = parts(names).join(shortest.hint("merge"), "part").select(
        "number", score(F.col("shared"), F.col("size"), t_size).alias("score"), (F.col("t") % NUMBERS).alias("title"))
    counts = titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    for over, up_to, together in LONG:
        held = rare_words(titles, counts, over, up_to, together).withColumnsRenamed({"number": "title", "words": "t_words"})
        # Only pairs with a set beyond the limit meet here: a short name looks for long titles, a long one for both.
        kinds = F.when(F.size("words") > over, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
        asked = rare_words(names, counts, over, up_to, together).withColumn("long", F.explode(kinds))
        met = asked.join(held.withColumn("long", F.size("t_words") > over).hint("merge"), ["part", "long"])
        shared = F.size(F.array_intersect("words", "t_words"))
        found = found.unionByName(met.select("number", score(shared, F.size("words"), F.size("t_words")).alias("score"), "title"))
    best = found.where("score >= 0.5").groupBy("number").agg(F.min(F.struct((-F.col("score")).alias("minus"), "title")).alias("b"))
    return best.select("number", "b.title", (-F.col("b.minus")).alias("score"))


def match_by_title(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """``wm_id``, ``name``, ``asin``, ``az_name`` and ``score``: the listing whose title is most like the name of each open item.

    Open items have a name, no UPC to match by and no listing yet.  The score is the part of all words of name
    and title that both have; of equal scores the smallest ASIN wins.  An item without a score of 0.5 or more
    stays open: its ASIN, title and score are null.  Equal sets of words are compared once,
    however many items or listings have them.
    """
    listed = listings.where(F.col("wm_id").isNotNull()).select("wm_id")
    items = catalog.where(F.col("name").isNotNull() & clean_upc(F.col("upc")).isNull()).join(listed, "wm_id", "left_anti").select(
        "wm_id", "name", F.array_sort(words(F.col("name"))).alias("words"))
    items = materialize(items.withColumn("words", F.when(F.size("words") > 0, F.col("words"))))
    names = materialize(items.where("words is not null").select("words").distinct().withColumn("number", F.monotonically_increasing_id()))
    titles = listings.where(F.col("asin").isNotNull()).select("asin", "az_name", F.array_sort(words(F.col("az_name"))).alias("words")).where(
        F.size("words") > 0).groupBy("words").agg(F.min(F.struct("asin", "az_name")).alias("listing"))
    titles = global_row_number(titles, [F.col("listing")], "number")
    best = most_alike(names, titles.select("number", "words")).join(names, "number").join(
        titles.select(F.col("number").alias("title"), "listing"), "title").select(F.col("words").alias("__words"), "listing", "score")
    return left_join_skipping_null_keys(items, best, F.col("words"), "__words").select("wm_id", "name", "listing.asin", "listing.az_name", "score")
