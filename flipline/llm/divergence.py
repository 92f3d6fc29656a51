"""How far the sources of a language differ in their use of words, in exact integers.

Every source gives every term a smoothed share.  Two sources differ by the sum of
the differences of their shares.  Most terms are missing from most sources, so
the sum is first taken as if one of the two had none of them, which needs only
how often each share occurs; terms that both have then correct it.  For these
corrections the sources that have a term, in a fixed order, form a path in a
frequent-pattern tree.  Terms with the same beginning of a path share its nodes,
and each pair of a node and an ancestor is corrected once, times the terms below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flipline.llm.ragged import filled, starts_of, text_slices
from flipline.llm.terms import letter_runs
from flipline.sources.tables import materialize

#: Shares are counted in parts of this; each term of a source counts as so many occurrences more than it has.
UNIT, SMOOTHING = 1_000_000_000, 5
SLICE_BYTES = 4 << 20


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms))``, exact for any counts; null without terms."""
    wide = "decimal(20,0)"
    above = (count + SMOOTHING).cast(wide) * F.lit(UNIT).cast("decimal(10,0)")
    below = F.nullif((total + SMOOTHING * terms).cast(wide), F.lit(0).cast(wide))
    return F.call_function("div", above, below) + 1


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` in each ``lang`` and ``source``, and the number of documents (``docs``) that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words, which, starts = letter_runs(filled(part, "text"))
                if not words:
                    continue
                size = len(words)
                group = pa.StructArray.from_arrays([part.column(0), part.column(1)], ["lang", "source"])
                names = {name: i for i, name in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in group.to_pylist()))}
                of_row = np.array([names[g["lang"], g["source"]] for g in group.to_pylist()], np.int64)
                in_row, times = np.unique(np.repeat(np.arange(part.num_rows), np.diff(starts)) * size + which, return_counts=True)
                cells, back = np.unique(of_row[in_row // size] * size + in_row % size, return_inverse=True)
                n = np.zeros(len(cells), np.int64)
                np.add.at(n, back, times)
                langs, sources = zip(*names)
                at = pa.array(cells // size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs, pa.string()).take(at), pa.array(sources, pa.string()).take(at),
                     pa.array(words, pa.string()).take(pa.array(cells % size)), pa.array(n), pa.array(np.bincount(back))],
                    ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def tree_corrections(lang: np.ndarray, starts: np.ndarray, place: np.ndarray, p: np.ndarray, p0: np.ndarray):
    """Corrections of all pairs of sources that share a term: language, both places and the sum.

    Row i is a term: its path are the entries ``starts[i]`` to ``starts[i + 1]`` of ``place``,
    ``p`` and ``p0`` (the source, its share of the term and its share of a term it doesn't have).
    Rows are sorted by language and path, so that equal beginnings lie together.
    """
    lengths = np.diff(starts)
    row = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(place)) - starts[row]
    above = starts[np.maximum(row - 1, 0)] + depth  # the same depth in the row before
    shared = (row > 0) & (depth < lengths[np.maximum(row - 1, 0)])
    above = np.where(shared, above, 0)
    shared &= (lang[row] == lang[np.maximum(row - 1, 0)]) & (place == place[above]) & (p == p[above])
    broken = starts_of(~shared)  # once a path parts from the one before, the rest is new
    new = broken[1:] > broken[starts[row]]
    order = np.argsort(depth, kind="stable")
    node = np.empty(len(place), np.int64)
    node[order] = np.maximum.accumulate(np.where(new[order], np.arange(len(order)), 0))
    node[:] = order[node] if len(order) else node  # the entry where each node was made
    terms = np.bincount(node, minlength=len(place))
    parent = np.where(depth > 0, node[np.maximum(np.arange(len(place)) - 1, 0)], -1)
    below = np.flatnonzero(new & (depth > 0))
    ancestor = parent[below]
    found = []
    while len(below):
        a, b = ancestor, below
        both = np.abs(p[a] - p[b]) - np.abs(p[a] - p0[b]) - np.abs(p0[a] - p[b]) + np.abs(p0[a] - p0[b])
        keys, back = np.unique(np.stack([lang[row[b]], place[a], place[b]]), axis=1, return_inverse=True)
        sums = np.zeros(keys.shape[1], np.int64)
        np.add.at(sums, back.ravel(), both * terms[b])
        found.append((*keys, sums))
        ancestor = parent[ancestor]
        below, ancestor = below[ancestor >= 0], ancestor[ancestor >= 0]
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4


def pair_corrections(paths: DataFrame) -> DataFrame:
    """``value`` of :func:`tree_corrections` for each ``lang`` and pair of places ``a`` and ``b``, one row a tree.

    ``paths`` has ``lang`` and ``path``, an array of (place, p, p0) in order of place."""
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, path = batch.column(0).dictionary_encode(), batch.column(1)
            offsets = path.offsets.to_numpy().astype(np.int64)
            place, p, p0 = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in path.flatten().flatten())
            lang, a, b, value = tree_corrections(langs.indices.to_numpy().astype(np.int64), offsets - offsets[0], place, p, p0)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), *map(pa.array, (a, b, value))], ["lang", "a", "b", "value"])

    return paths.sortWithinPartitions("lang", "path").mapInArrow(correct, "lang string, a long, b long, value long")


def one_sided(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two places of a language: what the terms of ``a`` add to the sum if ``b`` has none of them.

    That is the sum of |p - x| - |p0 - x| over the shares p of a's terms, where x and p0 are
    the shares of a missing term in b and a.  Shares and x are put in one order, in which
    running sums give each x its sum; a source has few different shares.
    """
    shares = cells.groupBy("lang", "place", "p").agg(F.count("*").alias("m")).select(
        "lang", F.col("place").alias("a"), F.lit(None).cast("long").alias("b"), F.col("p").alias("at"), "m")
    ours, theirs = groups.select("lang", F.col("place").alias("a"), "p0"), groups.select("lang", F.col("place").alias("b"), F.col("p0").alias("at"))
    asked = ours.join(theirs, "lang").where("a != b")
    points = shares.withColumn("p0", F.lit(None).cast("long")).unionByName(asked.withColumn("m", F.lit(0).cast("long")))
    whole = Window.partitionBy("lang", "a")
    upto = whole.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    mass = F.col("m") * F.col("at")
    summed = points.select("*", F.sum("m").over(upto).alias("m_low"), F.sum(mass).over(upto).alias("s_low"),
                           F.sum("m").over(whole).alias("m_all"), F.sum(mass).over(whole).alias("s_all"))
    x = F.col("at")
    apart = x * F.col("m_low") - F.col("s_low") + (F.col("s_all") - F.col("s_low")) - x * (F.col("m_all") - F.col("m_low"))
    return summed.where("b is not null").select("lang", "a", "b", (apart - F.col("m_all") * F.abs(F.col("p0") - x)).alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Sources and terms by which each source of a language differs from the others.

    Terms are runs of letters that at least ``least_docs`` documents of the language have.
    A term's share in a source is that of :func:`share`.  For each ``lang`` and ``source``
    the rows of ``part`` ``pair`` name every other source as ``item``, with the summed
    difference of all shares as ``value``; those of ``term`` name up to ``top_terms`` terms
    that the source uses more than the whole language does, with the difference.  ``rank``
    orders them by value, then item.  Null texts, languages and sources count as empty ones;
    a source without terms still has its pairs.  No documents give no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    terms = materialize(terms.where(F.col("docs") >= least_docs).drop("docs"))
    cells = terms.select("lang", "term", "in_lang", F.inline("by_source"))
    totals = terms.groupBy("lang").agg(F.sum("in_lang").alias("lang_total"), F.count("*").alias("terms"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(totals, "lang", "left").fillna(
        0, ["total", "lang_total", "terms"])
    # Small sources come first in a path: their few different counts make many terms begin alike.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("total", "source")).cast("long")
    groups = materialize(groups.select("*", place.alias("place"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p0")))
    cells = materialize(cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", "p0", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q")))

    paths = cells.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "p0"))).alias("path")).select("lang", "path")
    left, right = groups.alias("l"), groups.alias("r")
    missing = left.join(right, F.col("l.lang") == F.col("r.lang")).where("l.place < r.place").select(
        "l.lang", F.col("l.place").alias("a"), F.col("r.place").alias("b"),
        F.coalesce(F.col("l.terms") * F.abs(F.col("l.p0") - F.col("r.p0")), F.lit(0)).alias("value"))
    parts = missing.unionByName(one_sided(cells, groups)).unionByName(pair_corrections(paths))
    apart = parts.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    both = apart.select("lang", "value", F.inline(F.array(F.struct(F.col("a").alias("place"), F.col("b").alias("other")),
                                                          F.struct(F.col("b").alias("place"), F.col("a").alias("other")))))
    names = groups.select("lang", "place", "source")
    pairs = both.join(names, ["lang", "place"]).join(names.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), ["lang", "other"])

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    marked = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return found.unionByName(marked.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top_terms))
