"""Groups of documents whose sets of word n-grams are nearly the same.

Two sets link when their Jaccard similarity reaches a threshold.  The join is
exact, and no step compares all pairs of a group:

* Equal sets are one set from the start.
* Shingles have one order, the rarest first.  Two linked sets share one of their first
  shingles, and the place of the first one they share bounds their overlap from above: what
  stands before it is in one set only.  So each of those shingles carries the largest
  set that it can still lead to.
* Around a shared shingle, every set is first compared with the next one in size and
  with the one that has the fewest rarer shingles: edited copies differ from each other
  more than from their original.  That connects most groups of copies.
* What is left are tiles: the sets of one group so far in one band of sizes, around a shingle.
  Only tiles of different groups whose bounds meet are compared, set by set.
* A comparison starts with bitmaps of hashed shingles: every bit in which they
  differ is a shingle that only one set has, which bounds the overlap from above.
  The sorted shingles themselves are intersected only where the bound allows a link.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flipline.llm.components import connected_components
from flipline.llm.ragged import filled, split_words, text_slices
from flipline.sources.tables import materialize

#: Words in a shingle, and the least similarity of linked sets in hundredths.
SHINGLE, SIMILARITY = 5, 80
#: Bytes of text whose shingles a task holds at a time.
SLICE_BYTES = 2 << 20
#: Counters for the rarity of shingles.  Many shingles share one, but those of a large group of copies stand out at any size.
COUNTERS, COUNTER_BLOCKS = 1 << 22, 64
#: Sets around a frequent shingle that are looked at together; more of them are dealt over several tasks.
SETS_AT_ONCE = 10_000
#: 64-bit words of a set's bitmap, and of the filter that says which sets a pass has to return.
BITMAP_WORDS, FILTER_WORDS = 16, 1 << 18


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text: of ``SHINGLE`` words each, or of all words if there are fewer."""
    import xxhash
    distinct, which, starts = split_words(pc.ascii_lower(texts))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    words = hashed[which] if len(which) else np.zeros(0, np.uint64)
    rolled = words[:max(0, len(words) - SHINGLE + 1)].copy()
    for k in range(1, SHINGLE):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - SHINGLE + 1 + k]
    rolled, out = mixed(rolled), []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(rolled[a:b - SHINGLE + 1]))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(words[a:b].tobytes())] if b > a else [], np.uint64))
    return out


def set_id(shingles: np.ndarray) -> int | None:
    """A number for the set, the same for equal sets; None for the empty one."""
    import xxhash
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def bitmaps(sets: list[np.ndarray]) -> pa.Array:
    """The bitmap of each set: the bits that its hashed shingles fall on."""
    bits = np.zeros((len(sets), BITMAP_WORDS * 64), np.uint8)
    for row, s in zip(bits, sets):
        row[(s % np.uint64(BITMAP_WORDS * 64)).astype(np.int64)] = 1
    return pa.array(list(np.packbits(bits, axis=1).view(np.int64)), pa.list_(pa.int64()))


def described_sets(docs: DataFrame) -> DataFrame:
    """A row for every document (``doc_id``, ``set_id``, ``n``, ``bitmap``), and rows with shingle counts (``block``, ``counts``)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["doc_id", "set_id", "n", "bitmap", "block", "counts"], np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(filled(part, "text"))
                np.add.at(counts, counter(np.concatenate(sets)), np.uint32(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(set_id, sets), pa.int64()), pa.array(map(len, sets), pa.int64()), bitmaps(sets),
                                                  pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names)
        none = pa.nulls(COUNTER_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(COUNTER_BLOCKS, pa.list_(pa.int64())), pa.array(range(COUNTER_BLOCKS), pa.int32()),
             pa.array([zlib.compress(c.tobytes(), 1) for c in np.split(counts, COUNTER_BLOCKS)], pa.binary())], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        describe, "doc_id long, set_id long, n long, bitmap array<bigint>, block int, counts binary")


def counter(shingles: np.ndarray) -> np.ndarray:
    """The counter that a shingle shares with some others."""
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def shingle_frequency(counted: DataFrame) -> np.ndarray:
    """Sum the counters of all tasks; the result has a fixed size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(zlib.decompress(counts), np.uint32)
                sums[block] = sums[block] + own if block in sums else own
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["block", "counts"])

    blocks = counted.select("block", "counts").repartition("block").mapInArrow(add, "block int, counts binary").toArrow().to_pylist()
    out = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), np.uint32)
    for row in blocks:
        out[row["block"]] = np.frombuffer(row["counts"], np.uint32)
    return np.minimum(out.ravel(), (1 << 24) - 1)


def largest_partner(n: np.ndarray | int, place: np.ndarray) -> np.ndarray:
    """Size of the largest set that can link with one of ``n`` shingles if the first they share stands at ``place`` (from 0)."""
    return (100 + SIMILARITY) * (n - place) // SIMILARITY - n


def rare_shingles(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """The rarest shingles of every set, as many as a linked set must share one of: ``shingle``, ``part``, ``set_id``, ``n``, ``reach``.

    ``reach`` is the size of the largest set it can link with if this is the first shingle
    they share, rounded up.  ``part`` is 0, or deals out the sets around a shingle of a very large group.
    The rows are dealt by ``shingle`` and ``part``; on the way a shingle and its reach, in
    hundredths of ``n``, share one number, which halves what is shuffled."""
    usual, at_once = 2 * int(frequency.mean()), SETS_AT_ONCE

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                columns: list[list[np.ndarray]] = [[], [], [], []]
                for shingles in shingle_sets(filled(part, "text")):
                    own, n = set_id(shingles), len(shingles)
                    if own is None or own in done:
                        continue
                    done.add(own)
                    size = n - -(-SIMILARITY * n // 100) + 1
                    often = frequency[counter(shingles)].astype(np.int64)
                    order = often.astype(np.uint64) << np.uint64(40) | shingles >> np.uint64(24)
                    first = np.flatnonzero(order <= np.partition(order, size - 1)[size - 1])
                    place = np.searchsorted(np.sort(order[first]), order[first])  # equal ones take the first place
                    parts = 1 + np.maximum(often[first] - usual, 0) // at_once
                    reach = -(-100 * largest_partner(n, place) // n).astype(np.uint64)
                    key = shingles[first] & ~np.uint64(255) | reach
                    for column, values in zip(columns, (key.view(np.int64), np.where(parts > 1, 1 + own % parts, 0), np.full(len(first), own), np.full(len(first), n))):
                        column.append(values)
                if columns[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(t)) for c, t in zip(columns, ("i8", "i4", "i8", "i4"))],
                                                     ["key", "part", "set_id", "n"])

    shingle = F.shiftright("key", 8)
    return docs.select("text").mapInArrow(rarest, "key long, part int, set_id long, n int").repartition(shingle, "part").select(
        shingle.alias("shingle"), "part", "set_id", "n", F.ceil(F.col("n") * F.col("key").bitwiseAND(255) / 100).cast("int").alias("reach"))


def bit_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with the hashed values of ``column`` set; once it is full it lets everything pass."""
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS * 64))
    words = ids.select(place.alias("p")).groupBy((F.col("p") / 64).cast("int").alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_WORDS, np.uint64)
    out[words.column("w").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def set_texts(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """The texts of the documents ``holders`` (``doc_id``), compressed: ``set_id``, ``size`` in bytes and ``packed``.

    A text takes a third of the space of its shingles.  A few other texts may come
    along, and a set may come twice; neither changes which pairs are linked."""
    wanted = bit_filter(holders, "doc_id")
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(FILTER_WORDS * 64)).alias("p")  # as in holders

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            chosen = batch.filter(pa.array(wanted[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1) == 1))
            for part in text_slices(chosen, "text", SLICE_BYTES):
                texts = filled(part, "text")
                raw = [t.as_buffer() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_id, shingle_sets(texts)), pa.int64()), pa.array([t.size for t in raw], pa.int64()),
                     pa.array([pa.compress(t, "zstd", asbytes=True) for t in raw], pa.binary())], ["set_id", "size", "packed"])

    return docs.where("doc_id is not null").select(place, "text").mapInArrow(
        describe, "set_id long, size long, packed binary").where("set_id is not null")


def shingles_of_packed(sizes: list[int], packed: pa.Array) -> list[np.ndarray]:
    """The shingle sets of compressed texts."""
    return shingle_sets(pa.array([pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) if n else b"" for n, t in zip(sizes, packed)], pa.binary()).cast(pa.string()))


def linked(pairs: DataFrame, docs: DataFrame, holders: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough.

    ``holders`` has for each set a document (``doc_id``) to read it from, its size ``n`` and ``bitmap``."""
    def side(name: str) -> DataFrame:
        return holders.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bitmap").alias(f"bitmap_{name}"))

    together = F.col("n_a") + F.col("n_b")
    apart = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    # With an overlap of at most (together - apart) / 2, similarity = overlap / (together - overlap).
    possible = (100 + SIMILARITY) * (together - apart) >= 2 * SIMILARITY * together
    near = materialize(pairs.join(side("a"), "a").join(side("b"), "b").where(
        similar_size(F.col("n_a"), F.col("n_b")) & possible).select("a", "b").distinct())
    compared = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(holders, "set_id").select("doc_id")
    texts = materialize(set_texts(docs, compared))

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, keep = np.cumsum(batch.column(2).to_numpy() + batch.column(4).to_numpy()), []
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1):
                part = batch.slice(rows[0] if len(rows) else 0, len(rows))
                sides = [shingles_of_packed(part.column(k).to_pylist(), part.column(k + 1)) for k in (2, 4)]
                for x, y in zip(*sides):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    overlap = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * overlap >= SIMILARITY * (len(both) - overlap))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return near.join(texts.toDF("a", "size_a", "packed_a"), "a").join(texts.toDF("b", "size_b", "packed_b"), "b").select(
        "a", "b", "size_a", "packed_a", "size_b", "packed_b").mapInArrow(intersect, "a long, b long")


def similar_size(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)


def first_comparisons(rare: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shingles that several sets share, and the pairs of sets (``a``, ``b``) to compare first around them."""
    around = Window.partitionBy("shingle", "part").orderBy("n", "set_id")
    whole = Window.partitionBy("shingle", "part")
    neighbours = rare.withColumn("own", F.struct(F.col("reach") - F.col("n"), "set_id", "n", "reach")).select(
        "*", F.lag("own").over(around).alias("before"), F.lead("set_id").over(around).alias("after"), F.max("own").over(whole).alias("centre"))
    shared = materialize(neighbours.where("before.set_id <> set_id or after <> set_id or part > 0").select(
        "shingle", "part", "set_id", "n", "reach", F.array("before", "centre").alias("others")))
    # The parts of a large group meet in their centres.
    centres = shared.where("part > 0").select("shingle", F.col("others")[1].alias("c")).distinct()
    best = centres.groupBy("shingle").agg(F.max("c").alias("o"))
    pairs = shared.select("set_id", "n", "reach", F.explode("others").alias("o")).select("set_id", "n", "reach", "o.set_id", "o.n", "o.reach").toDF(
        "x", "n_x", "reach_x", "y", "n_y", "reach_y").union(centres.join(best, "shingle").select(
            "c.set_id", "c.n", "c.reach", "o.set_id", "o.n", "o.reach"))
    return shared.select("shingle", "set_id", "n", "reach"), pairs.where("x <> y and n_x <= reach_y and n_y <= reach_x").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def comparisons_between_groups(placed: DataFrame) -> DataFrame:
    """Pairs of sets (``a``, ``b``) of different groups that may link, given ``shingle``, ``set_id``, ``n``, ``reach`` and ``root``.

    The smaller set of a pair reaches at least its own size, which leaves few tiles on that side."""
    several = placed.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("shingle")
    band = F.floor(F.log("n") / F.log(F.lit(100 / SIMILARITY)) + 1e-9).alias("band")
    rows = materialize(placed.join(several, "shingle").select("*", band))

    def tiles(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("shingle", "root", "band").agg(F.min("n").alias(f"least_{name}"), F.max("reach").alias(f"most_{name}")).withColumnsRenamed(
            {"root": f"root_{name}", "band": f"band_{name}"})

    def members(side: DataFrame, name: str) -> DataFrame:
        return side.select("shingle", F.col("root").alias(f"root_{name}"), F.col("band").alias(f"band_{name}"), F.col("set_id").alias(name),
                           F.col("n").alias(f"n_{name}"), F.col("reach").alias(f"reach_{name}"))

    smaller = rows.where("reach >= n")
    meeting = tiles(smaller, "a").withColumn("band_b", F.explode(F.array("band_a", F.col("band_a") + 1))).join(
        tiles(rows, "b"), ["shingle", "band_b"]).where("root_a <> root_b and least_a <= most_b and least_b <= most_a")
    return meeting.join(members(smaller, "a"), ["shingle", "root_a", "band_a"]).where("n_a <= most_b and least_b <= reach_a").join(
        members(rows, "b"), ["shingle", "root_b", "band_b"]).where("n_a <= n_b and n_b <= reach_a and n_a <= reach_b").select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with, directly or through others.

    Documents without words are linked with nothing.  A row without ``doc_id``
    has no ``component_id`` and links nothing.  Repeated rows stay repeated.
    """
    described = materialize(described_sets(docs))
    rows = described.where("block is null").select("doc_id", "set_id", "n")
    frequency = shingle_frequency(described.where("block is not null"))

    holders = materialize(described.where("doc_id is not null and set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")))
    shared, first = first_comparisons(rare_shingles(docs.where("doc_id is not null"), frequency))
    grouped = materialize(connected_components(linked(first, docs, holders))).withColumnRenamed("node", "set_id")

    root = F.coalesce("root", "set_id").alias("root")
    rest = comparisons_between_groups(shared.join(grouped, "set_id", "left").select("shingle", "set_id", "n", "reach", root))

    def group(name: str) -> DataFrame:
        return grouped.toDF(name, f"root_{name}")

    bridges = linked(rest, docs, holders).join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    bridged = connected_components(bridges).select(F.col("node").alias("root"), F.col("root").alias("top"))

    of_set = holders.join(grouped, "set_id", "left").select("set_id", "doc_id", root).join(
        bridged, "root", "left").select("set_id", "doc_id", F.coalesce("top", "root").alias("top"))
    smallest = of_set.groupBy("top").agg(F.min("doc_id").alias("component_id"))
    named = of_set.select("set_id", "top").join(smallest, "top").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest id; all columns kept.

    Rows count as one if id and text are equal, so one of them stays.  Different texts with
    the same id are judged apart.  A row without an id stays only if no other of its group has one.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed.select(F.col("__key").alias("doc_id"), "text")).select(F.col("doc_id").alias("__key"), "component_id").distinct()
    kept = keyed.select("__key", "doc_id").distinct().join(groups, "__key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "__key")).alias("first")).select("first.__key")
    place = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.join(kept, "__key", "left_semi").withColumn("__place", place).where("__place = 1").select(*docs.columns)
