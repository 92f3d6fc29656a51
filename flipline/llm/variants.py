"""Groups spelling variants: words one edit apart, the rarer led back to the more frequent.

Letters are hashed to a few symbols.  Each reduced word is looked up among the
reduced words of the vocabulary together with its whole one-edit neighbourhood,
which is short because it has few symbols to insert.  Words one edit apart always
meet this way; the pairs that meet only by the reduction are sorted out on the
words themselves.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.llm.ragged import filled, starts_of, text_slices
from flipline.llm.terms import letter_runs
from flipline.sources.tables import materialize

#: Symbols that letters are hashed to.  More of them make longer neighbourhoods, fewer more chance meetings.
SYMBOLS = 5
#: The hash is (code point * SPREAD % PRIME) % SYMBOLS: the frequent Latin letters fall evenly on the symbols.
SPREAD, PRIME = 203, 257
#: Base of the rolling code of a reduced word, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: One in so many occurrences of a word loses a letter, which stands for slips of the pen.
SLIP_EVERY = 97
#: Letters of words whose neighbourhoods are made at a time; a longer word is taken on its own.
LETTERS_AT_ONCE = 100_000
#: Words up to this length go along with their neighbourhood; of longer ones only ids do.
CARRIED_LETTERS = 48
#: Bytes of text whose words are counted at a time, and of words whose checksums are derived in bulk.
SLICE_BYTES, SHORT = 4 << 20, 64


def _after_prefix(doc_ids: list, short: int = SHORT) -> np.ndarray:
    """For each document and word length in bytes, what turns a word's CRC-32 into that of ``<doc_id>:<word>``.

    The checksum is linear: a prefix adds a term that depends only on the length of what follows.
    """
    zeros = bytes(short)
    alone = [zlib.crc32(zeros[:n]) for n in range(short)]
    return np.array([[zlib.crc32(zeros[:n], start) ^ alone[n] for n in range(short)]
                     for start in (zlib.crc32(f"{i}:".encode()) for i in doc_ids)], np.uint32)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all texts: runs of Latin letters with A-Z lower-cased, after the slips.

    Where the CRC-32 of ``<doc_id>:<word>`` is a multiple of :data:`SLIP_EVERY`, the
    word loses the letter at that number modulo its length, in the whole document.
    Rows without an id have no slips.  A null text has no words; repeated rows count each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words, which, starts = letter_runs(filled(part, "text"), latin=True)
                if not words:
                    continue
                spelled = [w.encode() for w in words]
                crcs = np.fromiter(map(zlib.crc32, spelled), np.uint32, len(words))
                sizes = np.fromiter(map(len, spelled), np.int64, len(words))
                ids = part.column(0).to_pylist()
                owner = np.repeat(np.arange(len(ids)), np.diff(starts))
                sums = crcs[which] ^ _after_prefix(ids)[owner, np.minimum(sizes[which], SHORT - 1)]
                for at in np.flatnonzero(sizes[which] >= SHORT).tolist():
                    sums[at] = zlib.crc32(f"{ids[owner[at]]}:".encode() + spelled[which[at]])
                has_id = np.array([i is not None for i in ids])
                slips = np.flatnonzero((sums % SLIP_EVERY == 0) & has_id[owner])
                counts = np.bincount(which, minlength=len(words)) - np.bincount(which[slips], minlength=len(words))
                changed: Counter[str] = Counter()
                for word, total in zip(which[slips].tolist(), sums[slips].tolist()):
                    at = total % len(words[word])
                    changed[words[word][:at] + words[word][at + 1:]] += 1
                there = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[i] for i in there.tolist()] + list(changed), pa.string()),
                     pa.array(counts[there].tolist() + list(changed.values()), pa.int64())], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's symbol, from 1, of all words in a row, and where each word starts."""
    text = "".join(words.to_pylist())
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words.to_pylist()), np.int64, len(words))
    return points % PRIME * SPREAD % PRIME % SYMBOLS + 1, starts_of(lengths)


def reduced_codes(words: pa.Array, edits: bool) -> tuple[np.ndarray, np.ndarray]:
    """Codes of reduced words and the index of the word each belongs to.

    Without ``edits`` one code a word; with them also those of its reduced form after every
    deletion, replacement and insertion of one symbol, each once.
    """
    s, starts = symbols(words)
    lengths = np.diff(starts)
    n, owner = len(s), np.repeat(np.arange(len(lengths)), lengths)
    powers = np.ones(int(lengths.max(initial=0)) + 2, np.uint64)
    np.multiply.accumulate(np.full(len(powers) - 1, BASE, np.uint64), out=powers[1:])
    place = np.arange(n) - starts[owner]
    power, s = powers[place], s.astype(np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(s * power, out=sums[1:])
    before, code = sums[:-1] - sums[starts[owner]], sums[starts[1:]] - sums[starts[:-1]]
    if not edits:
        return code, np.arange(len(lengths))
    after = code[owner] - before  # this letter and all behind it
    following = np.zeros(n, np.uint64)
    following[:-1] = s[1:]
    following[starts[1:][lengths > 0] - 1] = 0
    # Within a run of one symbol every deletion, and every insertion of it, gives the same word: take the last.
    last = s != following
    found = [(code, np.arange(len(lengths))),
             ((before + (after - s * power) * np.uint64(INVERSE))[last], owner[last])]
    for x in range(1, SYMBOLS + 1):
        other = s != x
        found.append(((code[owner] + (np.uint64(x) - s) * power)[other], owner[other]))
        found.append(((before + np.uint64(x) * power + after * np.uint64(BASE))[other], owner[other]))
        found.append((code + np.uint64(x) * powers[lengths], np.arange(len(lengths))))
    return np.concatenate([c for c, _ in found]), np.concatenate([o for _, o in found])


def _coded(words: DataFrame, edits: bool) -> DataFrame:
    """All columns of ``words`` for the ``code`` of each reduced word, or for each of its neighbourhood."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "word", LETTERS_AT_ONCE):
                codes, owner = reduced_codes(part.column(part.schema.get_field_index("word")), edits)
                rows = part.drop_columns(dropped).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *rows.columns], ["code", *rows.schema.names])

    dropped = [] if "key" not in words.columns else ["word"]
    kept = [f for f in words.schema.fields if f.name not in dropped]
    return words.mapInArrow(code, ", ".join(["code long", *(f"{f.name} {f.dataType.simpleString()}" for f in kept)]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word`` with ``near`` and ``near_n`` for every other word one inserted, deleted or replaced letter away.

    ``vocabulary`` has distinct ``word``s with ``n``.  Long words have long neighbourhoods,
    so there a checksum of the word stands for it until the pairs are known.
    """
    # Neighbourhoods are many times larger than the vocabulary, by whose size Spark would choose to broadcast them: merge.
    length = F.length("word")
    short = vocabulary.where(length <= CARRIED_LETTERS)
    met = _coded(short.select("word"), edits=True).join(
        _coded(short.select("word", "n"), edits=False).withColumnsRenamed({"word": "near", "n": "near_n"}).hint("merge"), "code")
    # A pair with one word on either side of the limit, or with both beyond it, is found here.
    long = vocabulary.where(length >= CARRIED_LETTERS).select(F.xxhash64("word").alias("key"), "word", "n")
    keys = _coded(long.select("key", "word"), edits=True).join(
        _coded(long.select("key", "word"), edits=False).withColumnRenamed("key", "near_key").hint("merge"), "code").select("key", "near_key").distinct()
    beyond = keys.join(long.select("key", "word"), "key").join(
        long.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n")), "near_key").where(
        F.greatest(F.length("word"), F.length("near")) > CARRIED_LETTERS)
    columns = ["word", "near", "near_n"]
    return met.select(*columns).unionByName(beyond.select(*columns)).where(F.levenshtein("word", "near", 1) == 1)


def follow(links: DataFrame) -> DataFrame:
    """The end of each chain: ``links`` has distinct ``word``s, each with the ``form`` it leads to, and no loops.

    Each round doubles how far a link reaches, so a chain of k links takes log2(k) rounds.
    """
    links = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(links.join(onward, "root", "left"))
        if longer.where("further is not null").isEmpty():
            return links
        links = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """The words of all texts with the more frequent word that each may be a variant of.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit away), ``form`` and
    ``form_n`` (the most frequent of those if it occurs at least ``factor`` times as often,
    of equals the first in code-point order, else null) and ``root`` (the end of the chain of
    forms, the word itself if it has none).  Words have at least ``least_letters`` letters
    and ``least_count`` occurrences.  No documents give no rows.
    """
    counted = count_words(docs)
    vocabulary = materialize(counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    leads = -F.col("best.minus") >= factor * F.col("n")
    judged = materialize(vocabulary.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.minus")).alias("form_n")))
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
