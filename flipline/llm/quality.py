"""Selecting documents that resemble a target, by importance resampling.

Two bag-of-n-grams models over hashed n-grams, one of the target texts and one of
all texts, give each document the logarithm of its likelihood ratio per n-gram.
Adding Gumbel noise to these weights and taking the k largest draws k documents
without replacement, in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipline.llm.ragged import filled, split_words, starts_of, take, text_slices
from flipline.operators.ordering import global_row_number
from flipline.sources.tables import materialize

BUCKETS = 1 << 15
#: A token that stands up to this many tokens earlier too counts as "repeats the n-th before".
LOOK_BACK = 8
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
#: Weights are per n-gram, so that length doesn't decide; this scales them against the noise.
SHARPNESS = 100.0
#: Bytes of text whose n-grams a task holds at a time.
SLICE_BYTES = 2 << 20
#: Most labelled documents that the target model is fitted to.
TARGET_DOCUMENTS = 20_000


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single tokens and token pairs of the texts, and where each text's start."""
    distinct, which, starts = split_words(texts)
    tokens = [TOKEN.findall(w.lower()) or [w] for w in distinct]
    hashed = np.fromiter((hash_text(t) for ts in tokens for t in ts), np.uint64)
    sizes = starts_of(np.fromiter(map(len, tokens), np.int64, len(tokens)))
    if not len(which):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    flat, ends = take(hashed, sizes, which)
    starts = ends[starts]
    place = np.arange(len(flat)) - np.repeat(starts[:-1], np.diff(starts))
    said = flat.copy()
    for back in range(LOOK_BACK, 0, -1):
        same = np.flatnonzero((flat[back:] == flat[:-back]) & (place[back:] >= back)) + back
        said[same] = back
    before = np.where(place > 0, np.append(np.uint64(0), said[:-1]), np.uint64(0))
    pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ said
    both = np.stack([said, pairs + np.uint64(77)], axis=1).ravel() * np.uint64(0xD6E8FEB86659FD93)
    return (both >> np.uint64(64 - 15)).astype(np.int64), starts * 2


def hash_text(token: str) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(token)


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of every bucket in all texts; the result has a fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                total += np.bincount(ngram_buckets(filled(part, "text"))[0], minlength=BUCKETS)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(BUCKETS)
    for bucket, n in rows:
        out[bucket] = n
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share in the target over its share in all texts, smoothed by the latter."""
    share = (raw + 1) / (raw.sum() + len(raw))
    return np.log((target + 1000 * share) / (target.sum() + 1000) / share)


def document_weights(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``weight``, the mean log ratio of the text's n-grams (0 without any)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                buckets, starts = ngram_buckets(filled(part, "text"))
                sums = np.append(0, np.cumsum(ratio[buckets]))[starts]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(np.diff(sums) / np.maximum(np.diff(starts), 1))],
                                                 ["doc_id", "text_hash", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(weigh, f"doc_id {kind}, text_hash long, weight double")


def resample(weights: DataFrame, k: int, seed: int = 11) -> DataFrame:
    """Mark the ``k`` rows drawn: adds ``gumbel_key``, ``draw`` (1 for the largest key) and ``kept``.

    The noise is a hash of id, text and ``seed``, so a task that runs again draws the same.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weights.withColumn("gumbel_key", SHARPNESS * F.col("weight") - F.log(-F.log(uniform)))
    order = [F.desc("gumbel_key"), F.col("doc_id"), F.col("text_hash")]
    return global_row_number(keyed, order, "draw").withColumn("kept", F.col("draw") <= k)


def select_quality(docs: DataFrame, labels: DataFrame, recall: float = 0.995) -> DataFrame:
    """Draw the documents that resemble those labelled ``quality`` 1.

    Columns: ``doc_id``, ``text_hash``, ``weight``, ``gumbel_key``, ``draw``, ``kept``.
    The target model is fitted to half of the labelled target documents.  As many
    rows are drawn as have a weight that ``recall`` of the other half reach, so clean
    documents stay.  A null or empty text has weight 0, that of a text as common in
    the target as anywhere.  Without labelled target documents, every row is kept.
    """
    chosen = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    fitted = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    sample = F.broadcast(chosen.where(fitted).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS))
    ratio = log_ratio(ngram_counts(docs.join(sample, "doc_id", "left_semi")), ngram_counts(docs))
    weights = materialize(document_weights(docs, ratio))
    floor = weights.join(chosen.where(~fitted), "doc_id", "left_semi").agg(F.percentile_approx("weight", 1 - recall, 10_000)).first()[0]
    k = weights.where(F.col("weight") >= F.lit(floor)).count() if floor is not None else weights.count()
    return resample(weights, k)


def keep_quality(docs: DataFrame, labels: DataFrame, recall: float = 0.995) -> DataFrame:
    """``docs`` without the rows that :func:`select_quality` leaves out, all columns kept."""
    left = select_quality(docs, labels, recall).where(~F.col("kept")).select("doc_id", "text_hash")
    same = docs["doc_id"].eqNullSafe(left["doc_id"]) & (F.xxhash64(docs["text"]) == left["text_hash"])
    return docs.join(left, same, "left_anti")
