"""Token ids in a compact binary format, in document order.

Texts are encoded by a tokenizer that drops white space, so the ids of a text
are those of its space-separated words: each distinct word is encoded once and
its ids are copied to every place where it stands.

Format: a folder of Parquet files whose rows are packs, in ascending order of
``(shard, pack)``.  A pack holds whole documents: their ids ``doc_ids``, the end
of each one's ids ``doc_ends``, and ``payload``, in which every id takes the
fewest bits that hold the vocabulary.  The payload is cut into blocks of
``BLOCK`` ids; as the width is fixed, block ``b`` starts at byte
``b * BLOCK * bits / 8``, so any run of ids is read without what precedes it.
Spark commits the files, so a lost executor or a repeated task leaves no traces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flipline.llm.ragged import filled, starts_of, take, text_slices

#: Ids in a block; a multiple of 8, so that every block starts at a whole byte.
BLOCK = 4096
#: Distinct words whose ids a worker remembers; beyond it, it forgets them and goes on.
REMEMBERED_WORDS = 1_000_000

#: ASCII letters with signs behind them: the tokenizer lower-cases and separates these two.
PLAIN = re.compile(r"([A-Za-z]+)([.,;:!?|#$%&*]*)")

PACKS = "shard int, pack long, first long, n_ids long, bits int, doc_ids array<bigint>, doc_ends array<bigint>, payload binary"


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` wide big-endian numbers, one after the other."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    out = []
    for at in range(0, len(ids), BLOCK * 64):
        part = ids[at:at + BLOCK * 64].astype(np.uint32)
        out.append(np.packbits((part[:, None] >> np.arange(bits - 1, -1, -1, dtype=np.uint32) & 1).astype(np.uint8)).tobytes())
    return b"".join(out)


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``, reading only the blocks that hold them."""
    first = start // BLOCK
    block_bytes = BLOCK * bits // 8
    last = -(-(start + count) // BLOCK)
    raw = np.frombuffer(payload, np.uint8)[first * block_bytes:last * block_bytes]
    held = min(len(raw) * 8 // bits, (last - first) * BLOCK)
    if bits == 16:
        ids = raw.view(">u2").astype(np.uint32)
    else:
        digits = np.unpackbits(raw)[:held * bits].reshape(held, bits)
        ids = digits @ (np.uint32(1) << np.arange(bits - 1, -1, -1, dtype=np.uint32))
    return ids[start - first * BLOCK:start - first * BLOCK + count].astype(np.uint32)


class WordIds:
    """Ids of texts, by way of the ids of their distinct words."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many workers as there are cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def piece(self, text: str) -> bytes:
        """Ids of letters or of signs that the tokenizer treats as one word."""
        found = self.pieces.get(text)
        if found is None:
            found = self.pieces[text] = np.array([t.id for t in self.tokenizer.model.tokenize(text)], np.uint32).tobytes()
        return found

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words; a plain word and the signs behind it have their own, whatever they stand with."""
        other = []
        for word in words:
            if plain := PLAIN.fullmatch(word):
                self.known[word] = self.piece(plain[1].lower()) + (self.piece(plain[2]) if plain[2] else b"")
            else:
                other.append(word)
        for at in range(0, len(other), 20_000):
            part = other[at:at + 20_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, np.uint32).tobytes()

    def of(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end_id`` after each, and where each text's ids start."""
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.pieces = {}, {}
        self.learn([w for w in distinct if w not in self.known])
        pieces = [self.known[w] for w in distinct]
        pieces.append(np.uint32(end_id).tobytes())
        starts = starts_of(np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        which = np.insert(words.indices.to_numpy().astype(np.int64), offsets[1:] - offsets[0], len(distinct))
        ids, ends = take(np.frombuffer(b"".join(pieces), np.uint32), starts, which)
        return ids, ends[np.append(0, offsets[1:] - offsets[0] + np.arange(1, len(offsets)))]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def write_packed_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``text`` of every row and write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document; a null text has only that.  Rows without
    a ``doc_id`` come first, rows that share one follow each other by text.
    ``tokenizer_json`` is the tokenizer's definition (not its path), so workers
    need no file.  Texts are dealt out by ranges of ``doc_id``.
    """
    vocabulary = json.loads(tokenizer_json)
    size = 1 + max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary["added_tokens"])])
    bits = bits_for(size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, written = _encoder(tokenizer_json), 0, 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, starts = encoder.of(filled(part, "text"), end_id)
                row = {"pack": number, "first": written, "n_ids": len(ids), "bits": bits,
                       "doc_ids": part.column(0).to_pylist(), "doc_ends": starts[1:], "payload": pack(ids, bits)}
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                    ("pack", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("payload", pa.binary())]))
                number += 1
                written += len(ids)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    packs = ordered.mapInArrow(encode, PACKS.removeprefix("shard int, "))
    packs.select(F.spark_partition_id().alias("shard"), "*").write.option("compression", "uncompressed").parquet(path)


def read_packed_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of packed ids: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), all taken from the unpacked ids."""
    packs = spark.read.parquet(path)
    # One row per shard, as many as the writing job had partitions.
    shards = packs.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select(
        "shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                p = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                ends = p["doc_ends"].values.to_numpy()
                starts = np.append(0, ends[:-1])
                ids = unpack(p["payload"].as_buffer(), p["bits"].as_py(), 0, p["n_ids"].as_py()).astype("<u4")
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [p["doc_ids"].values, pa.array(starts + p["first"].as_py() + p["before"].as_py()), pa.array(ends - starts),
                     pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = packs.join(shards, "shard").select("first", "before", "n_ids", "bits", "doc_ids", "doc_ends", "payload")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
