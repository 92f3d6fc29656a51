"""Byte-level BPE encoding and decoding with reuse of repeated chunks.

A text is cut where a word ends and a rolling hash of the bytes before that
place has its low bits zero.  The cuts depend only on nearby content, so a
passage that many documents share falls into the same chunks in each of them,
and every distinct chunk is encoded once.  Where two chunks meet, the tokens
beside the join are encoded again together; while the result differs from the
tokens at hand, a wider stretch is taken, up to both chunks.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flipline.llm.ragged import filled, starts_of, take, text_slices

#: How byte-level BPE splits a text before merging: English contractions, then
#: letters, digits, other signs (each with one space before), then white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes the rolling hash covers, and how many word ends lie between two cuts on average.
HASHED_BYTES, WORDS_PER_CHUNK = 8, 16
#: Chunks and joins a worker remembers; beyond it, it forgets them and goes on.
REMEMBERED = 100_000
#: Bytes of text encoded at a time; a longer text is encoded whole, on its own.
SLICE_BYTES = 1 << 20


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if
    visible in Latin-1, else the next sign from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        definition, signs = json.loads(tokenizer_json), byte_signs()
        added = {t["content"]: t["id"] for t in definition["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in definition["model"]["vocab"].items() if token not in added}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
        spelled = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self.tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.known: dict[str, bytes] = {}
        self.agreed: dict[int, bool] = {}
        self.definition = tokenizer_json

    def ids(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all")
        except ValueError:  # a run of blanks too long for the pattern's stack
            return self.patient.encode(text, add_special_tokens=False).ids

    @cached_property
    def patient(self):
        """A slower encoder of the same vocabulary that copes with runs of any length."""
        from tokenizers import Tokenizer
        encoder = Tokenizer.from_str(self.definition)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder

    def cuts(self, raw: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Where chunks start: at every text, and at word ends that the hash selects."""
        blank = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        ends = ends[ends >= HASHED_BYTES]
        rolled = np.zeros(len(ends), np.uint32)
        for back in range(1, HASHED_BYTES + 1):
            rolled = rolled * np.uint32(0x01000193) + raw[ends - back]
        chosen = ends[(rolled >> np.uint32(7)) % np.uint32(WORDS_PER_CHUNK) == 0]
        return np.unique(np.concatenate([chosen, text_starts]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids start."""
        text_starts = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
        size = int(text_starts[-1])
        if not size:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        raw = np.frombuffer(texts.buffers()[2], np.uint8, size)
        cuts = self.cuts(raw, text_starts)
        chunks = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), texts.buffers()[2]).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        for chunk in distinct:
            if chunk not in self.known:
                self.known[chunk] = np.array(self.ids(chunk), np.uint32).tobytes()
        pieces = [self.known[c] for c in distinct]
        starts = starts_of(np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4)
        which = chunks.indices.to_numpy().astype(np.int64)
        ids, ends = take(np.frombuffer(b"".join(pieces), np.uint32), starts, which)
        first_chunk = np.searchsorted(cuts, text_starts)
        inner = np.setdiff1d(np.arange(1, len(cuts) - 1), first_chunk)
        broken = inner[~self.joined(ids, ends[inner])]
        if len(broken):
            return self.repaired(ids, ends, first_chunk, broken)
        return ids, ends[first_chunk]

    def joined(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the tokens on both sides of each join stay as they are when encoded together."""
        if not len(at):
            return np.zeros(0, bool)
        pairs, back = np.unique(ids[at - 1].astype(np.int64) << 32 | ids[at], return_inverse=True)
        if len(self.agreed) > REMEMBERED:
            self.agreed = {}
        for pair in pairs.tolist():
            if pair not in self.agreed:
                self.agreed[pair] = self.agree([pair >> 32], [pair & 0xFFFFFFFF])
        return np.fromiter((self.agreed[p] for p in pairs.tolist()), bool, len(pairs))[back]

    def agree(self, left: list[int], right: list[int]) -> bool:
        try:
            return self.ids(self.spelled(left + right).decode()) == left + right
        except UnicodeDecodeError:  # a token holds part of a character: a wider stretch decides
            return False

    def repaired(self, ids: np.ndarray, ends: np.ndarray, first_chunk: np.ndarray,
                 broken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mend the ``broken`` joins, and later ones whose left token changed with them; other texts stay."""
        owners = set((np.searchsorted(first_chunk, broken, side="right") - 1).tolist())
        apart = set(broken.tolist())
        parts = []
        for i, (a, b) in enumerate(zip(first_chunk[:-1].tolist(), first_chunk[1:].tolist())):
            if i in owners:
                old, at = ids[ends[a]:ends[b]].tolist(), (ends[a:b + 1] - ends[a]).tolist()
                tokens: list[int] = []
                for chunk, start, end in zip(range(a, b), at, at[1:]):
                    if tokens and (chunk in apart or tokens[-1] != old[start - 1]):
                        self.merge(tokens, old[start:end])
                    else:
                        tokens += old[start:end]
                parts.append(np.array(tokens, np.uint32))
            else:
                parts.append(ids[ends[a]:ends[b]])
        return np.concatenate(parts), starts_of(np.fromiter(map(len, parts), np.int64, len(parts)))

    def merge(self, left: list[int], right: list[int]) -> None:
        """Append a run of tokens to another: encode ever wider stretches around the join until
        the outer tokens come out as they were, or the stretch covers both runs."""
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            whole = width >= len(left) and width >= len(right)
            try:
                new = self.ids(self.spelled(a + b).decode())
            except UnicodeDecodeError:
                new = []
            if whole or new == a + b or width > 2 and new and new[0] == a[0] and new[-1] == b[-1]:
                left[-width:] = new
                left += right[width:]
                return
            width *= 2

    def spelled(self, ids: list[int]) -> bytes:
        """The bytes that a run of ids stands for."""
        return b"".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: str) -> ByteBpe:
    """A worker's encoder, kept with what it remembers from one task to the next."""
    return ByteBpe(tokenizer_json)


def _encoded(batch: pa.RecordBatch, tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``n_tokens`` and ``ids`` of a batch's rows, a slice of its texts at a time."""
    for part in text_slices(batch, "text", SLICE_BYTES):
        ids, starts = byte_bpe(tokenizer_json).encode(filled(part, "text"))
        raw = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), part.num_rows, [None, pa.py_buffer(starts * 4), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(starts)), raw.cast(pa.binary())],
                                         ["doc_id", "n_tokens", "ids"])


def _decoded(batch: pa.RecordBatch, tokenizer_json: str) -> pa.RecordBatch:
    """A batch with a column of ids, followed by the texts they stand for."""
    texts = [byte_bpe(tokenizer_json).spelled(np.frombuffer(x.as_buffer(), "<u4").tolist()).decode("utf-8", "replace")
             for x in batch.column(2)]
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each row's ``doc_id`` with its token ids: ``ids`` holds little-endian unsigned
    32-bit integers, ``n_tokens`` counts them.  A null text is the empty one and has none;
    repeated rows are encoded each.  ``tokenizer_json`` is the definition of a byte-level
    BPE tokenizer, not its path."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _encoded(batch, tokenizer_json)

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {_id_type(docs)}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """The texts that rows of :func:`encode_documents` stand for: ``doc_id``, ``n_tokens``,
    ``ids`` and ``text``.  Bytes that aren't UTF-8 become replacement characters."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _decoded(batch, tokenizer_json)

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, f"doc_id {_id_type(encoded)}, n_tokens long, ids binary, text string")


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The rows of :func:`decode_documents` for documents just encoded.

    Both steps share one worker process a task, and so one vocabulary and its memory.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _encoded(batch, tokenizer_json):
                yield _decoded(part, tokenizer_json)

    return docs.select("doc_id", "text").mapInArrow(
        both, f"doc_id {_id_type(docs)}, n_tokens long, ids binary, text string")


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()
