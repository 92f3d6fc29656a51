"""Vectorised work on many short sequences kept in one flat numpy array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each sequence, and the total length at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take(flat: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the sequences ``which`` (indices into ``starts``); returns them and their starts."""
    lengths = np.diff(starts)[which]
    ends = starts_of(lengths)
    shift = np.repeat(starts[:-1][which] - ends[:-1], lengths)
    return flat[shift + np.arange(ends[-1])], ends


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes, at least one row each.

    Bounds the working memory per run; every row is kept whole.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    if not len(texts):
        return
    ends = np.cumsum(text_lengths(texts))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text, 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def filled(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A text column with null as the empty text, its buffers starting at row 0."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.string()), "")
    return texts if texts.offset == 0 else pa.concat_arrays([texts, pa.array([], pa.string())])


def split_words(texts: pa.Array, unicode: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words between ASCII (or all ``unicode``) white space: the distinct ones, each word's
    index among them in text order, and where each text's words start."""
    lists = (pc.utf8_split_whitespace if unicode else pc.ascii_split_whitespace)(texts)
    words = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    which, starts = words.indices.to_numpy().astype(np.int64), offsets - offsets[0]
    distinct = words.dictionary.to_pylist()
    if "" not in distinct:  # white space at the ends of a text leaves empty words
        return distinct, which, starts
    real = which != distinct.index("")
    return distinct, which[real], np.append(0, np.cumsum(real))[starts]
