"""Words of texts as runs of letters, split in bulk on the texts' UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flipline.llm.ragged import split_words

#: Lead byte of the characters from U+00C0 to U+00FF.
LATIN_LEAD = 0xC3


def _letters_only() -> np.ndarray:
    """Each byte as it counts for words: A-Z in lower case, other ASCII signs as a blank, the rest as it is."""
    table = np.arange(256, dtype=np.uint8)
    ascii_letters = (table >= 97) & (table <= 122)
    table[(table < 128) & ~ascii_letters] = 0x20
    table[65:91] = np.arange(97, 123)
    return table


BYTES = _letters_only()


def letter_runs(texts: pa.Array, latin: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts' runs of letters, A-Z lower-cased, as :func:`flipline.llm.ragged.split_words` returns words.

    Every character beyond ASCII counts as a letter; with ``latin`` only those
    from U+00C0 to U+00FF do.  ``texts`` holds no nulls and starts at offset 0.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    if not len(texts) or not ends[-1]:
        return [], np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8, int(ends[-1]))
    plain = BYTES[raw]
    if latin:
        lead = raw == LATIN_LEAD
        kept = lead.copy()
        kept[1:] |= lead[:-1]
        plain[(raw >= 128) & ~kept] = 0x20
    return split_words(pa.StringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(plain)))
