"""Words of whole Arrow columns of text, split and numbered without a loop over them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"


class Words(NamedTuple):
    """All words of a column, in order.

    ``codes`` numbers each word among the ``distinct`` ones (binary), ``bounds``
    holds the first word of each text and, at the end, the number of words, and
    ``starts`` the byte at which each word begins in ``data``.
    """

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; a NULL text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes = SPACES, lower: bool = False) -> Words:
    """Split every text at the separators (ASCII); ``lower`` turns A-Z into a-z first."""
    data, ends = text_bytes(texts)
    separates = np.zeros(256, dtype=bool)
    separates[list(separators)] = True
    inside = ~separates[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = ends[ends < len(data)]
    begins[edges] |= inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.int64), pa.array([], pa.binary()), np.zeros(len(ends), dtype=np.int64), starts, data)
    letters = data[inside]
    if lower:
        capital = (letters >= 65) & (letters <= 90)
        letters = letters + capital * np.uint8(32)
    offsets = np.concatenate(([0], np.cumsum(np.add.reduceat(inside, starts, dtype=np.int64))))
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    return Words(words.indices.to_numpy().astype(np.int64), words.dictionary, np.searchsorted(starts, ends), starts, data)
