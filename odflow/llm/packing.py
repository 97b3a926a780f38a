"""Token sequences of fixed length from documents of any length.

Each partition keeps a fixed number of sequences open.  A document goes whole
into the open sequence it fills best.  Where it fits none, its head fills the
fullest one, which is emitted, and the rest is placed the same way.  At the end
the open sequences are merged; what is left over is cut into sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odflow.llm.arrow import in_pieces

SEQUENCE = 1024
OPEN_SEQUENCES = 64
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary file as an encoder that gives the same ids, several times faster.

    The file's entries spell bytes as printable characters; the ids are the
    merge ranks.  Its special tokens are found inside texts.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of whole texts of any shape.

    The fast encoder's pattern can't pass very long runs of white space; texts
    with one are encoded by the slower library that reads the file itself.
    """

    LONG_GAP = 100_000

    def __init__(self, tokenizer_json: str) -> None:
        self._file = tokenizer_json
        self._fast = load_encoding(tokenizer_json)
        self._gap = re.compile(rf"\s{{{self.LONG_GAP}}}")

    @cached_property
    def _steady(self) -> Tokenizer:
        return Tokenizer.from_file(self._file)

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= self.LONG_GAP and self._gap.search(text):
            return np.array(self._steady.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special="all")


Piece = tuple[int | None, int, np.ndarray, int]  # document, ids before the piece, its ids, ids of the document


class Packer:
    """Bounded-space best-fit packing of one partition's documents."""

    def __init__(self, length: int = SEQUENCE, open_sequences: int = OPEN_SEQUENCES) -> None:
        self.length = length
        self.open: list[list[Piece]] = [[] for _ in range(open_sequences)]
        self.free = np.full(open_sequences, length)

    def _put(self, at: int, piece: Piece) -> list[Piece] | None:
        """Append to an open sequence; a full one is returned and its place reopened."""
        self.open[at].append(piece)
        self.free[at] -= len(piece[2])
        if self.free[at]:
            return None
        full, self.open[at], self.free[at] = self.open[at], [], self.length
        return full

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document and give back the sequences it completes."""
        start, total = 0, len(ids)
        while start < total:
            left = total - start
            room = np.where(self.free >= left, self.free, self.length + 1)
            at = int(room.argmin())
            if room[at] > self.length:
                at = int(self.free.argmin())
            take = min(left, int(self.free[at]))
            full = self._put(at, (doc_id, start, ids[start : start + take], total))
            start += take
            if full:
                yield full

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the open sequences, fullest first, and cut the remainder at powers of two."""
        rest = [p for at in np.argsort(self.free, kind="stable") for p in self.open[at]]
        left = sum(len(p[2]) for p in rest)
        while left:
            size = min(self.length, 1 << (left.bit_length() - 1))
            left, room, sequence = left - size, size, []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                    ids = ids[:room]
                sequence.append((doc_id, start, ids, total))
                room -= len(ids)
            yield sequence


_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


def pack(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE, open_sequences: int = OPEN_SEQUENCES, end_id: int = 0) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a sequence of ``length`` ids.

    Every document is encoded whole and ends with ``end_id``; each id lies in
    exactly one piece.  ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's; ``ids`` holds little-endian 32-bit ids.  Rows are
    packed where they lie, in their order, so nothing is shuffled.  All
    sequences are full but for a few at the end of each partition, whose
    lengths are powers of two.

    A NULL or empty text is the end id alone.  Rows without an id, rows
    repeating one and equal rows are packed like any others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(tokenizer_json), Packer(length, open_sequences)
        place, held = 0, []
        numbers = None

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), _PIECES.types, strict=True)]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_PIECES)

        def emit(sequence: list[Piece]) -> None:
            nonlocal place
            offset = 0
            for doc_id, start, ids, total in sequence:
                held.append((doc_id, start, len(ids), total, numbers + place, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            place += 1

        for batch in in_pieces(batches):
            for number, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                numbers = number if numbers is None else numbers
                ids = encoder.encode(text or "")
                for sequence in packer.add(doc_id, np.append(ids, np.uint32(end_id))):
                    emit(sequence)
                if len(held) >= 2000:
                    yield flush()
        for sequence in packer.finish():
            emit(sequence)
        if held:
            yield flush()

    # The first row number of a partition starts its range of sequence numbers.
    numbered = docs.select(F.monotonically_increasing_id().alias("n"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
