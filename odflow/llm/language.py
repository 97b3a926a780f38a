"""Language identification with unigram piece models.

Every language has a probability for each piece of one fixed public
vocabulary.  A word's probability is the sum over all ways to cut it into
pieces, computed left to right by the forward algorithm; a text's is the
product over its words.  The piece probabilities are learnt by expectation
maximisation: each round counts how often every piece is expected in the words
of a language, again over all segmentations.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrow import by_size
from odflow.llm.storage import store
from odflow.llm.words import text_bytes

UNKNOWN = "und"
#: Letter runs are cut into words of at most this many letters.
LONGEST_WORD = 24
_STRIDE = 8
_CELLS = 1 << 16
_TEXT_BYTES = 1 << 22
#: Added per byte to log probabilities while learning, to keep products of many pieces in range.
_TILT = 5.0
#: Share of each language's probability that is spread evenly over all pieces.
_EVEN = 0.01


class Pieces:
    """The vocabulary as a tree of bytes, so that all pieces starting at a byte are found by walking down."""

    def __init__(self, pieces: list[bytes]) -> None:
        used = sorted(set(b"".join(pieces)))
        self.column = np.full(256, len(used), dtype=np.int64)
        self.column[used] = np.arange(len(used))
        nodes: dict[bytes, int] = {b"": 0}
        edges = []
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    edges.append((nodes[piece[: n - 1]], piece[n - 1], nodes[piece[:n]]))
        parent, byte, child = np.array(edges, dtype=np.int64).reshape(-1, 3).T
        # Node 0 is also where a walk ends that leaves the tree; the root's row comes last.
        parent[parent == 0] = len(nodes)
        self.root = len(nodes)
        self.child = np.zeros((len(nodes) + 1, len(used) + 1), dtype=np.int32)
        self.child[parent, self.column[byte]] = child
        self.piece = np.full(len(nodes) + 1, -1, dtype=np.int32)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))
        self.size = np.array([len(p) for p in pieces])
        self.longest = int(self.size.max(initial=0))


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 text and number per line) that can occur in lower-case words.

    All single bytes are pieces, so that every text can be cut into pieces.
    """
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}

    def in_words(piece: bytes) -> bool:
        text = piece.removeprefix(b" ").decode("utf-8", "ignore")
        return text == text.lower() and (text.isalpha() or not text) and b" " not in piece[1:]

    return sorted({p for p in pieces if in_words(p)} | {bytes([b]) for b in range(256)})


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words (runs of letters) with their numbers in reading order and the first of each text."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL]+", " ")
    spaced = pc.replace_substring_regex(spaced, rf"(\pL{{{LONGEST_WORD}}})", r"\1 ")
    words = pc.split_pattern(pc.utf8_trim(spaced, " "), " ")
    flat = pc.list_flatten(words)
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), bounds


def _grid(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words, one word a row, each after a space; and the lengths with it."""
    data, ends = text_bytes(words)
    length = np.diff(ends)
    grid = np.full((len(length), int(length.max(initial=0)) + 1), 32, dtype=np.uint8)
    row = np.repeat(np.arange(len(length)), length)
    grid[row, np.arange(len(data)) - ends[:-1][row] + 1] = data
    return grid, length + 1


def _matches(pieces: Pieces, grid: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(start, end, rows, piece)``: all pieces in the words, by start and then end."""
    columns = pieces.column[grid]
    for start in range(grid.shape[1]):
        rows = np.flatnonzero(length > start)
        node = np.full(len(rows), pieces.root, dtype=np.int64)
        for end in range(start + 1, min(start + pieces.longest, grid.shape[1]) + 1):
            node = pieces.child[node, columns[rows, end - 1]]
            alive = (node > 0) & (length[rows] >= end)
            rows, node = rows[alive], node[alive]
            if not len(rows):
                break
            found = pieces.piece[node]
            is_piece = found >= 0
            yield start, end, rows[is_piece], found[is_piece]


def log_likelihood(pieces: Pieces, chance: np.ndarray, words: pa.Array) -> np.ndarray:
    """Log probability of each word (rows) under each language (columns of ``chance``), over all segmentations."""
    out = np.zeros((len(words), chance.shape[1]))
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    block = max(16, _CELLS // chance.shape[1])
    for low in range(0, len(order), block):
        some = order[low : low + block]
        grid, length = _grid(words.take(pa.array(some)))
        ahead = np.zeros((grid.shape[1] + 1, len(some), chance.shape[1]))
        ahead[0] = 1.0
        scale = np.zeros((len(some), chance.shape[1]))
        done = 0
        for start, end, rows, piece in _matches(pieces, grid, length):
            if start >= done + _STRIDE:
                # Keep the numbers in range: what is open is divided by the sum reached here.
                done = start
                size = np.where(ahead[start] > 0, ahead[start], 1.0)
                scale += np.log(size)
                ahead[start:] /= size
            ahead[end, rows] += ahead[start, rows] * chance[piece]
        out[some] = np.log(ahead[length, np.arange(len(some))]) + scale
    return out


def expected_counts(pieces: Pieces, chance: np.ndarray, words: pa.Array, language: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each piece is expected (rows) in each language (columns), given words and their numbers of occurrences."""
    counts = np.zeros(chance.size)
    tilted = chance * np.exp(_TILT * pieces.size)[:, None]
    order = np.argsort(pc.binary_length(words).to_numpy(zero_copy_only=False), kind="stable")
    for low in range(0, len(order), _CELLS):
        some = order[low : low + _CELLS]
        own = language[some]
        grid, length = _grid(words.take(pa.array(some)))
        ahead, behind = np.zeros((2, grid.shape[1] + 1, len(some)))
        ahead[0], behind[length, np.arange(len(some))] = 1.0, 1.0
        found = []
        for start, end, rows, piece in _matches(pieces, grid, length):
            p = tilted[piece, own[rows]]
            ahead[end, rows] += ahead[start, rows] * p
            found.append((start, end, rows, piece, p))
        total = ahead[length, np.arange(len(some))]
        weight = np.divide(n[some], total, out=np.zeros(len(some)), where=total > 0)
        for start, end, rows, piece, p in reversed(found):
            rest = p * behind[end, rows]
            behind[start, rows] += rest
            cell = piece * chance.shape[1] + own[rows]
            counts += np.bincount(cell, ahead[start, rows] * rest * weight[rows], minlength=len(counts))
    return counts.reshape(chance.shape)


@dataclass(frozen=True)
class Model:
    """Languages and the probability of each piece (rows) in each of them (columns)."""

    languages: list[str]
    pieces: list[bytes]
    chance: np.ndarray


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(language, word, n)`` over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", _TEXT_BYTES):
            words, codes, bounds = letter_words(batch.column("text"))
            own = np.repeat(batch.column("language").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(bounds))
            cells, n = np.unique(own * len(words) + codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells // max(1, len(words)), pa.int32()), words.take(pa.array(cells % max(1, len(words)))), pa.array(n)],
                names=["language", "word", "n"],
            )

    parts = docs.select("language", "text").mapInArrow(run, "language int, word string, n long")
    return parts.where("word <> ''").groupBy("language", "word").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, vocabulary: str, max_texts: int = 3000, rounds: int = 3) -> Model:
    """Fit piece probabilities to documents (``text``, ``lang``) over the rank file ``vocabulary``.

    Of each language about ``max_texts`` documents are used, chosen by a hash of
    the text, and of equal texts one.  Rows without text or language are left
    out.  Word counts stay distributed; what comes back after each of the
    ``rounds`` has one number per piece and language.
    """
    spark = docs.sparkSession
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), read_pieces(vocabulary)
    chance = np.full((len(pieces), len(languages)), 1 / len(pieces))
    if not languages:
        return Model(languages, pieces, chance)
    shares = spark.createDataFrame([(l, i, min(1.0, max_texts / sizes[l])) for i, l in enumerate(languages)], "lang string, language int, share double")
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    words = store(_word_counts(chosen.dropDuplicates(["language", "text"])), "language-words").rows

    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], chance: np.ndarray = chance) -> Iterator[pa.RecordBatch]:
            tree, counts = Pieces(pieces), np.zeros(chance.shape)
            for batch in batches:
                language, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
                counts += expected_counts(tree, chance, batch.column(1), language, n)
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.ravel()[cells])], names=["cell", "n"])

        found = words.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(chance.size)
        counts[found["cell"].to_numpy()] = found["n"].to_numpy()
        counts = counts.reshape(chance.shape)
        chance = (1 - _EVEN) * counts / np.maximum(counts.sum(axis=0), 1e-9) + _EVEN / len(pieces)
    return Model(languages, pieces, chance)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row: the likeliest language of the whole text and its posterior probability.

    All languages are equally likely beforehand.  A text that is NULL or has no
    letter is ``und`` with score 0, as is every text if the model knows no
    language; ties go to the language that sorts first.  Rows without an id and
    repeated rows are treated like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Pieces(model.pieces)
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in by_size(batches, "text", _TEXT_BYTES):
            words, codes, bounds = letter_words(batch.column("text"))
            blank = pc.equal(words, "").to_numpy(zero_copy_only=False)[codes]
            sums = np.vstack((np.zeros(len(model.languages)), np.cumsum(log_likelihood(tree, model.chance, words)[codes], axis=0)))
            total = sums[bounds[1:]] - sums[bounds[:-1]]
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            best = np.where(blank[bounds[:-1]], len(model.languages), total.argmax(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(best)), pa.array(np.where(best < len(model.languages), score, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
