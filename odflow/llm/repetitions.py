"""Periodic runs of words: stretches that repeat the same few words over and over.

Squares (a stretch of words followed by itself) are caught while words are
appended.  Each completed block of 1, 2, 4, ... words is a catcher for the
repeats that begin one to two block lengths after it: every appended word ends
one window of each such length, and the window is compared with the block it
may repeat.  That is one comparison per word and block length, so the work
grows as n log n.  Squares of one period that overlap merge into a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrow import in_pieces
from odflow.llm.words import split_words

MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = "array<struct<start: long, length: long, period: long>>"


class Level(NamedTuple):
    """Windows of one length: how many were seen, and the last ones' hashes and whether they were caught."""

    seen: int
    hashes: np.ndarray
    caught: np.ndarray


class Catchers:
    """Catches squares in a growing sequence of numbered words.

    Level k compares windows of 2**k words and finds periods from 2**k up to
    twice that.  Only the last blocks of each level are kept.  ``squares[k]``
    lists arrays of (start of the block, period).  ``longest`` bounds the
    periods looked for.
    """

    def __init__(self, longest: int) -> None:
        self._longest = longest
        self._levels: list[Level] = []
        self.squares: list[list[np.ndarray]] = []

    def append(self, words: np.ndarray) -> None:
        """Compare the windows that end in the new words, level by level."""
        new, k = words.astype(np.uint64), 0
        while len(new) and 1 << k <= self._longest:
            size = 1 << k
            if k == len(self._levels):
                self._levels.append(Level(0, new[:0], np.zeros(size, bool)))
                self.squares.append([])
            seen, hashes, caught = self._levels[k]
            first, total = seen - len(hashes), seen + len(new)
            hashes = np.concatenate((hashes, new))
            at = np.arange(seen, total)
            block = ((at >> k) - 1) << k
            caught = np.concatenate((caught, (at >= size) & (hashes[np.maximum(block - first, 0)] == new)))
            # Where the window one block earlier was caught too, the same square goes on.
            fresh = np.flatnonzero(caught[size:] & ~caught[:-size])
            if len(fresh):
                self.squares[k].append(np.column_stack((block[fresh], at[fresh] - block[fresh])))
            self._levels[k] = Level(total, hashes[-2 * size :], caught[-size:])
            # Two neighbouring windows make one of twice the length.
            low, high = max(0, seen - size) - first, total - size - first
            new = _join(hashes[low:high], hashes[low + size :]) if high > low else new[:0]
            k += 1


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows from those of their halves."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading words that two stretches have in common."""
    size, n = 16, min(len(a), len(b))
    done = 0
    while done < n:
        differ = np.flatnonzero(a[done : min(n, done + size)] != b[done : min(n, done + size)])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, size * 2
    return n


def merge_squares(words: np.ndarray, squares: list[list[np.ndarray]], repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of (start, length, period): the maximal runs of at least ``repeats`` periods.

    Shorter periods go first.  A square inside a run already found repeats that
    run's words, so its period isn't the smallest and it is passed over.
    """
    runs: list[tuple[int, int, int]] = []
    reach = np.zeros(len(words) + 1, dtype=np.int64)
    back = words[::-1]
    for level, found in enumerate(squares):
        if not found:
            continue
        caught = np.concatenate(found)
        begin, period = caught[:, 0], caught[:, 1]
        caught = caught[reach[begin] < begin + period + (1 << level)]
        if not len(caught):
            continue
        new = set()
        for at, p in caught.tolist():
            ahead = _agree(words[at:], words[at + p :])
            behind = _agree(back[len(words) - at :], back[len(words) - at - p :])
            if ahead + behind + p >= repeats * p:
                new.add((at - behind, ahead + behind + p, p))
        runs += new
        for start, length, _ in new:
            reach[start] = max(reach[start], start + length)
        np.maximum.accumulate(reach, out=reach)
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, longest: int, repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs of a sequence of numbered words with periods up to ``longest``."""
    catchers = Catchers(longest)
    catchers.append(words)
    return merge_squares(words, catchers.squares, repeats)


def _batch_runs(batch: pa.RecordBatch, min_words: int, repeats: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text and its words without the repeats."""
    words = split_words(batch.column("text"))
    counts = np.diff(words.bounds)
    # One sequence for all texts, parted by numbers that occur once.
    place = np.arange(len(words.codes)) + np.repeat(np.arange(len(counts)), counts)
    sequence = np.arange(len(words.codes) + len(counts)) + len(words.distinct)
    sequence[place] = words.codes
    bounds = words.bounds + np.arange(len(words.bounds))
    runs = find_runs(sequence, int(counts.max(initial=0)) // repeats, repeats)
    start, length, period = runs[runs[:, 1] >= min_words].T
    text = np.searchsorted(bounds, start, side="right") - 1
    change = np.zeros(len(sequence) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    keep = np.cumsum(change)[place] == 0
    kept = pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(keep)))[words.bounds].astype(np.int32), words.distinct.take(pa.array(words.codes[keep]))
    )
    found = pa.StructArray.from_arrays([pa.array(start - bounds[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    offsets = pa.array(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, found), pc.binary_join(kept, b" ").cast(pa.string())


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, text)`` of every row: its periodic runs, and its text without the repeats.

    Words are separated by ASCII white space and compared as they stand.  A run
    is a stretch of at least ``min_words`` words that has a smallest period, is
    at least ``repeats`` periods long and can't be extended.  ``runs`` holds
    first word (from 0), length and period, by start and then period.  ``text``
    joins the words by single spaces, without those that a run contains after
    its first period.  A NULL or empty text has no runs and an empty text; rows
    without an id and repeated rows are treated like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            runs, text = _batch_runs(batch, min_words, repeats)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, text], names=["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, text string")


def strongest_run(runs: Column) -> Column:
    """The run with the greatest length relative to its period; ties go to the earliest start, then the smallest period.

    The ratios are compared exactly, by multiplying crosswise.
    """

    def better(best: Column, run: Column) -> Column:
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)
