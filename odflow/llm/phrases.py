"""Phrases whose words occur together more often than apart, from truncated suffix trees.

A phrase's count is the total under its node in the tree of all word sequences
that start somewhere in the texts, cut after a few words.  That tree is too
large for one machine, so it is built in parts: first words are counted and
grouped so that the sequences of a group fit a memory budget, and each group's
subtrees are built on their own.  A first word that exceeds the budget alone
is extended by the next word, and so on: its subtrees are dealt to many groups,
and the few nodes above them are added up afterwards.

Sequences end before a word too rare to be in any phrase asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.arrow import by_size
from odflow.llm.storage import store
from odflow.llm.words import split_words

BLANKS = b" \t"
STOPS = b".,;:!?\n\v\f\r"
NO_LANGUAGE = "und"
#: Sequences that one task builds subtrees of.
BUDGET = 500_000
#: First words are grouped by this many hash cells, which bounds the table of groups.
CELLS = 1 << 20
SPREAD = -1
_RARE = -2
_TEXT_BYTES = 1 << 22
_SALTS = 64


class Symbols(NamedTuple):
    """The words of a batch, in order, numbered per language.

    ``language`` (a number), ``name`` of the language and ``word`` belong to
    each number.  ``goes_on`` tells for each place whether the next word is in
    the same part of the same text.
    """

    numbers: np.ndarray
    goes_on: np.ndarray
    language: np.ndarray
    name: pa.Array
    word: pa.Array


def _symbols(batch: pa.RecordBatch) -> Symbols:
    words = split_words(batch.column("text"), BLANKS + STOPS, lower=True)
    languages = batch.column("lang").dictionary_encode()
    own = np.repeat(languages.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(words.bounds))
    stop = np.zeros(256, dtype=bool)
    stop[list(STOPS)] = True
    part = np.cumsum(stop[words.data])[words.starts]
    goes_on = np.zeros(len(own), dtype=bool)
    goes_on[:-1] = part[1:] == part[:-1]
    ends = words.bounds[1:]
    goes_on[ends[ends > 0] - 1] = False
    coded = pa.array(own * max(1, len(words.distinct)) + words.codes).dictionary_encode()
    cell = coded.dictionary.to_numpy(zero_copy_only=False)
    language, word = np.divmod(cell, max(1, len(words.distinct)))
    return Symbols(coded.indices.to_numpy(), goes_on, language, languages.dictionary.take(pa.array(language)), words.distinct.take(pa.array(word)))


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)``: occurrences of every word in each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", _TEXT_BYTES):
            found = _symbols(batch)
            n = np.bincount(found.numbers, minlength=len(found.word))
            yield pa.RecordBatch.from_arrays([found.name, found.word.cast(pa.string()), pa.array(n)], names=["lang", "word", "n"])

    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _first_word_groups(words: DataFrame, least: int, budget: int) -> tuple[np.ndarray, int]:
    """The group of each hash cell of first words, and the number of groups to spread the largest over.

    Cells without a word that occurs ``least`` times are marked rare, cells over
    the budget are marked for spreading.
    """
    cell = F.crc32(F.concat("lang", F.lit("\0"), "word").cast("binary")) % CELLS
    loads = words.where(F.col("n") >= least).groupBy(cell.alias("cell")).agg(F.sum("n").alias("n")).toPandas()
    load = np.zeros(CELLS, dtype=np.int64)
    load[loads["cell"].to_numpy()] = loads["n"].to_numpy()
    large = load > budget
    groups = np.cumsum(np.where(large, 0, load)) // budget
    groups[large], groups[load == 0] = SPREAD, _RARE
    return groups, int(load[large].sum() // budget) + 1


def _sequences(docs: DataFrame, groups: np.ndarray, spread: int, depth: int) -> DataFrame:
    """``(tree, lang, prefix, phrases, n)``: word sequences of 2 to ``depth`` words from every place, by the tree they belong to.

    All sequences that share their first ``prefix`` words meet in one tree: the
    words up to the first one that fits the budget, as what begins with them
    can't occur more often than it.  Sequences are summed within a task and
    travel packed: the phrases on lines, and their counts as 32-bit numbers.
    """
    after = int(groups.max(initial=0)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", _TEXT_BYTES):
            numbers, goes_on, language, name, word = _symbols(batch)
            names = zip(name.cast(pa.binary()).to_pylist(), word.to_pylist(), strict=True)
            checksum = np.array([zlib.crc32(b"%b\0%b" % pair) for pair in names], dtype=np.int64)
            group = groups[checksum % CELLS]
            rare = group[numbers] == _RARE
            open_ = ~rare
            columns, key = [numbers], numbers.astype(np.int64)
            for d in range(1, depth):
                # The word d places on belongs to the sequence if nothing in between ends it.
                last = max(0, len(open_) - d)
                open_[:last] &= goes_on[d - 1 : d - 1 + last] & ~rare[d:]
                open_[last:] = False
                follower = np.full(len(numbers), -1, dtype=np.int32)
                follower[open_] = numbers[np.flatnonzero(open_) + d]
                columns.append(follower)
                key = pa.array(key * (len(word) + 1) + follower + 1).dictionary_encode().indices.to_numpy().astype(np.int64)
            n = np.bincount(key)
            sample = np.zeros(len(n), dtype=np.int64)
            sample[key] = np.arange(len(key))
            keep = columns[1][sample] >= 0
            n, columns = n[keep].astype(np.int32), [c[sample[keep]] for c in columns]
            if not len(n):
                continue
            tree, prefix = group[columns[0]], np.ones(len(n), dtype=np.int32)
            mixed, frequent = checksum[columns[0]], tree == SPREAD
            for c in columns[1:]:
                mixed = np.where(frequent, mixed * 1_000_003 + np.where(c >= 0, checksum[c], 0), mixed)
                prefix += frequent
                frequent = frequent & ((c < 0) | (group[c] == SPREAD))
            tree = np.where(tree == SPREAD, after + (mixed ^ (mixed >> 32)) % spread, tree)
            order = np.lexsort((columns[0], prefix, language[columns[0]], tree))
            n, tree, prefix, columns = n[order], tree[order], prefix[order], [c[order] for c in columns]
            own = language[columns[0]]
            at = np.flatnonzero(np.concatenate(([True], (tree[1:] != tree[:-1]) | (own[1:] != own[:-1]) | (prefix[1:] != prefix[:-1]))))
            bounds = np.append(at, len(n)).astype(np.int32)
            taken = [word.take(pa.array(c, mask=c < 0)) for c in columns]
            phrases = pc.binary_join_element_wise(*taken, b" ", null_handling="skip")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(tree[at]), name.take(pa.array(columns[0][at])), pa.array(prefix[at]),
                    pc.binary_join(pa.ListArray.from_arrays(bounds, phrases), b"\n").cast(pa.string()),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds * np.int32(4)), pa.py_buffer(n)]),
                ],
                names=["tree", "lang", "prefix", "phrases", "n"],
            )

    return docs.mapInArrow(run, "tree long, lang string, prefix int, phrases string, n binary")


def _subtrees(depth: int, least: int):
    """Counts of all nodes below the first words of one tree."""

    def build(packed: pa.Table) -> pa.Table:
        lines = pc.split_pattern(packed["phrases"].combine_chunks(), "\n")
        phrases, rows = pc.list_flatten(lines), pc.list_parent_indices(lines)
        n = np.concatenate([np.frombuffer(counts, np.int32) for counts in packed["n"].to_pylist()]).astype(np.int64)
        words = split_words(phrases, BLANKS)
        path = np.full((len(n), depth + 1), -1, dtype=np.int32)
        path[:, 0] = packed["lang"].combine_chunks().dictionary_encode().indices.take(rows)
        row = np.repeat(np.arange(len(n)), np.diff(words.bounds))
        path[row, np.arange(len(row)) - words.bounds[row] + 1] = words.codes
        order = np.lexsort(path.T[::-1])
        path, n = path[order], n[order]
        prefix = packed["prefix"].to_numpy()[rows.take(pa.array(order))]
        new, found = np.ones(len(path), dtype=bool), []
        new[1:] = (path[1:, :2] != path[:-1, :2]).any(axis=1)
        for d in range(2, depth + 1):
            new[1:] |= path[1:, d] != path[:-1, d]
            at = np.flatnonzero(new)
            total = np.add.reduceat(n, at)
            # A node above the shared prefix may have other parts in other trees.
            whole = prefix[at] <= d
            keep = (path[at, d] >= 0) & ((total >= least) | ~whole)
            at, total, whole = at[keep], total[keep], whole[keep]
            taken = [words.distinct.take(pa.array(path[at, i])) for i in range(1, d + 1)]
            found.append(pa.table({
                "lang": packed["lang"].take(rows.take(pa.array(order[at]))).cast(pa.string()),
                "phrase": pc.binary_join_element_wise(*taken, b" ").cast(pa.string()),
                "words": pa.array(np.full(len(at), d), pa.int32()),
                "n": pa.array(total),
                "whole": pa.array(whole),
            }))
        return pa.concat_tables(found)

    return build


def count_phrases(docs: DataFrame, words: DataFrame, depth: int, least: int, budget: int = BUDGET) -> DataFrame:
    """``(lang, phrase, words, n)``: phrases of 2 to ``depth`` words that occur ``least`` times or more."""
    trees = _sequences(docs, *_first_word_groups(words, least, budget), depth).groupBy("tree")
    nodes = store(trees.applyInArrow(_subtrees(depth, least), "lang string, phrase string, words int, n long, whole boolean"), "phrase-nodes").rows
    added = nodes.where("not whole").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return nodes.where("whole").drop("whole").unionByName(added)


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the counts ``l`` and ``r`` of its parts at the cut that binds least, and that cut's ``score``."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    big = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cuts = cuts.withColumn("top", big["a"] * big["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("bottom", big["l"] * big["r"])
    cuts = cuts.withColumn("score", F.expr("top div bottom"))
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: the greatest count of a longer phrase that holds the words of ``phrase`` side by side."""
    parts = F.expr(
        "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))"
    )
    inner = phrases.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a")
    return inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(
    docs: DataFrame, depth: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50, budget: int = BUDGET
) -> DataFrame:
    """The ``top`` phrases of 2 to ``depth`` words of each language (``lang``; NULL counts as ``und``) by how firmly they bind.

    Texts are lower-cased (A-Z), split at ``.,;:!?`` and line ends, and into
    words at spaces and tabs.  A phrase that occurs ``a`` times, ``least`` or
    more, is cut in two wherever it can be; with ``l`` and ``r`` occurrences of
    the parts a cut scores a million times a * a / (l * r), rounded down, and
    the lowest cut counts, of equal ones the first.  A phrase is left out if a
    longer one around it occurs at least ``covered_percent`` % as often.  Ties go
    to the larger ``a``, then to the phrase that sorts first by its bytes.

    All counts are exact and over all rows, repeated ones too; ``n`` is the
    number of words of the language.  NULL and empty texts have no words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = store(count_words(docs), "phrase-words").rows
    phrases = count_phrases(docs, words, depth, least, budget)
    counts = phrases.select("lang", "phrase", "n").unionByName(words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n"))
    found = phrases.withColumnRenamed("n", "a")
    free = (
        _weakest_cuts(found, counts).join(_inside_longer(found), ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).drop("longer")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked within shares of a language first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    best = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
