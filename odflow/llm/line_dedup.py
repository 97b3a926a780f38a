"""Removal of lines that many documents repeat.

A line store keeps the hashes of all lines seen so far in sorted runs, levelled
by age.  A new batch is merged against the runs: lines they lack form a run of
the batch's own, and lines they have are logged as repeats.  When a level holds
several runs they are compacted into one of the next level.  The runs are
disjoint, so only keys in the repeat log, or frequent within one batch, can be
common; the many lines that occur once are never aggregated again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.storage import Stored, discard, store

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key_a", "key_b"]
#: At most this many line keys are common enough to be broadcast, whatever the corpus holds.
HOT_KEYS = 10_000


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineStore:
    """Sorted runs of line keys, each with its number of documents and the largest document key."""

    def __init__(self, spark: SparkSession, fan_out: int = 3) -> None:
        self.spark, self.fan_out = spark, fan_out
        self.levels: list[list[Stored]] = [[]]
        self.repeats: list[Stored] = []

    def runs(self) -> list[Stored]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Merge a batch (``key_a``, ``key_b``, ``doc``; one row per line and document) into the store."""
        batch = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
        if not self.runs():
            self.levels[0].append(store(batch.sortWithinPartitions(*KEY), "run"))
            return
        batch = store(batch, "batch")
        known = reduce(DataFrame.unionAll, [run.rows.select(*KEY) for run in self.runs()])
        self.repeats.append(store(batch.rows.join(known, KEY, "left_semi"), "repeats"))
        self.levels[0].append(store(batch.rows.join(known, KEY, "left_anti").sortWithinPartitions(*KEY), "run"))
        discard(self.spark, batch)
        self._compact()

    def _compact(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) < self.fan_out:
                return
            merged = reduce(DataFrame.unionAll, [run.rows for run in level])
            run = store(merged.repartition(*KEY).sortWithinPartitions(*KEY), "run")
            for old in level:
                discard(self.spark, old)
            level.clear()
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(run)

    def common(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with that number and the largest document key."""
        first = reduce(DataFrame.unionAll, [run.rows for run in self.runs()])
        if not self.repeats:
            return first.where(F.col("docs") >= min_docs)
        again = reduce(DataFrame.unionAll, [r.rows for r in self.repeats]).groupBy(*KEY).agg(
            F.sum("docs").alias("more"), F.max("last").alias("later")
        )
        return first.join(again, KEY, "left").select(
            *KEY, (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("last", "later").alias("last")
        ).where(F.col("docs") >= min_docs)


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3, batches: int = 4,
) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the last document.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; shorter ones than ``min_chars`` always stay.  A common line
    stays only in the rows with the largest id holding it.  Returns all columns
    of ``docs`` with the shortened text, and ``n_lines`` (before) and
    ``n_dropped``.  Columns of those two names are replaced.

    * A NULL text counts as one empty line and becomes an empty text.
    * Equal rows count as one document.  Rows repeating an id with other texts
      count on their own, and each keeps the line if the id is the largest.
    * Rows without an id stand before all others, so they lose a common line
      unless all its rows are without one.
    """
    spark = docs.sparkSession
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    version = F.xxhash64(text)  # tells rows apart that repeat an id
    lines = (
        docs.select(doc.alias("doc"), version.alias("version"), F.posexplode(F.split(text, "\n", -1)).alias("place", "line"))
        .select("doc", "version", "place", line_key(F.col("line")).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc", "version", "place", F.xxhash64("line").alias("key_a"), F.xxhash64("line", F.lit(1)).alias("key_b"))
    )
    found = store(lines.withColumn("batch", F.pmod(F.xxhash64("doc", "version"), F.lit(batches)).cast("int")), "lines").rows
    seen = LineStore(spark)
    for batch in range(batches):
        own = found.where(F.col("batch") == batch)
        seen.add(own.select("doc", "version", *KEY).distinct())
    common = store(seen.common(min_docs), "common").rows

    # No more than HOT_KEYS keys can each hold this share of all lines: they are safe to broadcast.
    hot = F.col("docs") * HOT_KEYS >= max(1, found.count())
    places = found.select("doc", "version", "place", *KEY)
    dropped = places.join(F.broadcast(common.where(hot)), KEY).unionAll(places.join(common.where(~hot), KEY))
    return _without(docs.withColumns({"__doc": doc, "__version": version}), dropped.where("doc < last"), text, text_col)


def _without(docs: DataFrame, dropped: DataFrame, text: Column, text_col: str) -> DataFrame:
    """``docs`` without the lines at the dropped places."""
    places = dropped.groupBy(F.col("doc").alias("__doc"), F.col("version").alias("__version")).agg(F.array_sort(F.collect_set("place")).alias("__places"))
    # One byte per line up to the last dropped one: X where it goes.  A byte is read in constant time.
    marks = F.array_join(
        F.transform("__places", lambda p, i: F.concat(
            F.repeat(F.lit("."), p - F.when(i > 0, F.get("__places", i - 1)).otherwise(-1) - 1), F.lit("X"))), "",
    )
    marked = places.select("__doc", "__version", F.size("__places").cast("long").alias("__dropped"), marks.cast("binary").alias("__marks"))
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda _, i: F.substring("__marks", i + 1, F.lit(1)) != F.lit(b"X"))
    joined = docs.join(marked.hint("shuffle_hash"), ["__doc", "__version"], "left")
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce("__dropped", F.lit(0).cast("long")),
        text_col: F.when(F.col("__dropped").isNull(), text).otherwise(F.array_join(kept, "\n")),
    }).drop("__doc", "__version", "__dropped", "__marks")
