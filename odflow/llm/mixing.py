"""Interleaving of sources so that every stretch of the corpus holds the target mix.

Each source is cut into blocks of equal length.  By Pfair scheduling, block
``j`` of a source with share ``w`` may go out from slot ``floor(j / w)`` and
must be out by slot ``ceil((j + 1) / w)``; serving the released block with the
earliest deadline meets every deadline.  After any number of slots, each source
is therefore less than one block away from its share.

Shares are ratios of whole weights, so the order of sources repeats after as
many slots as the weights add up to.  One such cycle is worked out from the
weights alone and then joined to the blocks.  When a source runs out, the
others go on in a new cycle with their shares of what remains.
"""

from __future__ import annotations

import heapq
import json
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights are whole numbers that add up to no more than this.
MAX_CYCLE = 100_000
#: Each source is spread over this many parts, so that no task orders a whole source.
PARTS = 1024


def cycle(weights: dict[str, int]) -> list[str]:
    """The source of each slot, by earliest deadline among released blocks; repeats for ever."""
    total = sum(weights.values())
    waiting = [(0, -(-total // w), source, 0) for source, w in sorted(weights.items())]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, j))
        _, source, j = heapq.heappop(ready)
        slots.append(source)
        w = weights[source]
        if j + 1 < w:
            heapq.heappush(waiting, ((j + 1) * total // w, -(-(j + 2) * total // w), source, j + 1))
    return slots


def timetable(weights: dict[str, int], blocks: dict[str, int]) -> list[dict]:
    """Where the blocks of each source go: one entry per source and phase.

    A phase ends with the slot that takes some source's last block.  Its blocks
    of a source run from ``first`` up to ``until``; block ``first + r * share + k``
    takes slot ``start + r * length + places[k]``.
    """
    done = dict.fromkeys(blocks, 0)
    start, entries = 0, []
    while left := {s: w for s, w in weights.items() if done.get(s, 0) < blocks.get(s, 0)}:
        divisor = gcd(*left.values())
        left = {s: w // divisor for s, w in left.items()}
        slots = cycle(left)
        places: dict[str, list[int]] = {s: [] for s in left}
        for place, source in enumerate(slots):
            places[source].append(place)
        ends = []
        for source, own in places.items():
            rounds, k = divmod(blocks[source] - done[source] - 1, left[source])
            ends.append(rounds * len(slots) + own[k] + 1)
        rounds, extra = divmod(min(ends), len(slots))
        for source, own in places.items():
            until = done[source] + rounds * left[source] + sum(place < extra for place in own)
            entries.append({
                "source": source, "first": done[source], "until": until, "share": left[source],
                "start": start, "length": len(slots), "places": own,
            })
            done[source] = until
        start += min(ends)
    return entries


def tempered_weights(blocks: dict[str, int], power: float = 0.5, total: int = 1000) -> dict[str, int]:
    """Weights that grow with a power of a source's size, so that small sources are seen more often."""
    mass = {s: n**power for s, n in blocks.items()}
    return {s: max(1, round(total * m / sum(mass.values()))) for s, m in mass.items()}


def _timetable_rows(spark: SparkSession, entries: list[dict]) -> DataFrame:
    kind = (
        "array<struct<source string, first long, until long, share long, start long, length long, places array<long>>>"
    )
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(entries)), kind)))


def mix(
    docs: DataFrame, weights: dict[str, int] | None = None, block_chars: int = 1 << 16, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Give every document its place in a corpus mixed by the target weights of its sources.

    ``weights`` maps each source to a whole number (sources it lacks get 1);
    without it, ``tempered_weights`` are used.  A block is ``block_chars``
    characters of one source: a document belongs to the block its first
    character falls into, and one longer than a block leaves the following
    blocks short.  Every document is placed once; none is repeated or dropped.

    Adds ``slot`` (the slot of the document's block in the mixed corpus),
    ``block`` (its number in the source) and ``place`` (characters of the source
    before the document).  The mixed order is ``slot, place``.

    * Rows without a source form a source named by the empty string.
    * A NULL text has no characters.  Rows without an id, repeated ids and equal
      rows are placed like any others.  An empty table gives an empty result.
    * Columns named ``slot``, ``block`` or ``place`` are replaced.
    """
    size = F.coalesce(F.char_length(text_col), F.lit(0)).cast("long")
    rows = docs.drop("slot", "block", "place").withColumns({
        "__source": F.coalesce(source_col, F.lit("")), "__size": size, "__spread": F.xxhash64(F.col(id_col), size),
    }).withColumn("__part", F.pmod("__spread", F.lit(PARTS)))

    parts = rows.groupBy("__source", "__part").agg(F.sum("__size").alias("__chars"))
    by_part = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("__before", F.sum("__chars").over(by_part) - F.col("__chars"))
    sizes = parts.groupBy("__source").agg(F.sum("__chars").alias("chars")).toLocalIterator()
    blocks = {row["__source"]: row["chars"] // block_chars + 1 for row in sizes}
    shares = {s: weights.get(s, 1) for s in blocks} if weights else tempered_weights(blocks)
    if sum(shares.values()) > MAX_CYCLE or min(shares.values(), default=1) < 1:
        raise ValueError(f"weights must be positive and add up to at most {MAX_CYCLE}")

    in_part = Window.partitionBy("__source", "__part").orderBy("__spread", id_col).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("__within", F.sum("__size").over(in_part) - F.col("__size"))
        .join(parts.drop("__chars"), ["__source", "__part"])
        .withColumn("place", F.col("__before") + F.col("__within"))
        .withColumn("block", F.floor(F.col("place") / F.lit(block_chars)))
    )
    # One row per source and phase: bounded by the square of the number of sources.
    phases = F.broadcast(_timetable_rows(docs.sparkSession, timetable(shares, blocks)).select(F.struct("*").alias("__phase")))
    since = F.col("block") - F.col("__phase.first")
    in_phase = (F.col("__source") == F.col("__phase.source")) & (since >= 0) & (F.col("block") < F.col("__phase.until"))
    turn = F.floor(since / F.col("__phase.share"))
    slot = F.col("__phase.start") + turn * F.col("__phase.length") + F.get("__phase.places", (since % F.col("__phase.share")).cast("int"))
    return placed.join(phases, in_phase).withColumn("slot", slot).drop(
        "__source", "__size", "__spread", "__part", "__before", "__within", "__phase"
    )
