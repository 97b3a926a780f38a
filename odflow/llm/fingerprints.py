"""Fingerprints of documents from content-defined chunks.

A rolling gear hash over a text's bytes picks the cut points, so an insertion
or a moved passage changes only the chunks around it.  Cutting is normalised:
short chunks need a rarer hash value to end than long ones, which keeps lengths
near the mean.  A document's fingerprint is its set of chunk digests with their
lengths; how much of a document another one contains is the share of its
characters whose chunks the other has too.

An edit inside a chunk changes its digest but not its beginning.  A chunk
therefore has a digest for each of a few beginnings too, which stand for the
text they add.  So texts too short for a whole chunk to survive an edit
are still alike, by the same rule as all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from odflow.llm.arrow import in_pieces

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 24, 64, 256
#: Ends of the beginnings of a chunk that have digests of their own, in bytes.
BEGINNINGS = (12, 24, 48, 96, 192)
_WINDOW = 32
_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)
_RARE, _COMMON = np.uint32(0xFF000000), np.uint32(0xF0000000)

Chunks = dict[str, int]


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 32 bytes that end there."""
    h = _GEAR[data]
    span = 1
    while span < _WINDOW:
        h[span:] += h[:-span] << np.uint32(span)
        span *= 2
    return h


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; the last is its length."""
    n = len(data)
    if n <= MIN_CHUNK:
        return [n] if n else []
    h = _gear_hashes(np.frombuffer(data, dtype=np.uint8))
    common = np.flatnonzero((h & _COMMON) == 0) + 1
    rare = np.flatnonzero((h & _RARE) == 0) + 1
    ends, at = [], 0
    while at < n:
        cut = min(at + MAX_CHUNK, n)
        i = int(np.searchsorted(rare, at + MIN_CHUNK))
        if i < len(rare) and rare[i] < at + MEAN_CHUNK:
            cut = int(rare[i])
        else:
            i = int(np.searchsorted(common, at + MEAN_CHUNK))
            if i < len(common):
                cut = min(cut, int(common[i]))
        ends.append(cut)
        at = cut
    return ends


def chunk_set(text: str) -> Chunks:
    """Digest to length in bytes, for each distinct chunk of ``text`` and its beginnings.

    The length is what a beginning adds to the one before it, so that the
    lengths of a chunk's digests add up to its own.
    """
    data = text.encode("utf-8", "surrogatepass")
    chunks, start = {}, 0
    for end in cut_points(data):
        at, digest = start, blake2b(digest_size=6)
        for stop in (*(start + n for n in BEGINNINGS if start + n < end), end):
            digest.update(data[at:stop])
            chunks[digest.hexdigest()] = stop - at
            at = stop
        start = end
    return chunks


def fingerprint(chunks: Chunks) -> str:
    """The chunk set as text: ``digest:length`` in digest order."""
    return " ".join(f"{digest}:{length}" for digest, length in sorted(chunks.items()))


def containment(chunks: Chunks, other: Chunks) -> float:
    """Share of a document, by length, whose chunks ``other`` has; 1 for two empty texts."""
    if not chunks:
        return float(not other)
    return sum(n for digest, n in chunks.items() if digest in other) / sum(chunks.values())


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """``(id, text, next_text)``: each row with the text of the row after it by id; the last has the first's.

    Rows are dealt out by id ranges whose bounds are ids of the table.  A row
    on a bound also goes to the range before it, so each range holds the row
    that follows its last one and texts are shuffled once.  Rows repeating an
    id follow each other by text.  Rows without an id have no next text.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = ranges or max(tasks, min(4 * tasks, 1000))  # several ranges to a task even out its load
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    steps = [i / n for i in range(n)]
    least, bounds = rows.agg(F.min("id"), F.percentile_approx("id", steps, 10_000)).first()
    bounds = sorted({least, *(bounds or [])} - {None})
    if not bounds:
        return rows.withColumn("next_text", F.lit(None).cast("string")).withColumnRenamed("id", id_col)
    starts = F.array(*map(F.lit, bounds))
    own = F.size(F.filter(starts, lambda b: b <= F.col("id"))) - 1
    before = F.pmod(own - 1, F.lit(len(bounds)))
    dealt = rows.where("id is not null").withColumn(
        "place",
        F.explode(
            F.when(
                F.array_contains(starts, F.col("id")),
                F.array(F.struct(own.alias("part"), F.lit(0).alias("ahead")), F.struct(before.alias("part"), F.lit(1).alias("ahead"))),
            ).otherwise(F.array(F.struct(own.alias("part"), F.lit(0).alias("ahead"))))
        ),
    ).select("id", "text", "place.part", "place.ahead")
    schema = StructType([StructField("id", LongType()), *rows.select("text", F.col("text").alias("next_text")).schema.fields])
    followed = (
        dealt.repartition(tasks, "part").sortWithinPartitions("part", "ahead", "id", "text")
        .select("part", "ahead", F.col("id").cast("long"), "text").mapInArrow(_pair_up, schema)
    )
    nameless = rows.where("id is null").select(F.col("id").cast("long"), "text", F.lit(None).cast("string").alias("next_text"))
    return followed.union(nameless).withColumnRenamed("id", id_col)


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the text of the next one; of the rows ahead only the first is read."""
    held = None
    for batch in in_pieces(batches):
        out: list = []
        for part, ahead, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held is not None and held[0] == part:
                out.append((held[1], held[2], text))
            held = None if ahead else (part, key, text)
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.string()), pa.array([r[2] for r in out], pa.string())],
            names=["id", "text", "next_text"],
        )


def splice(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compare_with_edits(pairs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Fingerprint each text, its edited form and its likeness to that and to the next text.

    Takes rows of ``with_next_text``.  The edited form is ``splice(text,
    next_text)``.  Returns ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the containments ``near_edited`` and
    ``near_next``.  Without a next text the last half is only cut off and
    ``near_next`` is NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following: tuple[str | None, Chunks] = (None, {})  # mostly the text of the next row
        for batch in in_pieces(batches):
            out = []
            for key, text, other in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                edited = splice(text, other or "")
                own = following[1] if text == following[0] else chunk_set(text)
                after, following = chunk_set(edited), (other, chunk_set(other or ""))
                out.append((
                    key, len(text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), fingerprint(own),
                    fingerprint(after), containment(own, after), None if other is None else containment(own, following[1]),
                ))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2))],
                names=[id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = (
        f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return pairs.select(id_col, "text", "next_text").mapInArrow(run, schema)
