"""Near-duplicate documents by MinHash.

Documents are compared by their sets of word shingles.  Equal sets are merged
first, so thousands of exact copies cost one signature.  Each remaining set
gets many universal-hash minima; runs of minima (bands) are hashed into
buckets, and sets sharing a bucket are candidates.  A candidate pair must agree
in its signatures and then in the full shingle sets.

Within a bucket, sets are not compared all with all.  Each is compared with the
first one it shares a bucket with, which joins most of a group, and then with a
few random members of the bucket's largest component.  Where a bucket still
holds several components, an exact filter names the pairs left: two sets as
alike as asked must share one of their few rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.components import connected_components
from odflow.llm.storage import key_to_id, row_key, store

MINIMA = 256
#: Of pairs just as alike as asked, at most this share may have no band in common.
MISSED = 5e-5
DRAWN = 16
_SLICE_BYTES = 1 << 19
_COUNTERS = 1 << 18

_SIGNED = (
    "key long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"
)
_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_FACTORS = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up[:n], self.down


_table = _PowerTable()


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    A text of fewer than ``size`` words has one shingle, the whole sequence; a
    text without words has none.  Words are separated by ASCII white space and
    compared with A-Z lower-cased.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    start, end = edge[0::2], edge[1::2]
    up, down = _table.upto(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up, dtype=np.uint64)))
    words = _mix((total[end] - total[start]) * down[start])
    bounds = np.concatenate(([0], np.searchsorted(start, ends_of_texts)))
    rolled = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size if len(rolled) else 0):
        rolled = _mix(rolled * _BASE + words[k : k + len(rolled)])
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= size:
            own = np.sort(rolled[low : high - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif high > low:
            whole = np.full(1, high - low, dtype=np.uint64)
            for w in words[low:high]:
                whole = _mix(whole * _BASE + w)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about half a megabyte, so that work arrays stay in the cache."""
    low = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= _SLICE_BYTES:
            yield low, i + 1
            low, held = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of each non-empty set under every hash function, one row per set."""
    x = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets[:-1]]))).astype(np.int64)
    out, h = np.empty((len(_FACTORS), len(sets)), dtype=np.uint64), np.empty_like(x)
    for k, (a, b) in enumerate(zip(_FACTORS, _OFFSETS, strict=True)):
        np.multiply(x, a, out=h)
        np.add(h, b, out=h)
        np.minimum.reduceat(h, starts, out=out[k])
    return out.T


def band_width(percent: int) -> int:
    """Minima in a band: as many as still let pairs of this similarity share a band."""
    for width in range(MINIMA, 1, -1):
        if (1 - (percent / 100) ** width) ** (MINIMA // width) <= MISSED:
            return width
    return 1


def _sign(shingle_size: int, percent: int):
    width = band_width(percent)
    n_bands = MINIMA // width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_no = np.arange(n_bands, dtype=np.uint64)
        for batch in batches:
            keys, texts = batch.column(0), [t or b"" for t in batch.column(1).to_pylist()]
            for low, high in _slices(texts):
                sets = shingle_sets(texts[low:high], shingle_size)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                signature: list = [None] * len(sets)
                if full:
                    minima = _signatures([sets[i] for i in full])
                    rolled = np.broadcast_to(band_no, (len(full), n_bands)).copy()
                    for k in range(width):
                        rolled = _mix(rolled * _BASE + minima[:, k : n_bands * width : width])
                    short = (minima >> np.uint64(24)).astype(np.uint8)
                    for i, row, s in zip(full, rolled.view(np.int64), short, strict=True):
                        bands[i], signature[i] = row, s.tobytes()
                sums = [(_mix(s).sum(dtype=np.uint64), _mix(s ^ _BASE).sum(dtype=np.uint64)) for s in sets]
                digest = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.slice(low, high - low), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                        pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary()),
                    ],
                    names=["key", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return run


def _agreeing(percent: int):
    """Keep pairs whose signatures agree as those of linked sets do.

    One byte of each minimum is kept, so unequal minima agree once in 256.
    The bound lies six standard deviations under the agreement expected at the
    threshold: a pair that belongs together passes.
    """
    n, j = MINIMA, percent / 100
    least = n * j - 6 * np.sqrt(n * j * (1 - j))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (2, 3))
                same = (left == right).reshape(batch.num_rows, n).sum(axis=1)
                yield batch.select([0, 1]).filter(pa.array(same >= least))

    return run


def _linked(percent: int, shingle_size: int):
    """Keep pairs whose full shingle sets have the asked similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct: dict[bytes, int] = {}
            sides = [[distinct.setdefault(t or b"", len(distinct)) for t in batch.column(i).to_pylist()] for i in (2, 3)]
            texts = list(distinct)
            sets = [s for low, high in _slices(texts) for s in shingle_sets(texts[low:high], shingle_size)]
            keep = []
            for left, right in zip(*sides, strict=True):
                a, b = sets[left], sets[right]
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` (a, b) with ``value`` of both ends."""
    left = table.select(F.col("key").alias("a"), F.col(value).alias("left_value"))
    right = table.select(F.col("key").alias("b"), F.col(value).alias("right_value"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left_value", "right_value")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_size: int = 5, percent: int = 80,
) -> DataFrame:
    """Group documents linked, directly or through others, by shingle similarity.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their shingle sets.  Returns one row per input row: the id, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (the row holds
    that id).

    * A NULL or blank text has no shingles and is linked with nothing.
    * Rows repeating an id count as one document: their groups are joined.
    * Rows without an id group by text like others, and stand after all ids
      when the smallest is chosen; a group of only such rows has a NULL
      ``component_id``, and ``kept`` is true for the text that leads it.
    * Other columns are ignored; an empty table gives an empty result.
    """
    groups = _groups(docs, id_col, text_col, shingle_size, percent)
    return groups.select(
        key_to_id(F.col("key")).alias(id_col), "n_shingles",
        key_to_id(F.col("component")).alias("component_id"), (F.col("key") == F.col("component")).alias("kept"),
    )


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle_size: int, percent: int) -> DataFrame:
    """``(key, n_shingles, component)`` of every row."""
    spark = docs.sparkSession
    texts = docs.select(
        row_key(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).cast("binary").alias("text")
    )
    signed = store(texts.mapInArrow(_sign(shingle_size, percent), _SIGNED), "signatures").rows
    worded = signed.where("n_shingles > 0")
    sets = worded.groupBy("set_a", "set_b").agg(F.min("key").alias("node"))
    nodes = store(
        worded.join(sets, ["set_a", "set_b"]).where("key = node").select("key", "bands", "signature"), "nodes"
    ).rows
    members = nodes.select(F.col("key").alias("node"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    open_buckets = store(members.join(shared, "bucket").select("bucket", "node", "first").distinct(), "buckets")
    wanted = open_buckets.rows.select(F.col("node").alias("key")).distinct()
    compared = store(texts.join(wanted, "key", "left_semi"), "texts").rows

    def confirm(pairs: DataFrame) -> DataFrame:
        exact = _with_both(pairs, compared, "text").mapInArrow(_linked(percent, shingle_size), "a long, b long")
        return store(exact, "links").rows

    def link(pairs: DataFrame) -> DataFrame:
        return confirm(_with_both(pairs, nodes, "signature").mapInArrow(_agreeing(percent), "a long, b long").distinct())

    # Most members of a group are linked with the first member they share a bucket with.
    links = link(
        open_buckets.rows.groupBy(F.col("node").alias("b")).agg(F.min("first").alias("a")).where("a < b").select("a", "b")
    )
    found = store(connected_components(links), "components").rows
    # Of a group whose members differ more, parts are still apart: most join through members drawn at random.
    links = links.union(link(_with_drawn(_mixed(open_buckets.rows, found))))
    found = store(connected_components(links), "components").rows
    left = _mixed(open_buckets.rows, found).select(F.col("node").alias("key")).distinct()
    rare = _rarest_shingles(store(compared.join(left, "key", "left_semi"), "texts").rows, shingle_size, percent)
    unsettled = store(_mixed(rare, found), "buckets").rows
    largest = unsettled.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", "count").alias("largest"))
    alone = unsettled.join(largest, "bucket").where("component <> largest").select(
        "bucket", F.col("node").alias("other"), F.col("component").alias("apart"), F.col("rest").alias("other_rest"),
        F.col("size").alias("other_size"),
    )
    # Shingles after the first shared one are all two sets can still have in common.
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    # Nearly all pairs that pass have agreeing signatures, so their full sets are compared at once.
    links = links.union(confirm(
        unsettled.join(alone, "bucket").where("component <> apart").where(enough)
        .select(F.least("other", "node").alias("a"), F.greatest("other", "node").alias("b")).distinct()
    ))
    found = store(connected_components(links), "components").rows

    # Rows that repeat an id may hold different texts: the id joins their groups.
    if not signed.groupBy("key").count().where("count > 1").isEmpty():
        copies = worded.join(sets, ["set_a", "set_b"]).where("key <> node").select(F.col("key").alias("a"), F.col("node").alias("b"))
        found = store(connected_components(links.union(copies)), "components").rows
    return _labelled(signed, sets, found)


def _mixed(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``buckets`` whose bucket holds several components, with each node's component."""
    placed = buckets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return placed.join(mixed.select("bucket"), "bucket")


def _with_drawn(mixed: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node outside its bucket's largest component and ``DRAWN`` random members of that component.

    A node in several buckets takes the one with the largest such component, so
    the pairs grow with the nodes, not with the size of a group.
    """
    drawn = F.array(*[F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(DRAWN)])
    parts = mixed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), drawn.alias("drawn"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "component", "drawn")).alias("largest"))
    apart = mixed.join(largest, "bucket").where("component <> largest.component").groupBy("node").agg(F.max("largest").alias("largest"))
    return apart.select("node", F.explode(F.array_distinct("largest.drawn")).alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _rarest_shingles(texts: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Each text's rarest shingles (``bucket``), as many as two linked texts can't all lack.

    ``size`` is the number of the text's shingles, ``rest`` how many are no rarer.

    Rarity comes from a table of counts by shingle hash whose size is fixed.  Its
    collisions cost comparisons but no links: any order that all texts share is valid.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            held = [t or b"" for t in batch.column(1).to_pylist()]
            for low, high in _slices(held):
                slots = np.concatenate(shingle_sets(held[low:high], shingle_size)) % np.uint64(_COUNTERS)
                total += np.bincount(slots.astype(np.int64), minlength=_COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(_COUNTERS, dtype=np.int64)
    common[counted["slot"].to_numpy(np.int64)] = counted["n"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, held = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).to_pylist()]
            for low, high in _slices(held):
                for key, own in zip(keys[low:high], shingle_sets(held[low:high], shingle_size), strict=True):
                    n = len(own) - (-(-percent * len(own) // 100)) + 1
                    rarest = own[np.lexsort((own, common[(own % np.uint64(_COUNTERS)).astype(np.int64)]))[:n]]
                    same = np.ones(len(rarest), dtype=np.int64)
                    columns = (rarest.view(np.int64), key * same, len(own) * same, len(own) - np.arange(len(rarest)))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["bucket", "node", "size", "rest"])

    return texts.mapInArrow(choose, "bucket long, node long, size long, rest long")


def _labelled(signed: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Every document with the component of the set it holds."""
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("key"))
    return (
        signed.select("key", "n_shingles", "set_a", "set_b")
        .join(sets, ["set_a", "set_b"], "left").join(found, "node", "left")
        .select("key", "n_shingles", component.alias("component"))
    )


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_size: int = 5, percent: int = 80,
) -> DataFrame:
    """The rows of ``docs`` that lead their near-duplicate group, with all columns.

    Of each group of like texts the row with the smallest id stays; rows without
    an id stand after all others.  Rows that repeat an id with unlike texts are
    in different groups and each can stay.  Documents without words are no
    duplicates of each other and all stay.
    """
    has_words = F.coalesce(F.col(text_col).cast("string").rlike(r"[^\t-\r ]"), F.lit(False))
    # The key stands for id and text, so that a repeated id does not join unlike texts.
    worded = docs.where(has_words).withColumn("__key", F.xxhash64(F.col(id_col), F.col(text_col)))
    groups = _groups(worded.select("__key", text_col), "__key", text_col, shingle_size, percent)
    members = worded.select("__key", F.col(id_col).alias("id")).join(groups.select(F.col("key").alias("__key"), "component").distinct(), "__key")
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "__key")).alias("first")
    leaders = members.groupBy("component").agg(first).select("first.__key")
    return worded.join(leaders, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key").union(docs.where(~has_words))
