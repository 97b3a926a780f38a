"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts and digits
standing for letters.  An Aho-Corasick automaton then finds all lexicon entries
that begin a word in one pass; entries inside an exception phrase don't count.
The summed weight, alone and relative to the text's length, gives the score.

Lexicon, weights and exceptions are learnt from labelled documents: word
beginnings that toxic documents hold far more often than chance allows.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.arrow import in_pieces
from odflow.llm.near_duplicates import shingle_sets
from odflow.llm.storage import store

SHORTEST, LONGEST = 3, 16

# Letters of other scripts, digits and signs, each with the Latin letter it imitates.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "ѕ": "s", "ј": "j", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
# Marks that do not show, and strokes and accents set over a letter.
_UNSEEN = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF, *range(0x300, 0x370)])
# Punctuation, signs, separators and control characters of all scripts.
_BETWEEN_WORDS = {c: " " for c in map(chr, range(0x20000)) if unicodedata.category(c)[0] in "PSZC"}
_FOLD = str.maketrans(_BETWEEN_WORDS | LOOK_ALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)}) | _UNSEEN  # full-width a to z


def fold(text: str) -> str:
    """Lower-case words in Latin letters, each after one or more spaces."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass(frozen=True)
class Model:
    """What a score is made of.

    ``weights``: folded word beginnings (a closing space asks for the whole
    word).  ``exceptions``: folded phrases inside which nothing counts.
    ``intercept``, ``by_weight``, ``by_density``: the logistic curve.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    intercept: float = -2.0
    by_weight: float = 0.0
    by_density: float = 0.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for phrase, weight in [*self.weights.items(), *((e, 0.0) for e in self.exceptions)]:
            found.add_word(f" {phrase}", (len(phrase) + 1, weight, phrase in self.exceptions))
        if not len(found):
            return None
        found.make_automaton()
        return found


def evidence(automaton: ahocorasick.Automaton | None, text: str) -> tuple[float, float]:
    """Summed weight of the matches, on a log scale: in all, and per hundred words."""
    if automaton is None:
        return 0.0, 0.0
    folded = fold(text)
    best: dict[int, float] = {}
    excused = []
    for end, (length, weight, exception) in automaton.iter(folded):
        start = end - length + 1
        if exception:
            excused.append((start, end))
        else:
            best[start] = max(weight, best.get(start, 0.0))
    excused.sort(reverse=True)
    total, reach = 0.0, 0
    for at, weight in sorted(best.items()):
        while excused and excused[-1][0] <= at:
            reach = max(reach, excused.pop()[1])
        if at >= reach:  # the space that ends an exception begins the next word
            total += weight
    words = len(folded.split()) if total else 1
    return float(np.log1p(total)), float(np.log1p(100 * total / max(words, 20)))


def _without_near_copies(texts: DataFrame) -> DataFrame:
    """Thin out groups of near copies, whose common words would all look telling.

    Near copies of one label mostly share the least hash of their shingles; of
    rows that do, one stays.  A few such hashes in turn leave little of a group.
    """
    names = [f"least_{i}" for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
        for batch in in_pieces(batches):
            sets = shingle_sets([t.encode("utf-8", "surrogatepass") for t in batch.column(0).to_pylist()], 3)
            least = [(s[:, None] * factors).min(axis=0) if len(s) else np.zeros(4, np.uint64) for s in sets]
            hashes = np.array(least, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(hashes[:, i]) for i in range(4))], names=["text", "toxic", *names])

    thinned = texts.select("text", "toxic").mapInArrow(run, "text string, toxic int, " + ", ".join(f"{n} long" for n in names))
    for name in names:
        thinned = thinned.dropDuplicates(["toxic", name])
    return thinned.select("text", "toxic")


def _covered_by(entries: frozenset[str]):
    """Keep the words that begin with one of the entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [any(w[:n] in entries for n in range(SHORTEST, len(w))) for w in batch.column(0).to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return run


def _beginnings(texts: DataFrame) -> DataFrame:
    """``(toxic, beginning, docs)``: documents of each label with a word so beginning, partly summed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(fold(text).split())
                counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
                counts[toxic].update({f"{w} " for w in words if SHORTEST <= len(w) < LONGEST})
        for toxic, own in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([toxic] * len(own), pa.int32()), pa.array(list(own), pa.string()), pa.array(list(own.values()), pa.int64())],
                names=["toxic", "beginning", "docs"],
            )

    return texts.select("text", "toxic").mapInArrow(run, "toxic int, beginning string, docs long")


def _surprise(hits: np.ndarray, other: np.ndarray, rate: float) -> np.ndarray:
    """Log-likelihood ratio of ``hits`` among ``hits + other`` against the base rate."""
    n = hits + other
    with np.errstate(divide="ignore", invalid="ignore"):
        own = np.where(hits > 0, hits * np.log(hits / (n * rate)), 0.0)
        rest = np.where(other > 0, other * np.log(other / (n * (1 - rate))), 0.0)
    return own + rest


def choose_entries(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Lexicon weights from documents counted by word beginning (toxic, clean).

    The most surprising beginnings go first, and none of them may begin another.
    Where a longer beginning keeps nearly all toxic documents, it is preferred.
    The weight is the log-odds of the two labels.
    """
    hits, other = (np.array([c[i] for c in counts.values()], dtype=float) for i in (0, 1))
    order = np.argsort(-_surprise(hits, other, toxic / (toxic + clean)), kind="stable")
    names, weights, begun = list(counts), {}, set()
    for b in (names[i] for i in order):
        t, c = counts[b]
        longer = any(counts.get(b + letter, (0, 0))[0] >= 0.9 * t for letter in "abcdefghijklmnopqrstuvwxyz")
        if longer or b.endswith(" ") or b in begun or any(b[:n] in weights for n in range(SHORTEST, len(b))):
            continue
        weights[b] = float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1)))
        begun.update(b[:n] for n in range(SHORTEST, len(b)))
    return weights


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge, beta = np.diag([1e-3, 0.1, 0.1]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_surprise: float = 15.0, exceptions: tuple[str, ...] = ()) -> Model:
    """Fit a model to labelled documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``).

    At most about ``max_rows`` labelled documents are used, chosen by a hash of
    their ids; the bound keeps the lexicon and the fit on one machine.  Texts that
    are equal or nearly so count about once, labels repeated for an id count as toxic if one says so.
    ``exceptions`` adds phrases inside which no match counts.  Rows without id,
    label or text are left out.  Without both kinds of labels, or without a
    telling word, every text gets the same score.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(int(share * 1_000_003)))
    texts = (
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    texts = store(_without_near_copies(texts), "training").rows
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    rate = (toxic + 1) / (toxic + clean + 2)
    plain = Model({}, intercept=float(np.log(rate / (1 - rate))))
    if not toxic or not clean:
        return plain
    counted = _beginnings(texts).groupBy("beginning").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("hits"),
        F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("other"),
    )
    # As many toxic documents as give the asked surprise even without a clean one.
    least = max(3, int(min_surprise / -np.log(rate)))
    rows = counted.where(F.col("hits") >= least).where(F.col("hits") / toxic > F.col("other") / clean).toPandas()
    rows = rows[_surprise(rows["hits"].to_numpy(float), rows["other"].to_numpy(float), toxic / (toxic + clean)) >= min_surprise]
    weights = choose_entries({b: (t, c) for b, t, c in rows.itertuples(index=False)}, toxic, clean)
    if not weights:
        return plain
    usual = counted.where(F.col("beginning").endswith(" ") & (F.col("other") >= 3) & (F.col("hits") / toxic <= F.col("other") / clean))
    excused = usual.select("beginning").mapInArrow(_covered_by(frozenset(weights)), "beginning string")
    phrases = frozenset({r["beginning"] for r in excused.collect()} | {fold(e).strip() + " " for e in exceptions})
    model = Model(weights, phrases)
    seen = _evidence(texts, model, "toxic int").toPandas()
    beta = _fit(seen[["total", "density"]].to_numpy(), seen["toxic"].to_numpy(float))
    return Model(weights, phrases, *map(float, beta))


def _evidence(texts: DataFrame, model: Model, kept: str) -> DataFrame:
    """The column ``kept`` (name and type) with the evidence of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = np.array([evidence(automaton, t or "") for t in batch.column(1).to_pylist()], dtype=float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], names=[name, "total", "density"])

    name = kept.split()[0]
    return texts.select(name, "text").mapInArrow(run, f"{kept}, total double, density double")


def score(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row; ``predicted`` is 1 from ``threshold`` on.

    Whole texts are read.  A NULL or empty text has no evidence and gets the
    lowest score.  Rows without an id and repeated rows are scored like others.
    """
    found = _evidence(docs.select(F.col("doc_id").cast("long"), "text"), model, "doc_id long")
    linear = F.lit(model.intercept) + F.lit(model.by_weight) * F.col("total") + F.lit(model.by_density) * F.col("density")
    chance = 1 / (1 + F.exp(-linear))
    return found.select("doc_id", chance.alias("score"), (chance >= threshold).cast("int").alias("predicted"))


def keep_clean(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = np.array([evidence(automaton, t or "") for t in batch.column("text").to_pylist()], dtype=float).reshape(-1, 2)
            linear = model.intercept + found @ np.array([model.by_weight, model.by_density])
            yield batch.filter(pa.array(1 / (1 + np.exp(-linear)) < threshold))

    return docs.mapInArrow(run, docs.schema)
