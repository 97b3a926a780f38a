"""Language models: sums over segmentations against brute force, and accuracy on made-up languages."""

from __future__ import annotations

import base64
import random
from math import log

import numpy as np
import pyarrow as pa
import pytest

from odflow.llm.language import Pieces, expected_counts, identify, learn, letter_words, log_likelihood, read_pieces

SOME = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"bab", b" ab", b"abab"]


def segmentations(word: bytes):
    if not word:
        yield []
    for piece in SOME:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(word[len(piece) :]))


def made_up_words(rng: random.Random) -> list[str]:
    return ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 10))) for _ in range(40)]


def test_probability_sums_all_segmentations():
    chance = np.random.default_rng(1).dirichlet(np.ones(len(SOME)), 3).T
    words = made_up_words(random.Random(1))
    found = log_likelihood(Pieces(SOME), chance, pa.array(words))
    for word, row in zip(words, found, strict=True):
        ways = [[SOME.index(p) for p in way] for way in segmentations(b" " + word.encode())]
        assert row == pytest.approx([log(sum(np.prod(c[way]) for way in ways)) for c in chance.T])


def test_expected_counts_weigh_all_segmentations():
    chance = np.random.default_rng(2).dirichlet(np.ones(len(SOME)), 2).T
    words = made_up_words(random.Random(2))
    language, n = np.arange(len(words)) % 2, np.arange(len(words)) + 1
    expected = np.zeros(chance.shape)
    for word, own, times in zip(words, language, n, strict=True):
        ways = [[SOME.index(p) for p in way] for way in segmentations(b" " + word.encode())]
        weights = np.array([np.prod(chance[way, own]) for way in ways])
        for way, weight in zip(ways, times * weights / weights.sum(), strict=True):
            np.add.at(expected[:, own], way, weight)
    assert expected_counts(Pieces(SOME), chance, pa.array(words), language, n) == pytest.approx(expected)


def test_words_are_lower_case_runs_of_letters():
    texts = pa.array(["Él 4x, don't\n", None, "", " 42 ", "x" * 60])
    words, codes, bounds = letter_words(texts)
    found = words.take(pa.array(codes)).to_pylist()
    assert [[w for w in found[a:b] if w] for a, b in zip(bounds, bounds[1:], strict=False)] == [
        ["él", "x", "don", "t"], [], [], [], ["x" * 24, "x" * 24, "x" * 12]]


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("pieces") / "ranks"
    pieces = [b" ka", b"ka", b"li", b"mo", b" su", b"ra", b"Ka", b"4", b"\xc3"]
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    return str(path)


def test_vocabulary_covers_every_byte(vocabulary):
    pieces = read_pieces(vocabulary)
    assert b"Ka" not in pieces and b" ka" in pieces and {bytes([b]) for b in range(256)} <= set(pieces)


def test_languages_are_told_apart(spark, vocabulary):
    # Two made-up languages that prefer different syllables; odd rows are blank or hold no or unseen letters.
    rng = random.Random(7)

    def text(favoured):
        return " ".join("".join(rng.choice(favoured * 3 + ["ka", "li", "mo", "su", "ra"]) for _ in range(3)) for _ in range(20))

    rows = [(i, text(["ka", "li"] if i % 2 else ["su", "ra"]), "kali" if i % 2 else "sura", None) for i in range(400)]
    odd = [(1000, None, None, 1), (1001, "", "kali", 1), (1002, "12 !", None, 1), (None, "KALI KALI " * 20000, None, 1), (1003, "漢" * 50, None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, language long")
    model = learn(docs.where("doc_id % 5 <> 0"), vocabulary)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(docs, model).collect()}
    assert len(found) == 405 and all(0 <= score <= 1 for _, score in found.values())
    held_out = [found[i][0] == lang for i, _, lang, _ in rows if i % 5 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert [found[i][0] for i in (1000, 1001, 1002, None)] == ["und", "und", "und", "kali"]
    assert found[1003][0] in ("kali", "sura")


def test_without_training_rows_every_text_is_undetermined(spark, vocabulary):
    docs = spark.createDataFrame([(1, "ka li", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify(docs, learn(docs, vocabulary)).collect()] == [(1, "und", 0.0)]
    assert identify(docs.limit(0), learn(docs, vocabulary)).count() == 0
