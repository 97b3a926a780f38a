"""Archives, toxicity and vector search on extreme and mixed inputs, against plain versions."""

from __future__ import annotations

import gzip
import io
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from odflow.llm import nearest, toxicity, warc


def archive(payloads: list[bytes]) -> bytes:
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: {}\r\n\r\n"
    return b"".join(head.format(i, len(p)).encode() + p + b"\r\n\r\n" for i, p in enumerate(payloads))


@pytest.mark.parametrize("payloads", [
    [], [b""], [b"\r\n\r\n"] * 3, [b"a" * 5_000_000, b"", b"b" * (1 << 20)], [bytes([i % 251]) * (i * 37 % 5000) for i in range(3000)],
])
def test_records_of_any_size_become_members(payloads):
    whole = archive(payloads)
    middle = len(whole) // 3
    for packed in (gzip.compress(whole), gzip.compress(whole[:middle]) + gzip.compress(b"") + gzip.compress(whole[middle:])):
        target, index = io.BytesIO(), io.BytesIO()
        assert warc.rewrite(io.BytesIO(packed), target, index) == len(payloads)
        assert gzip.decompress(target.getvalue() or gzip.compress(b"")) == whole
        assert len(index.getvalue().splitlines()) == len(payloads)


def test_a_broken_off_archive_is_an_error():
    whole = archive([b"x" * 1000])
    for end in (20, len(whole) - 500):
        with pytest.raises(ValueError, match="the archive ends"):
            warc.rewrite(io.BytesIO(gzip.compress(whole[:end])), io.BytesIO(), io.BytesIO())


def test_little_of_a_highly_compressible_archive_is_held():
    stream = warc._Inflated(io.BytesIO(gzip.compress(b"\0" * 50_000_000)))
    assert sum(map(len, stream.read(50_000_000))) == 50_000_000
    assert len(stream.held) <= 1 << 20


def test_toxic_weight_equals_a_word_by_word_count():
    # Made-up insults; the exceptions are words and a phrase that begin alike but are harmless.
    model = toxicity.Model({"vilex": 2.0, "vilexon": 3.0, "grub ": 1.5}, frozenset({"vilexar ", "dear grub "}))
    found = model.automaton()
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.choice(["vilexa", "vilexons", "vilexar", "grub", "grubs", "dear", "w1"]) for _ in range(rng.randrange(1, 40))]
        total = 0.0
        for before, word in zip(["", *words], words, strict=False):
            if word.startswith("vilex") and word != "vilexar":
                total += 3.0 if word.startswith("vilexon") else 2.0
            if word == "grub" and before != "dear":
                total += 1.5
        weight, density = toxicity.evidence(found, " ".join(words))
        assert weight == pytest.approx(np.log1p(total))
        assert density == pytest.approx(np.log1p(100 * total / max(len(words), 20)))


@pytest.mark.parametrize("text", ["“vilexa”", "«vilexa»", "¡vilexa!", "so—vilexa", "…vilexa", "v̶i̶lexa", "🙂vilexa", "vilexar vilexa", "VІLЕХА"])
def test_signs_do_not_hide_a_word(text):
    found = toxicity.Model({"vilexa": 2.0}, frozenset({"vilexar "})).automaton()
    assert toxicity.evidence(found, text)[0] == pytest.approx(np.log1p(2.0))


def test_only_vectors_of_equal_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    rng = np.random.default_rng(3)
    table = {i: np.round(rng.normal(size=(3, 5, 8)[i % 3]), 1) for i in range(400)}
    rows = [(i, v.tolist()) for i, v in table.items()] + [(1000, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = defaultdict(list)
    for r in nearest.top_matches(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * v).astype(int) for i, v in table.items()}
    for q in range(0, 400, 50):
        scores = [(-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        assert found[q] == [(i, -score) for score, i in sorted(scores)[:5]]
    assert set(found) == set(range(0, 400, 50))
