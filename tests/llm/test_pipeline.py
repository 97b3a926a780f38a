"""The corpus pipeline's stages, joined by written tables."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from odflow.llm.queries import tokenizer_file
from odflow.session import checkpoint_root


def test_sequences_follow_the_mix_when_files_differ_in_size(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(1200)]
    rows = [(i, text, "rare" if i % 12 == 0 else "common") for i, text in enumerate(texts)]
    source = {i: s for i, _, s in rows}
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    ordered = mixed.collect()
    # The rare source runs out early in the mix; the larger file, which Spark reads first, holds what follows.
    for part in (ordered[:300], ordered[300:]):
        spark.createDataFrame(part, mixed.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "mixed"))
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(str(tmp_path / "mixed")), "").select("doc_id", "sequence_id").collect()
    place = {number: k for k, number in enumerate(sorted({p["sequence_id"] for p in pieces}))}
    rare = [place[p["sequence_id"]] / len(place) for p in pieces if source[p["doc_id"]] == "rare"]
    assert min(rare) < 0.1 and max(rare) < 0.6


@pytest.fixture
def corpus(spark, tmp_path):
    """Made-up documents: one in ten is toxic; 300 to 302 share a line, 303 and 304 are near copies, 305 is blank, 306 NULL."""
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    rows = []
    for i in range(300):
        own = words(60)
        if i % 10 == 0:
            own[5] = own[40] = "vilexa"  # a made-up insult
        rows.append((i, " ".join(own)))
    shared, copy = "this line stands in three documents", words(80)
    rows += [(i, f"{' '.join(words(30))}\n{shared}\n{' '.join(words(5))}") for i in (300, 301, 302)]
    rows += [(303, " ".join(copy)), (304, " ".join([*copy, "more"])), (305, ""), (306, None)]
    table = [(i, text, "en", "web" if i % 3 else "books", len(text or "")) for i, text in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 10 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    expected = {i: text or "" for i, text in rows if i >= 300 or i % 10}
    del expected[304]
    for i in (300, 301):
        expected[i] = expected[i].replace(f"{shared}\n", "")
    return str(tmp_path), expected


def read_texts(pieces):
    """The text of each document, put together from its pieces."""
    tokenizer, ids = Tokenizer.from_file(tokenizer_file()), {}
    for r in pieces.orderBy("doc_id", "start").collect():
        ids.setdefault(r["doc_id"], []).extend(int.from_bytes(r["ids"][k : k + 4], "little") for k in range(0, len(r["ids"]), 4))
    return {i: tokenizer.decode(own[:-1], skip_special_tokens=False) for i, own in ids.items()}


def test_a_broken_off_run_goes_on_where_it_stopped(spark, corpus, tmp_path, monkeypatch):
    folder, expected = corpus
    kept, stages, ran = str(tmp_path / "run"), list(corpus_pipeline.STAGES), []

    def broken(*_):
        raise OSError("made up for the test")

    def noted(name, stage):
        return name, lambda *given: ran.append(name) or stage(*given)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixing", broken), stages[4]])
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.run(spark, folder, kept)
    assert [name.rsplit("-", 1)[0] for name in os.listdir(kept)] == ["3-near_duplicates"]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    assert read_texts(corpus_pipeline.run(spark, folder, kept)) == expected
    assert ran == ["mixing", "packing"]
    assert read_texts(corpus_pipeline.run(spark, folder, kept)) == expected
    assert ran == ["mixing", "packing"]


def test_a_run_leaves_only_its_result(spark, corpus):
    def tables():
        return {path for path, _, files in os.walk(checkpoint_root(spark)) if "_SUCCESS" in files}

    before = tables()
    assert read_texts(corpus_pipeline.run(spark, corpus[0])) == corpus[1]
    (left,) = tables() - before
    assert "5-packing" in left
