"""Escaped control strings, stored chats and texts that are hard to tokenise."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odflow.llm import chat, packing
from odflow.llm.queries import tokenizer_file


def test_no_control_string_is_left_in_an_escaped_text():
    # Made-up texts from pieces of control strings.
    template = chat.Template()
    codec, rng = chat.Codec(template), random.Random(5)
    parts = [*template.control_strings, "\\", "<", "[", "/", ">", "]", "s", "INST", "x\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        escaped = codec.escape(text)
        assert codec.unescape(escaped) == text
        for role in ("user", "assistant", "tool"):
            (opening, _), (said, _), (closing, _) = codec.segments(role, text)
            whole = opening + said + closing
            inside = [i for s in template.control_strings for i in range(len(whole)) if whole.startswith(s, i)]
            assert not any(len(opening) <= i < len(opening) + len(said) for i in inside)


def test_templates_that_cannot_be_escaped_are_refused():
    with pytest.raises(ValueError, match="control strings"):
        chat.Codec(chat.Template(marks={"user": ("|", "||")}))


def test_stored_segments_can_be_put_back_in_order(spark, tmp_path):
    turns = [(c, t, ("user", "assistant")[t % 2], f"[INST] {c} {t}") for c in range(30) for t in range(8)]  # made-up turns
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    formatted.orderBy(F.rand(1)).write.parquet(str(tmp_path / "chats"))
    stored = spark.read.parquet(str(tmp_path / "chats")).repartition("conv_id").sortWithinPartitions("conv_id", "turn_no", "part")
    assert sorted(chat.read_back(stored).collect()) == sorted(chat.read_back(formatted).collect())


def test_hard_texts_have_the_ids_of_the_tokenizer(spark):
    # Made-up extremes: endless white space, one endless word, and a text after a long gap.
    texts = [" " * 2_000_000, "ab" * 300_000, "a" + "\n \t" * 400_000 + "<|endoftext|>b", "漢" * 100_000, None]
    steady, encoder = Tokenizer.from_file(tokenizer_file()), packing.Encoder(tokenizer_file())
    for text in texts[:4]:
        assert np.array_equal(encoder.encode(text), steady.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n"] for r in packing.pack(docs, tokenizer_file()).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert found == {i: len(steady.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
