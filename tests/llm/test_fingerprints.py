"""Fingerprints of short and long texts."""

from __future__ import annotations

import random

import pytest

from odflow.llm import fingerprints


@pytest.mark.parametrize("length", [50, 80, 120, 200, 500])
def test_half_edited_short_texts_stay_alike(length):
    rng = random.Random(length)
    texts = ["".join(rng.choice("abcdefghij klmnop") for _ in range(length)) for _ in range(300)]
    near_edited, near_next = [], []
    for text, other in zip(texts, texts[1:], strict=False):
        own = fingerprints.chunk_set(text)
        near_edited.append(fingerprints.containment(own, fingerprints.chunk_set(fingerprints.splice(text, other))))
        near_next.append(fingerprints.containment(own, fingerprints.chunk_set(other)))
    assert sum(share > 0 for share in near_edited) >= 0.98 * len(near_edited)
    assert max(near_next) < 0.2


def test_one_rule_for_all_lengths():
    rng = random.Random(1)
    text = " ".join(f"w{rng.randrange(3000)}" for _ in range(400))
    for length in range(100, 1500, 50):
        own, longer = fingerprints.chunk_set(text[:length]), fingerprints.chunk_set(text[: length + 40])
        assert fingerprints.containment(own, longer) > 0.6
        assert sum(own.values()) == length  # all chunks differ here
