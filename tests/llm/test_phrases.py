"""Collocations against a brute-force count, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from odflow.llm.phrases import collocations


def brute_collocations(rows, depth, least, top, percent):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for part in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", part)
            totals[lang] += len(words)
            for m in range(1, depth + 1):
                counts.update((lang, *words[i : i + m]) for i in range(len(words) - m + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    ranked = {}
    for phrase, a in found.items():
        lang, *words = phrase
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        longer = [
            n for other, n in found.items()
            if other[0] == lang and len(other) > len(phrase) and any(list(other[i : i + len(words)]) == words for i in range(1, len(other)))
        ]
        if not any(100 * n >= percent * a for n in longer):
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, all_ in ranked.items() for i, (score, a, phrase, l, r) in enumerate(sorted(all_)[:top])
    }


@pytest.fixture(scope="module")
def rows():
    # Made-up texts over few words, so that phrases repeat and tie; odd ones hold control characters, other scripts and no words.
    rng = random.Random(11)
    words = ["the", "The", "of", "a\x01", "über", "漢", "x", "y", "|", "new", "york", "city"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "! "]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))) for _ in range(120)]
    odd = [None, "", " \t. ", "new york city " * 40, "É É É " * 15, "new york city" * 2]
    return [(rng.choice(["en", "de", None]), t) for t in texts + odd + texts[:9]]


@pytest.mark.parametrize(("depth", "least", "top", "budget"), [(3, 10, 2000, 1_000_000), (3, 5, 7, 60), (4, 4, 50, 200), (2, 10, 2000, 300)])
def test_equals_brute_force(spark, rows, depth, least, top, budget):
    docs = spark.createDataFrame([(l, t, 1, 2) for l, t in rows], "lang string, text string, n long, rank long").repartition(4)
    found = collocations(docs, depth, least, top, 50, budget).collect()
    assert {tuple(r) for r in found} == brute_collocations(rows, depth, least, top, 50)
    assert len(found) == len({tuple(r) for r in found}) > 0


def test_nothing_to_find(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), 4).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two"), ("en", "one")], "lang string, text string"), 4).count() == 0
