"""Periodic runs against a brute-force search, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np

from odflow.llm.repetitions import Catchers, collapse_runs, merge_squares, strongest_run

# Made-up rows: blanks, NULLs, one word without end, white space of all kinds, words that differ by case.
ODD = ["", None, " \n\t ", "one", "no " * 5000, "a b\tc\n" * 9, "A a " * 12, "é ü " * 20 + "end", "x " * 23, "x " * 24]


def brute_runs(words: list[str], min_words: int, repeats: int = 3) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, min(len(words) // repeats, 100) + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                stretch = words[start : start + length]
                smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
                if length >= max(min_words, repeats * period) and not smaller:
                    runs.append((start, length, period))
                start = None
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        words = [f"w{rng.randrange(rng.choice([2, 3, 50]))}" for _ in range(rng.randrange(90))]
        if len(words) > 8:
            period, start = rng.randrange(1, len(words) // 2), rng.randrange(len(words))
            for i in range(start + period, len(words) - rng.randrange(4)):
                words[i] = words[i - period]
        texts.append(" ".join(words))
    return texts + ODD


def test_runs_and_text_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, [1], "x") for i, t in enumerate(texts)], "doc_id long, text string, runs array<int>, start string")
    for min_words in (1, 24):
        rows = collapse_runs(docs.coalesce(1), min_words).collect()
        for text, row in zip(texts, rows, strict=True):
            words = (text or "").split()
            runs = brute_runs(words, min_words)
            assert [tuple(r) for r in row["runs"]] == runs
            repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_words_may_arrive_in_any_portions():
    rng = random.Random(4)
    for _ in range(60):
        words = np.array([rng.randrange(2) for _ in range(rng.randrange(200))], dtype=np.int64)
        whole, parts, done = Catchers(len(words)), Catchers(len(words)), 0
        whole.append(words)
        while done < len(words):
            size = rng.randrange(1, 20)
            parts.append(words[done : done + size])
            done += size
        assert np.array_equal(merge_squares(words, whole.squares), merge_squares(words, parts.squares))


def test_strongest_run_compares_exact_ratios(spark):
    big = 10**9
    rows = [([(5, 3 * big, big), (0, 3 * big + 1, big), (7, 6 * big + 2, 2 * big)],), ([],), ([(4, 12, 4), (4, 24, 8)],)]
    runs = spark.createDataFrame(rows, "runs array<struct<start: long, length: long, period: long>>")
    best = [r[0] and tuple(r[0]) for r in runs.coalesce(1).select(strongest_run(runs["runs"])).collect()]
    assert best == [(0, 3 * big + 1, big), None, (4, 12, 4)]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
