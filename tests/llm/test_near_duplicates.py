"""Near duplicates: pairs at the threshold, and what stays of tables with repeated ids."""

from __future__ import annotations

from odflow.llm import near_duplicates


def test_isolated_pairs_at_the_threshold_are_linked(spark):
    rows = []
    for i in range(4000):
        words = [f"w{i}x{k}" for k in range(54)]
        rows += [(2 * i, " ".join(words[:44])), (2 * i + 1, " ".join(words))]  # 40 of 50 shingles are shared
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    assert groups.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_repeated_ids_and_blank_rows_lose_no_text(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, one), (1, two), (1, two), (2, two + " more"), (None, three), (3, three), (0, one + " more"), (None, ""), (None, ""), (4, None), (4, " \n")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(0, one + " more"), (1, two), (3, three), (None, ""), (None, ""), (4, None), (4, " \n")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))
