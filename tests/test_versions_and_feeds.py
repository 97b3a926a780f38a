"""Segment versions, the trusted segment table and the O&D change feed keep their laws."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from odflow.operators.cdc import SEGMENT_COLUMNS, apply_row_changes, row_changes, segment_changes_merge
from odflow.operators.cleaning import clean_segments
from odflow.operators.history import segment_history, segments_as_of
from odflow.sources.tables import CHANGES, SEGMENTS, read_changes, read_inputs

TS = datetime.datetime(2026, 1, 1, 12)
DAY = datetime.date(2026, 3, 1)


def _seg(booking, seq, orig, dest, carrier="EY", day=DAY, pax=1):
    return (booking, seq, orig, dest, day, carrier, carrier, 1, "Y", pax, None, TS)


def _chg(number, booking, seq, op, orig=None, dest=None):
    gone = op == "D"
    return (number, booking, seq, op, orig, dest, None if gone else DAY, None if gone else "EY", TS + datetime.timedelta(hours=number))


def same_rows(a, b) -> bool:
    """Equal as bags of rows."""
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd_tables(spark):
    base = os.path.join(data_root(), "odd")
    return read_inputs(spark, base), read_changes(spark, base)


def test_versions_follow_the_changes(spark):
    base = spark.createDataFrame([_seg("A", 1, "X", "Y", pax=7), _seg("B", 1, "P", "Q")], SEGMENTS)
    changes = [_chg(5, "A", 1, "D"), _chg(3, "A", 1, "U", "X", "W"), _chg(9, "A", 1, "I", "X", "W"), _chg(4, "C", 2, "U", "M", "N"), _chg(3, "A", 1, "U", "X", "W")]
    rows = segment_history(base, spark.createDataFrame(changes, CHANGES)).orderBy("PNRHash", "version").collect()
    assert [(r.PNRHash, r.version, r.destn_ap_cd, r.PAX_CNT, r.from_change_id, r.to_change_id) for r in rows] == [
        ("A", 1, "Y", 7, None, 3), ("A", 2, "W", 7, 3, 5), ("A", 3, "W", 7, 9, None), ("B", 1, "Q", 1, None, None), ("C", 1, "N", None, 4, None)]
    assert rows[1].from_ts == TS + datetime.timedelta(hours=3) and rows[1].to_ts == TS + datetime.timedelta(hours=5)


def test_table_as_of_a_change_is_the_merge_up_to_it(odd_tables):
    inputs, changes = odd_tables
    history = segment_history(inputs.segments, changes).checkpoint()
    low, high = changes.agg(F.min("change_id"), F.max("change_id")).first()
    for number in (low - 1, low, (low + high) // 2, high):
        merged = segment_changes_merge(inputs.segments, changes.where(F.col("change_id") <= number))
        assert same_rows(segments_as_of(history, number), merged.select(*SEGMENT_COLUMNS))
    open_ = history.where("to_change_id is null").select(*SEGMENT_COLUMNS, F.col("from_change_id").alias("last_change_id"))
    assert same_rows(open_, segment_changes_merge(inputs.segments, changes))


def test_a_faulty_segment_sets_its_whole_booking_aside(spark):
    rows = [
        _seg("good", 1, " abc", "XYZ "), _seg("good", 2, "XYZ", "ABC"), _seg("code", 1, "ABC", "XYZ"), _seg("code", 2, "AB1", "XYZ"),
        _seg("day", 1, "ABC", "XYZ", day=None), _seg("carrier", 1, "ABC", None, carrier=None), _seg("seq", 1, "ABC", "XYZ"),
        _seg("seq", None, "ABC", "XYZ"), _seg(None, 1, "ABC", "XYZ"), _seg("tab", 1, "ABC\n", "XYZ"),
    ]
    clean, quarantine = clean_segments(spark.createDataFrame(rows, SEGMENTS))
    assert sorted((r.SEG_SEQ_NBR, r.orig_ap_cd, r.destn_ap_cd) for r in clean.collect()) == [(1, "ABC", "XYZ"), (2, "XYZ", "ABC")]
    reasons = {r.PNRHash: r.reasons for r in quarantine.collect()}
    assert reasons == {
        "code": ["bad_airport_code"], "day": ["null_flight_date"], "carrier": ["bad_airport_code", "null_carrier"],
        "seq": ["null_sequence"], None: ["null_booking"], "tab": ["bad_airport_code"]}
    assert quarantine.count() == 8


def test_every_booking_is_either_clean_or_in_quarantine(odd_tables):
    segments = odd_tables[0].segments
    clean, quarantine = (t.checkpoint() for t in clean_segments(segments))
    assert clean.count() and quarantine.count()
    assert clean.join(quarantine, "PNRHash", "left_semi").count() == 0
    assert same_rows(clean.select("PNRHash").union(quarantine.select("PNRHash")).distinct(), segments.select("PNRHash").distinct())
    again, left_out = clean_segments(clean)
    assert same_rows(again, clean) and left_out.count() == 0


def test_row_changes_turn_one_table_into_the_other(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1.5), (3, "c", 2.0)], "k int, t string, x double")
    after = spark.createDataFrame([(1, "a", None), (2, "b", None), (4, "d", 0.0)], "k int, t string, x double")
    feed = row_changes(before, after, ["k"])
    assert sorted(map(tuple, feed.collect())) == [("D", 3, "c", 2.0), ("I", 4, "d", 0.0), ("U", 2, "b", None)]
    assert same_rows(apply_row_changes(before, feed, ["k"]), after)
    assert row_changes(after, after, ["k"]).count() == 0
