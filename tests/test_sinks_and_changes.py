"""Writers, in-place merges and idempotent refreshes."""

import datetime
import os

from pyspark.sql import functions as F

from compare import data_root
from odflow.operators.cdc import apply_changes, as_state, live_rows
from odflow.sources.sinks import BUCKET, booking_bucket, overwrite, replace_partitions
from odflow.sources.tables import CHANGES, SEGMENTS

TS = datetime.datetime(2026, 1, 1, 12, 0, 0)


def _seg(p, s, o, d):
    return (p, s, o, d, datetime.date(2026, 3, 1), "EY", "EY", 1, "Y", 1, None, TS)


def _chg(cid, p, s, op, o=None, d=None):
    return (cid, p, s, op, o, d, datetime.date(2026, 3, 2) if op != "D" else None, "EY" if op != "D" else None, TS)


def test_overwrite_twice_keeps_one_copy(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(10).withColumn(BUCKET, (F.col("id") % 3).cast("int"))
    overwrite(df, path, partition_by=[BUCKET])
    overwrite(df, path, partition_by=[BUCKET])
    assert spark.read.parquet(path).count() == 10
    assert os.path.exists(os.path.join(path, "_SUCCESS"))


def test_replace_partitions_touches_only_given_buckets(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(30).withColumn(BUCKET, (F.col("id") % 3).cast("int"))
    overwrite(df, path, partition_by=[BUCKET])
    before = {b: sorted(os.listdir(os.path.join(path, f"{BUCKET}={b}"))) for b in (0, 2)}
    new = spark.createDataFrame([(100, 1)], f"id long, {BUCKET} int")
    replace_partitions(spark, new, path, BUCKET, touched=[1, 2])
    back = spark.read.parquet(path)
    assert sorted(r.id for r in back.where(F.col(BUCKET) == 1).collect()) == [100]
    assert back.where(F.col(BUCKET) == 2).count() == 0
    assert sorted(os.listdir(os.path.join(path, f"{BUCKET}=0"))) == before[0]


def key(r):
    return (r.PNRHash, r.SEG_SEQ_NBR)


def test_changes_are_order_and_repeat_independent(spark):
    base = spark.createDataFrame([_seg("A", 1, "X", "Y"), _seg("A", 2, "Y", "Z"), _seg("B", 1, "P", "Q")], SEGMENTS)
    changes = [
        _chg(5, "A", 1, "U", "X", "W"),
        _chg(7, "A", 1, "D"),
        _chg(6, "A", 1, "U", "X", "V"),
        _chg(3, "B", 1, "D"),
        _chg(4, "C", 1, "I", "M", "N"),
        _chg(9, "A", 2, "U", "Y", "K"),
        _chg(8, "A", 2, "U", "Y", "J"),
    ]
    all_at_once = live_rows(apply_changes(as_state(base), spark.createDataFrame(changes, CHANGES)))
    state = as_state(base)
    for batch in ([changes[2], changes[5]], [changes[0], changes[1], changes[3]], [changes[6], changes[4], changes[0]],
                  changes):  # late, repeated and re-delivered batches
        state = apply_changes(state, spark.createDataFrame(batch, CHANGES)).checkpoint(eager=True)
    in_batches = live_rows(state)
    a = sorted(all_at_once.collect(), key=key)
    b = sorted(in_batches.collect(), key=key)
    assert a == b
    got = {key(r): (r.destn_ap_cd, r.last_change_id) for r in a}
    assert got == {("A", 2): ("K", 9), ("C", 1): ("N", 4)}
    assert [r for r in a if key(r) == ("C", 1)][0].PAX_CNT is None


def test_booking_bucket_is_stable_and_null_safe(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    b = [r[0] for r in df.select(booking_bucket(F.col("k"))).collect()]
    assert b[0] == b[2] and b[1] is not None


def test_segment_validation_passes_clean_rows_on_unchanged(spark):
    from odflow.operators.validation import split_valid, with_failed_checks
    from odflow.sources.tables import read_inputs

    i = read_inputs(spark, os.path.join(data_root(), "odd"))
    passed, failed = split_valid(i.segments, i.locations)
    checked = with_failed_checks(i.segments, i.locations)
    failing_rows = checked.where(F.size("reasons") > 0).count()
    assert passed.count() + failing_rows == i.segments.count()
    assert failed.count() == checked.select(F.sum(F.size("reasons"))).first()[0]
    assert passed.columns == i.segments.columns
    assert passed.where(F.col("PNRHash").isNull() | F.col("fl_dt").isNull()).count() == 0


def _files(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_broadcast_check_counts_bytes(spark):
    from odflow.operators.masters import is_small

    rows = spark.createDataFrame([("x" * 100_000, 1), (None, None)], "wide string, n int")
    assert is_small(rows, 101_000) and not is_small(rows, 99_000)
    assert is_small(rows.limit(0), 0)
