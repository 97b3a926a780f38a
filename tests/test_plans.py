"""Shape of the physical plans: shuffles, broadcasts, pushdown and no Python."""

import os

from pyspark.sql import functions as F

from compare import data_root
from odflow.config import DEFAULT
from odflow.plans import catalog
from odflow.sources.sinks import booking_bucket


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_od_output_shuffles_segments_once_and_broadcasts_masters(spark):
    df = catalog.od_output_lazy(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 7
    segment_shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(booking_bucket" in line]
    assert len(segment_shuffles) == 1, segment_shuffles


def test_filters_and_columns_reach_the_scan(spark):
    segs = catalog._segments(spark, os.path.join(data_root(), "sf0.001"))
    df = segs.where(F.col("fl_dt") >= "2026-06-01").select("orig_ap_cd", "fl_dt")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(fl_dt), GreaterThanOrEqual(fl_dt" in plan
    assert "ReadSchema: struct<orig_ap_cd:string,fl_dt:date>" in plan


def test_booking_aggregates_are_partial(spark):
    from odflow.operators.bookings import booking_stats

    segs = catalog._segments(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(booking_stats(segs))
    assert "partial_min" in plan and "partial_max" in plan


def _inputs_of(spark, folder):
    from odflow.sources.tables import read_changes, read_inputs

    base = os.path.join(data_root(), folder)
    return read_inputs(spark, base).segments, read_changes(spark, base)


def _same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_segments_shuffles_the_rows_once(spark):
    from odflow.operators.cleaning import clean_segments

    segments, _ = _inputs_of(spark, "odd")
    tables = clean_segments(segments)
    assert [_plan(t).count("Exchange") for t in tables] == [1, 1]
    in_parts = clean_segments(segments, DEFAULT.with_(hot_booking_rows=5))
    assert all(_same(whole, part) for whole, part in zip(tables, in_parts, strict=True))
