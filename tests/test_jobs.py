"""The O&D job's write and metrics, dated history, and the demand forecast."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from compare import assert_same_rows, data_root, duck
from odflow.plans import catalog, od_sql
from odflow.plans.od import read_output, run_od_job


def test_run_od_job_writes_one_copy_and_reports_counts(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    out = str(tmp_path / "out")
    run_od_job(spark, base, out)
    metrics = run_od_job(spark, base, out)  # a rerun replaces the first copy
    table = read_output(spark, metrics["path"])
    rows, cols = duck(od_sql.OD_OUTPUT_SQL, base)
    assert_same_rows(table, rows, cols)
    audit, names = duck(od_sql.OD_RUN_AUDIT_SQL, base)
    want = dict(zip(names, audit[0]))
    for k in ("segment_rows", "distance_rows", "location_rows", "backtrack_rows", "output_rows",
              "missing_master_leg", "missing_master_journey"):
        assert metrics[k] == want[k], k


def test_history_keeps_earlier_snapshots(spark):
    base = os.path.join(data_root(), "sf0.001")
    catalog.od_output_history(spark, base, snapshot="2026-01-01")
    hist = catalog.od_output_history(spark, base, snapshot="2026-01-02")
    per = {r.snapshot: r["count"] for r in hist.groupBy("snapshot").count().collect()}
    n = catalog.scan_segments(spark, base).count()
    assert per["2026-01-01"] == n and per["2026-01-02"] == n


def test_forecast_is_the_trailing_mean(spark):
    from odflow.operators.models import weekly_journeys

    base = os.path.join(data_root(), "sf0.001")
    segs = catalog.scan_segments(spark, base)
    weekly = defaultdict(int)
    for r in weekly_journeys(segs).collect():
        weekly[(r.od_orig, r.od_dest, r.week)] += r.journeys
    last = max(w for _, _, w in weekly)
    fc = catalog.od_demand_forecast(spark, base)
    rows = fc.collect()
    per_pair = defaultdict(list)
    for r in rows:
        per_pair[(r.od_orig, r.od_dest)].append(r)
    for (o, d), rs in per_pair.items():
        assert len(rs) == 4
        recent = sum(v for (a, b, w), v in weekly.items() if (a, b) == (o, d) and (last - w).days < 56)
        for r in rs:
            assert abs(r.forecast_journeys - recent / 8) < 1e-12
            assert r.week > last
    assert fc.where(F.col("forecast_journeys") <= 0).count() == 0
