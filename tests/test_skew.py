"""A booking holding a large share of all rows is derived across many tasks."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, data_root, duck
from odflow.config import DEFAULT
from odflow.operators.masters import prepare_masters
from odflow.operators.skew import hot_bookings
from odflow.plans.od import derive_od
from odflow.plans.od_sql import OD_OUTPUT_SQL
from odflow.sources.tables import read_inputs


def test_hot_bookings_match_the_ordinary_path_and_sql(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    i = read_inputs(spark, base)
    # Made-up skew: a third of the rows are re-keyed into one booking and
    # another share into the NULL booking, keeping every other column.
    skewed = i.segments.withColumn(
        "PNRHash",
        F.when(F.abs(F.hash("PNRHash", "SEG_SEQ_NBR")) % 3 == 0, F.lit("HOT"))
        .when(F.abs(F.hash("PNRHash", "SEG_SEQ_NBR")) % 7 == 0, F.lit(None).cast("string"))
        .otherwise(F.col("PNRHash")),
    )
    folder = str(tmp_path / "skewed")
    os.makedirs(folder)
    skewed.write.parquet(os.path.join(folder, "pnr_segments.parquet"))
    for t in ("distance_master", "location_master", "backtrack_master"):
        spark.read.parquet(os.path.join(base, f"{t}.parquet")).write.parquet(os.path.join(folder, f"{t}.parquet"))
    s = read_inputs(spark, folder)
    low = DEFAULT.with_(hot_booking_rows=100)
    assert set(hot_bookings(s.segments, low)) == {"HOT", None}
    m = prepare_masters(s.distances, s.locations, s.exceptions, low)
    spread = derive_od(s.segments, m, low)
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "_range#" in plan  # numbered ranges: the spread path
    rows, cols = duck(OD_OUTPUT_SQL, folder)
    assert_same_rows(spread, rows, cols)


def test_hot_bookings_keep_neighbouring_legs(spark, tmp_path):
    from odflow.operators import bookings

    base = os.path.join(data_root(), "odd")
    segs = read_inputs(spark, base).segments
    # Made-up skew: many bookings re-keyed into one, keeping their legs.
    skewed = segs.withColumn(
        "PNRHash", F.when(F.abs(F.hash("PNRHash")) % 3 == 0, F.lit("HOT")).otherwise(F.col("PNRHash")))
    folder = str(tmp_path / "skewed")
    os.makedirs(folder)
    skewed.write.parquet(os.path.join(folder, "pnr_segments.parquet"))
    s = spark.read.parquet(os.path.join(folder, "pnr_segments.parquet"))
    low = DEFAULT.with_(hot_booking_rows=100)
    for fn, sql in [
        (bookings.connection_flows, bookings.CONNECTION_FLOWS_SQL),
        (bookings.open_jaw_journeys, bookings.OPEN_JAW_JOURNEYS_SQL),
    ]:
        rows, cols = duck(sql, folder, tables=("pnr_segments",))
        assert_same_rows(fn(s, low), rows, cols)
