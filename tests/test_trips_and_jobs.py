"""Trips with hand-written results, separate inputs, task spread and resumed streams."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from odflow.config import DEFAULT
from odflow.operators import itineraries, trips
from odflow.operators.cleaning import clean_segments
from odflow.operators.journeys import booking_journeys
from odflow.operators.masters import prepare_masters
from odflow.plans import catalog
from odflow.plans.od import read_output, run_od_job, run_od_job_on
from odflow.sources.tables import DISTANCES, EXCEPTIONS, LOCATIONS, SEGMENTS, read_changes, read_inputs, read_inputs_at

LOADED = datetime.datetime(2026, 1, 1, 12)


def leg(booking, seq, orig, dest, day, pax=1):
    return (booking, seq, orig, dest, day and datetime.date(2026, 3, day), "EY", "EY", 1, "Y", pax, None, LOADED)


def test_trips_split_at_stopovers(spark):
    rows = [
        leg("a", 1, "AAA", "BBB", 1), leg("a", 2, "BBB", "CCC", 2), leg("a", 5, "CCC", "AAA", 9, 2),
        leg("b", 1, "AAA", "CCC", None), leg("b", 2, "CCC", None, 20), leg(None, 1, "AAA", "BBB", 1),
    ]
    segments = spark.createDataFrame([*rows, rows[0]], SEGMENTS)
    found = trips.trips_of(trips.trip_legs(segments)).select("PNRHash", "trip_nbr", "legs", "trip_orig", "trip_dest", "passengers")
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, 2, "AAA", "CCC", 1), ("a", 2, 1, "CCC", "AAA", 2), ("b", 1, 2, "AAA", None, 1)]
    curve = {(r.trip_orig, r.trip_dest): (r.days_out, r.trips, r.booked_share) for r in trips.booking_curve(segments).collect()}
    assert curve == {("AAA", "CCC"): (59, 1, 1.0), ("CCC", "AAA"): (67, 1, 1.0)}


def test_trips_hold_each_leg_once_and_shares_add_up(spark):
    folder = os.path.join(data_root(), "odd")
    legs = catalog.trip_od(spark, folder).agg(F.sum("legs")).first()[0]
    assert legs == catalog.segment_dedup_latest(spark, folder).count()
    shares = catalog.trip_routings(spark, folder).groupBy("trip_orig", "trip_dest").agg(F.sum("trip_share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_inputs_in_four_folders_and_a_replaced_master(spark, tmp_path):
    source = os.path.join(data_root(), "odd")
    places = {}
    for i, (name, table) in enumerate({"segments": "pnr_segments", "distances": "distance_master",
                                       "locations": "location_master", "exceptions": "backtrack_master"}.items()):
        places[name] = str(tmp_path / f"place{i}" / "t")
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).write.parquet(places[name])
    one = run_od_job_on(read_inputs_at(spark, **places), str(tmp_path / "apart"))
    two = run_od_job(spark, source, str(tmp_path / "together"))
    apart, together = read_output(spark, one["path"]), read_output(spark, two["path"])
    assert one["segment_rows"] == one["output_rows"] == together.count()
    assert apart.exceptAll(together).isEmpty()
    places["distances"] = str(tmp_path / "doubled")
    spark.read.parquet(os.path.join(source, "distance_master.parquet")).withColumn(
        "distance_in_km", F.col("distance_in_km") * 2).write.parquet(places["distances"])
    again = run_od_job_on(read_inputs_at(spark, **places), str(tmp_path / "apart"))
    assert not read_output(spark, again["path"]).exceptAll(together).isEmpty()


def test_bookings_spread_over_all_tasks_without_masters(spark):
    segments = spark.range(200_000).select(
        F.md5(F.col("id").cast("string")).alias("PNRHash"), F.lit(1).alias("SEG_SEQ_NBR"), F.lit("AAA").alias("orig_ap_cd"),
        F.lit("BBB").alias("destn_ap_cd"), F.lit(None).cast("date").alias("fl_dt"), F.lit("EY").alias("OPT_ALN_CD"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "400")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        rows = booking_journeys(segments, DEFAULT)
        assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.select(F.spark_partition_id().alias("p")).distinct().count() > 300
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_second_run_of_a_stream_goes_on_from_its_checkpoint(spark, tmp_path):
    folder = tmp_path / "feed"
    source = spark.read.parquet(os.path.join(data_root(), "odd", "pnr_segments.parquet"))
    source.write.parquet(str(folder / "pnr_segments.parquet"))
    first = {tuple(r) for r in catalog.stream_route_counts(spark, str(folder)).collect()}
    source.write.mode("append").parquet(str(folder / "pnr_segments.parquet"))
    second = {tuple(r) for r in catalog.stream_route_counts(spark, str(folder)).collect()}
    assert second == {(o, d, 2 * legs, 2 * pax) for o, d, legs, pax in first}


def by_carrier(booking, carriers, airports, day=1):
    """Made-up legs of one booking through ``airports``, one carrier per leg."""
    return [(booking, i, o, d, datetime.date(2026, 3, day), c, c, 1, "Y", 2, None, LOADED)
            for i, (c, o, d) in enumerate(zip(carriers, airports, airports[1:], strict=False), 1)]


@pytest.fixture
def masters(spark):
    """Airports without coordinates and published distances to ZZZ and from AAA."""
    distances = [("AAA", "ZZZ", 100.0), ("BBB", "ZZZ", 300.0), ("CCC", "ZZZ", 50.0), ("AAA", "CCC", 70.0)]
    return prepare_masters(
        spark.createDataFrame([(o, d, km) for o, d, km in distances], DISTANCES), spark.createDataFrame([], LOCATIONS),
        spark.createDataFrame([("AAA", "BBB"), ("AAA", "BBB"), ("BBB", "AAA")], EXCEPTIONS), DEFAULT)


def test_stretches_are_as_long_as_possible(spark, masters):
    rows = by_carrier("a", ["XX", "EY", "EY", "YY", "EY"], ["DDD", "AAA", "BBB", "CCC", "BBB", "AAA"]) + by_carrier("b", ["XX"], ["AAA", "BBB"])
    rows += by_carrier("c", ["EY"], ["AAA", None])  # set aside: an airport is missing
    found = trips.online_stretches(spark.createDataFrame(rows, SEGMENTS), masters).orderBy("stretch_nbr").collect()
    assert list(map(tuple, found)) == [
        ("a", 1, 1, 2, "AAA", "CCC", 70.0, "XX", "YY", "DDD", "AAA", 2),
        ("a", 1, 2, 1, "BBB", "AAA", None, "YY", None, "DDD", "AAA", 2)]


def test_backtracks_lead_away_from_the_destination(spark, masters):
    rows = by_carrier("a", ["EY"] * 3, ["AAA", "BBB", "CCC", "ZZZ"]) + by_carrier("b", ["EY"] * 2, ["AAA", "BBB", "ZZZ"])
    rows += by_carrier("round", ["EY"] * 2, ["AAA", "BBB", "AAA"]) + by_carrier("unknown", ["EY"] * 2, ["AAA", "BBB", "QQQ"])
    found = trips.backtrack_candidates(spark.createDataFrame(rows, SEGMENTS), masters).collect()
    assert list(map(tuple, found)) == [("AAA", "BBB", 2, 2, 1.0, 200.0, True)]


def test_only_changes_break_itineraries(spark):
    folder = os.path.join(data_root(), "odd")
    assert catalog.broken_itineraries(spark, folder).join(read_changes(spark, folder), "PNRHash", "left_anti").isEmpty()
    assert itineraries.broken_itineraries(read_inputs(spark, folder).segments, read_changes(spark, folder).limit(0)).isEmpty()


def test_each_own_leg_is_in_one_stretch(spark):
    folder = os.path.join(data_root(), "odd")
    found = catalog.online_trip_od(spark, folder).persist()
    own = clean_segments(read_inputs(spark, folder).segments)[0].where("OPT_ALN_CD = 'EY'").count()
    assert found.agg(F.sum("legs")).first()[0] == own
    assert found.where("from_carrier = 'EY' or to_carrier = 'EY'").isEmpty()
