"""Coordinate decoding and great-circle distance on hand-picked values."""

import math

import pytest
from pyspark.sql import functions as F

from odflow.functions.geo import MAX_GREAT_CIRCLE_KM, dms_to_decimal, great_circle_km, register_sql_functions

DECODE_CASES = [
    ("24.25.59N", 24.433056, 24.433056),
    ("054.39.04E", 54.651111, 54.651111),
    ("33.56.46S", -33.946111, 33.946111),
    ("000.27.41W", -0.461389, 0.461389),
    ("10.30.00", 10.5, 10.5),
    ("-33.56.46", -33.946111, -32.053889),
    ("41.49.29S", -41.824722, 41.824722),
    ("  09.47.30 S ", -9.791667, 9.791667),
    ("36.55.49North", 36.930278, 36.930278),
    ("33.52.21South", -33.8725, 33.8725),
    ("144.1.3 w", -144.0175, 144.0175),
    ("24.25N", None, None),
    ("24.25.59.5N", None, None),
    ("26°08'48\"N", None, None),
    ("unknown", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("signed", [True, False])
def test_decode(spark, signed):
    df = spark.createDataFrame([(t,) for t, _, _ in DECODE_CASES], "t string")
    got = [r[0] for r in df.select(dms_to_decimal(F.col("t"), signed)).collect()]
    for (text, s_val, u_val), value in zip(DECODE_CASES, got):
        want = s_val if signed else u_val
        if want is None:
            assert value is None, text
        else:
            assert value == pytest.approx(want, abs=1e-6), text


GC_CASES = [
    ((0.0, 0.0, 0.0, 0.0), 0.0),
    ((0.0, 0.0, 0.0, 90.0), 10007.543),
    ((0.0, 0.0, 0.0, 180.0), 20015.087),
    ((0.0, 179.5, 0.0, -179.5), 111.195),
    ((90.0, 0.0, -90.0, 0.0), 20015.087),
    ((None, 0.0, 0.0, 0.0), None),
]


def test_great_circle_values_and_sql_function(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([args for args, _ in GC_CASES], "a double, b double, c double, d double")
    cols = [F.col(c) for c in "abcd"]
    got = df.select(great_circle_km(*cols).alias("km"),
                    F.expr("calculate_distance(a, b, c, d)").alias("sql_km")).collect()
    for (_, want), row in zip(GC_CASES, got):
        assert row["km"] == row["sql_km"]
        if want is None:
            assert row["km"] is None
        else:
            assert row["km"] == pytest.approx(want, abs=1e-3)


def test_great_circle_laws(spark):
    import random

    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.uniform(-90, 90), rnd.uniform(-180, 180))
           for _ in range(500)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("ab"),
                     great_circle_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("ba"),
                     great_circle_km(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("aa")).collect()
    for r in rows:
        assert r["ab"] == r["ba"]
        assert 0.0 <= r["ab"] <= MAX_GREAT_CIRCLE_KM
        assert r["aa"] == 0.0
    # Against a plain-Python haversine.
    for (a, b, c, d), r in zip(pts, rows):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        assert r["ab"] == pytest.approx(2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h)), abs=2e-3)


def test_great_circle_sql_table_laws(spark):
    import os

    from compare import data_root
    from odflow.plans import catalog

    base = os.path.join(data_root(), "sf0.001")
    table = {(r.orig, r.dest): r.km for r in catalog.great_circle_sql(spark, base).collect()}
    coords = {r.ap_cd_val: (r.lat, r.lon) for r in catalog.airport_coordinates(spark, base).collect()}
    assert table
    for (a, b), km in table.items():
        assert a != b and a in coords and b in coords
        assert 0.0 <= km <= MAX_GREAT_CIRCLE_KM
        if (b, a) in table:
            assert table[(b, a)] == km
    sample = spark.createDataFrame([(*coords[a], *coords[b], km) for (a, b), km in list(table.items())[:300]],
                                   "a double, b double, c double, d double, km double")
    expr = great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    assert sample.where(expr != F.col("km")).count() == 0
