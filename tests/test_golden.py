"""The O&D table of hand-built journeys, value by value."""

import pytest

import golden
from odflow.config import AS_WRITTEN, DEFAULT, JOURNEY_BASIS
from odflow.operators.masters import prepare_masters
from odflow.plans.od import derive_od


def _run(spark, opts):
    segs, dist, loc, exc = golden.frames(spark)
    out = derive_od(segs, prepare_masters(dist, loc, exc, opts), opts)
    return {(r["PNR"], r["SegSequenceNumber"]): r for r in out.collect()}


def test_golden_default(spark):
    rows = _run(spark, DEFAULT)
    assert len(rows) == len(golden.SEGMENTS)
    for key, (label, km, itinerary) in golden.EXPECTED.items():
        r = rows[key]
        assert r["true_od"] == label, key
        assert (r["true_od_distance"] is None) if km is None else r["true_od_distance"] == pytest.approx(km), key
        assert r["journey_operating"] == itinerary, key
    assert rows[("G1", 1)]["id"] == "G1-2024-03-01-1-EY"
    assert rows[("G8", 1)]["id"] is None
    assert rows[("G8", 2)]["point_of_commencement"] == "AUH"
    assert rows[("G8", 2)]["online_od_itinerary"] is None
    assert rows[("G4", 1)]["online_od_distance"] == 0.0
    assert rows[("G2", 2)]["online_od"] is None and rows[("G2", 1)]["online_od"] == "BOM-LHR"


def test_golden_journey_basis(spark):
    base, alt = _run(spark, DEFAULT), _run(spark, JOURNEY_BASIS)
    changed = {k for k in base if (base[k]["true_od"], base[k]["true_od_distance"])
               != (alt[k]["true_od"], alt[k]["true_od_distance"])}
    assert changed == {("G2", 1)}
    assert (alt[("G2", 1)]["true_od"], alt[("G2", 1)]["true_od_distance"]) == ("BOM-AUH", 2000.0)


def test_golden_as_written(spark):
    rows = _run(spark, AS_WRITTEN)
    assert rows[("G5", 1)]["true_od_distance"] == pytest.approx(6664.107, abs=1e-3)
    assert rows[("G7", 2)]["true_od"] == "LHR-JFK"
    assert rows[("G2", 1)]["true_od"] == "BOM-AUH" and rows[("G2", 1)]["true_od_distance"] == 7200.0
    assert rows[("G1", 1)]["journey_operating"] == "AUHEY LHR"
