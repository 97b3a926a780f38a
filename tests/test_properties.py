"""Invariants of the O&D derivation on the odd-row tables."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, data_root
from odflow.config import DEFAULT
from odflow.operators.journeys import with_leg_distance
from odflow.operators.masters import prepare_masters
from odflow.plans.od import derive_od
from odflow.sources.tables import read_inputs


def _inputs(spark):
    return read_inputs(spark, os.path.join(data_root(), "odd"))


def test_one_output_row_per_input_row(spark):
    i = _inputs(spark)
    m = prepare_masters(i.distances, i.locations, i.exceptions, DEFAULT)
    assert derive_od(i.segments, m).count() == i.segments.count()


def test_reordering_and_repeating_masters_change_nothing(spark):
    i = _inputs(spark)
    base = derive_od(i.segments, prepare_masters(i.distances, i.locations, i.exceptions, DEFAULT))
    shuffled = i.segments.repartition(7).orderBy(F.rand(3))
    doubled = prepare_masters(i.distances.unionByName(i.distances), i.locations.unionByName(i.locations),
                              i.exceptions.unionByName(i.exceptions), DEFAULT)
    other = derive_od(shuffled, doubled)
    assert_same_rows(other, [tuple(r) for r in base.collect()], base.columns)


def test_backfill_never_replaces_a_published_distance(spark):
    i = _inputs(spark)
    legs = with_leg_distance(i.segments, prepare_masters(i.distances, i.locations, i.exceptions, DEFAULT))
    bad = legs.where(F.col("master_km").isNotNull() & (F.col("segment_distance") != F.col("master_km")))
    assert bad.count() == 0


def test_missing_required_column_fails_before_writing(spark, tmp_path):
    import pytest

    from odflow.sources.tables import MissingColumnError, read_table

    path = str(tmp_path / "segs")
    spark.createDataFrame([("a", 1)], "PNRHash string, SEG_SEQ_NBR int").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, "pnr_segments")
