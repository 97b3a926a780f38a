"""One booking far above the large-booking limit keeps exact running distances."""

from __future__ import annotations

from pyspark.sql import functions as F

from odflow.config import DEFAULT
from odflow.operators.skew import hot_booking_window


def test_running_distance_of_a_booking_of_400000_legs(spark, tmp_path):
    n = 400_000
    legs = spark.range(n, numPartitions=12).select(
        F.lit("P").alias("PNRHash"), (F.pmod(F.col("id") * 7919, F.lit(n)) + 1).cast("int").alias("SEG_SEQ_NBR"),
        F.lit("AAA").alias("orig_ap_cd"), F.lit("BBB").alias("destn_ap_cd"), F.lit("2026-01-01").cast("date").alias("fl_dt"),
        F.lit(None).cast("string").alias("OPT_ALN_CD"), F.lit(0).alias("is_exception"), F.lit(1.0).alias("segment_distance"),
    )
    legs.write.parquet(str(tmp_path / "legs"))
    out = hot_booking_window(spark.read.parquet(str(tmp_path / "legs")), DEFAULT, 16)
    assert out.where(F.col("total_segment_distance") == F.col("SEG_SEQ_NBR")).count() == n
