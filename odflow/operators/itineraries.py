"""Bookings whose legs stopped fitting together when they were changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.operators.cdc import SEGMENT_CHANGES_MERGE_SQL, SEGMENT_DEDUP_LATEST_SQL, segment_changes_merge, segment_dedup_latest
from odflow.operators.cleaning import repaired_airport


def legs_cut_off(latest: DataFrame) -> DataFrame:
    """Legs that leave from another airport than the leg before arrives at, or on an earlier date.

    ``latest`` has one row per segment.  Case and outer spaces of airport codes
    don't matter, and an unknown airport or date cuts nothing off.
    """
    in_order = Window.partitionBy("PNRHash").orderBy("SEG_SEQ_NBR")
    return latest.select(
        "PNRHash", "SEG_SEQ_NBR", F.lag("SEG_SEQ_NBR").over(in_order).alias("prev_seq"),
        F.lag(repaired_airport(F.col("destn_ap_cd"))).over(in_order).alias("arrives_at"),
        repaired_airport(F.col("orig_ap_cd")).alias("departs_from"), "fl_dt", F.lag("fl_dt").over(in_order).alias("_before"),
    ).select(
        "PNRHash", "SEG_SEQ_NBR", "prev_seq", "arrives_at", "departs_from", "fl_dt",
        F.coalesce(F.col("arrives_at") != F.col("departs_from"), F.lit(False)).alias("place_broken"),
        F.coalesce(F.col("fl_dt") < F.col("_before"), F.lit(False)).alias("date_broken"),
    ).where("place_broken or date_broken")


def broken_itineraries(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """Legs cut off after the changes, in bookings that had none cut off before.

    Only bookings that a change names can break, so the others are left out first.
    """
    changed = segments.join(changes.select("PNRHash").distinct(), "PNRHash", "left_semi").select(*segments.columns)
    broken_before = legs_cut_off(segment_dedup_latest(changed)).select("PNRHash").distinct()
    return legs_cut_off(segment_changes_merge(changed, changes)).join(broken_before, "PNRHash", "left_anti")


# --- reference SQL (DuckDB) -------------------------------------------------

_CUT_OFF = """
  SELECT * FROM (
    SELECT PNRHash, SEG_SEQ_NBR, lag(SEG_SEQ_NBR) OVER w AS prev_seq, lag(upper(trim(destn_ap_cd, ' '))) OVER w AS arrives_at,
           upper(trim(orig_ap_cd, ' ')) AS departs_from, fl_dt,
           COALESCE(lag(upper(trim(destn_ap_cd, ' '))) OVER w <> upper(trim(orig_ap_cd, ' ')), false) AS place_broken,
           COALESCE(fl_dt < lag(fl_dt) OVER w, false) AS date_broken
    FROM {} WINDOW w AS (PARTITION BY PNRHash ORDER BY SEG_SEQ_NBR))
  WHERE place_broken OR date_broken"""

BROKEN_ITINERARIES_SQL = f"""
WITH earlier AS ({SEGMENT_DEDUP_LATEST_SQL}), later AS ({SEGMENT_CHANGES_MERGE_SQL})
SELECT * FROM ({_CUT_OFF.format("later")})
WHERE PNRHash NOT IN (SELECT PNRHash FROM ({_CUT_OFF.format("earlier")}))"""
