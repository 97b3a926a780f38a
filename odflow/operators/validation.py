"""Validation of raw segments against what the O&D job needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.operators.masters import broadcast_if_small

AIRPORT_CODE = r"^[A-Z]{3}\z"
QUARANTINE_COLUMNS = ["PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "fl_dt", "OPT_ALN_CD", "load_ts"]


def _either(test) -> Column:
    return F.coalesce(test(F.col("orig_ap_cd")), F.lit(False)) | F.coalesce(test(F.col("destn_ap_cd")), F.lit(False))


def with_failed_checks(segments: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the checks each row fails, possibly empty.

    ``known_codes`` holds the location master's codes (``ap_cd_val``); it is a
    fixed-size master and is broadcast to both airport lookups.
    """
    known = broadcast_if_small(known_codes.select("ap_cd_val").distinct())
    o = known.select(F.col("ap_cd_val").alias("_ko"))
    d = known.select(F.col("ap_cd_val").alias("_kd"))
    j = segments.join(o, F.col("orig_ap_cd") == F.col("_ko"), "left").join(
        d, F.col("destn_ap_cd") == F.col("_kd"), "left")
    unknown = (F.col("orig_ap_cd").rlike(AIRPORT_CODE) & F.col("_ko").isNull()) | (
        F.col("destn_ap_cd").rlike(AIRPORT_CODE) & F.col("_kd").isNull())
    checks = [
        ("null_booking", F.col("PNRHash").isNull()),
        ("null_sequence", F.col("SEG_SEQ_NBR").isNull()),
        ("null_airport", F.col("orig_ap_cd").isNull() | F.col("destn_ap_cd").isNull()),
        ("bad_airport_code", _either(lambda c: c.isNotNull() & ~c.rlike(AIRPORT_CODE))),
        ("unknown_airport", F.coalesce(unknown, F.lit(False))),
        ("null_flight_date", F.col("fl_dt").isNull()),
        ("null_carrier", F.col("OPT_ALN_CD").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda x: x.isNotNull())
    return j.withColumn("reasons", reasons).drop("_ko", "_kd")


def split_valid(segments: DataFrame, known_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every check, unchanged; one row per failing row and check)."""
    checked = with_failed_checks(segments, known_codes)
    passed = checked.where(F.size("reasons") == 0).select(*segments.columns)
    failed = checked.where(F.size("reasons") > 0).select(
        *QUARANTINE_COLUMNS, F.explode("reasons").alias("reason")
    )
    return passed, failed


SEGMENT_VALIDATION_SQL = r"""
WITH k AS (SELECT DISTINCT ap_cd_val FROM location_master),
s AS (SELECT p.*, ko.ap_cd_val AS ko, kd.ap_cd_val AS kd FROM pnr_segments p
      LEFT JOIN k ko ON p.orig_ap_cd = ko.ap_cd_val LEFT JOIN k kd ON p.destn_ap_cd = kd.ap_cd_val),
r AS (
  SELECT *, 'null_booking' AS reason FROM s WHERE PNRHash IS NULL
  UNION ALL SELECT *, 'null_sequence' FROM s WHERE SEG_SEQ_NBR IS NULL
  UNION ALL SELECT *, 'null_airport' FROM s WHERE orig_ap_cd IS NULL OR destn_ap_cd IS NULL
  UNION ALL SELECT *, 'bad_airport_code' FROM s
    WHERE (orig_ap_cd IS NOT NULL AND NOT regexp_full_match(orig_ap_cd, '[A-Z]{3}'))
       OR (destn_ap_cd IS NOT NULL AND NOT regexp_full_match(destn_ap_cd, '[A-Z]{3}'))
  UNION ALL SELECT *, 'unknown_airport' FROM s
    WHERE (regexp_full_match(orig_ap_cd, '[A-Z]{3}') AND ko IS NULL)
       OR (regexp_full_match(destn_ap_cd, '[A-Z]{3}') AND kd IS NULL)
  UNION ALL SELECT *, 'null_flight_date' FROM s WHERE fl_dt IS NULL
  UNION ALL SELECT *, 'null_carrier' FROM s WHERE OPT_ALN_CD IS NULL)
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, load_ts, reason FROM r"""
