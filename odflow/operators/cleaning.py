"""The trusted segment table: repaired airport codes, and bookings with unusable segments set aside whole."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.config import DEFAULT, Options
from odflow.operators.cdc import KEY, newest_first, segment_dedup_latest
from odflow.operators.skew import hot_bookings, is_hot
from odflow.operators.validation import AIRPORT_CODE

AIRPORTS = ["orig_ap_cd", "destn_ap_cd"]


def repaired_airport(code: Column) -> Column:
    """The code without spaces around it and with a-z as capitals; nothing else is changed."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def _reasons(checks: dict[str, Column]) -> Column:
    """The names of the checks that are true."""
    return F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in checks.items()]), lambda x: x.isNotNull())


def _faults() -> dict[str, Column]:
    """What makes the latest version of a segment unusable, by name."""
    usable = [F.coalesce(repaired_airport(F.col(c)).rlike(AIRPORT_CODE), F.lit(False)) for c in AIRPORTS]
    return {
        "bad_airport_code": ~(usable[0] & usable[1]),
        "null_carrier": F.col("OPT_ALN_CD").isNull(),
        "null_flight_date": F.col("fl_dt").isNull(),
    }


def clean_segments(segments: DataFrame, opts: Options = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: usable bookings, and all rows of the others as delivered.

    A missing leg would falsify its whole journey, so a booking is set aside
    whole if the latest version of any of its segments lacks a three-letter
    airport code (after repair), a flight date or a carrier, or if any of its
    rows lacks a sequence number.  Rows without a booking are set aside too.
    ``clean`` has one row per segment, its latest version with repaired airports.
    ``quarantine`` adds ``reasons``, the names of all faults of the booking.

    Each of the two shuffles the rows once, by booking.  Bookings with too many
    rows for one task are judged by :func:`_judged_in_parts`.
    """
    named = segments.where(F.col("PNRHash").isNotNull())
    hot = hot_bookings(named, opts)
    clean, quarantine = _judged_whole(named.where(~is_hot(hot)) if hot else named)
    if hot:
        hot_clean, hot_quarantine = _judged_in_parts(named.where(is_hot(hot)))
        clean, quarantine = clean.unionByName(hot_clean), quarantine.unionByName(hot_quarantine)
    nameless = segments.where(F.col("PNRHash").isNull()).withColumn("reasons", F.array(F.lit("null_booking")))
    repaired = clean.withColumns({c: repaired_airport(F.col(c)) for c in AIRPORTS})
    return repaired, quarantine.unionByName(nameless)


def _judged_whole(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest versions of usable bookings, and all rows of the others, with each booking in one task."""
    booking = Window.partitionBy("PNRHash")
    newest = F.row_number().over(Window.partitionBy(*KEY).orderBy(*newest_first())) == 1
    latest = segments.repartition("PNRHash").withColumn("_latest", F.col("SEG_SEQ_NBR").isNotNull() & newest)
    found = {name: F.max(F.col("_latest") & fault).over(booking) for name, fault in _faults().items()}
    found["null_sequence"] = F.max(F.col("SEG_SEQ_NBR").isNull()).over(booking)
    judged = latest.withColumns({f"_{name}": test for name, test in found.items()})
    judged = judged.withColumn("reasons", _reasons({name: F.col(f"_{name}") for name in found}))
    faulty = F.size("reasons") > 0
    return (judged.where(F.col("_latest") & ~faulty).select(*segments.columns),
            judged.where(faulty).select(*segments.columns, "reasons"))


def _judged_in_parts(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same for bookings with very many rows.

    Faults are gathered as sets, reduced in every task, so that such a booking
    meets in one task only as a few names.
    """
    latest = segment_dedup_latest(segments)
    unusable = latest.select("PNRHash", F.explode(_reasons(_faults())).alias("reason"))
    unplaced = segments.where(F.col("SEG_SEQ_NBR").isNull()).select("PNRHash", F.lit("null_sequence").alias("reason"))
    faulty = unusable.unionByName(unplaced).groupBy("PNRHash").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    clean = latest.join(faulty, "PNRHash", "left_anti").select(*latest.columns)
    return clean, segments.join(faulty, "PNRHash").select(*segments.columns, "reasons")


# --- reference SQL (DuckDB) -------------------------------------------------

SEGMENT_CLEAN_SQL = """
WITH latest AS (
  SELECT PNRHash, SEG_SEQ_NBR, translate(trim(orig_ap_cd, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS orig_ap_cd,
         translate(trim(destn_ap_cd, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS destn_ap_cd,
         fl_dt, OPT_ALN_CD, MKT_ALN_CD, FLT_NBR, CABIN_CD, PAX_CNT, SSR_TXT, load_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY load_ts DESC,
        orig_ap_cd NULLS FIRST, destn_ap_cd NULLS FIRST, fl_dt NULLS FIRST, OPT_ALN_CD NULLS FIRST,
        MKT_ALN_CD NULLS FIRST, FLT_NBR NULLS FIRST, CABIN_CD NULLS FIRST, PAX_CNT NULLS FIRST,
        SSR_TXT NULLS FIRST) AS rn
      FROM pnr_segments WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NOT NULL) WHERE rn = 1)
SELECT * FROM latest
WHERE PNRHash NOT IN (SELECT PNRHash FROM pnr_segments WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NULL)
  AND PNRHash NOT IN (SELECT PNRHash FROM latest WHERE fl_dt IS NULL OR OPT_ALN_CD IS NULL
    OR NOT COALESCE(regexp_full_match(orig_ap_cd, '[A-Z]{3}') AND regexp_full_match(destn_ap_cd, '[A-Z]{3}'), false))"""
