"""Every version of each segment, so that the segment table can be read as of any change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.operators.cdc import CHANGED_COLUMNS, KEY, SEGMENT_COLUMNS, segment_dedup_latest

# Columns that changes don't carry: every version of a segment keeps them from its base row.
KEPT_COLUMNS = [c for c in SEGMENT_COLUMNS if c not in KEY and c not in CHANGED_COLUMNS]


def segment_history(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each (booking, sequence), with the changes between which it held.

    The latest delivered row, if any, is the base version.  Every insert or
    update starts a version, even with unchanged values; a delete only ends
    one.  ``from_change_id`` and ``from_ts`` belong to the starting change (NULL
    for the base version), ``to_change_id`` and ``to_ts`` to the segment's next
    change of any kind (NULL while the version is open).  Changes delivered
    more than once count once; changes without a key can't name a segment and
    are left out.

    Base rows and changes form one sequence per segment, ordered by change
    number, so no join is needed and a segment with very many changes is
    streamed through its task, never held whole.
    """
    base = segment_dedup_latest(segments).select(
        *KEY, F.lit(None).cast("bigint").alias("change_id"), F.lit("I").alias("chg_op"), F.lit(None).cast("timestamp").alias("change_ts"),
        *CHANGED_COLUMNS, F.struct(*KEPT_COLUMNS).alias("_base"),
    )
    named = changes.where(F.col("PNRHash").isNotNull() & F.col("SEG_SEQ_NBR").isNotNull() & F.col("change_id").isNotNull())
    # Dealt out like the base rows, so that the union needs no further exchange.
    named = named.repartition(*KEY)
    events = base.unionByName(named.select(*KEY, "change_id", "chg_op", "change_ts", *CHANGED_COLUMNS), allowMissingColumns=True)
    in_order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("change_id"))
    repeated = F.coalesce(F.lag("change_id").over(in_order) == F.col("change_id"), F.lit(False))
    events = events.withColumn("_repeated", repeated).where("not _repeated")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = events.select(
        *KEY, *CHANGED_COLUMNS, F.first("_base").over(so_far).alias("_base"), "chg_op",
        F.count_if(F.col("chg_op") != "D").over(so_far).cast("int").alias("version"),
        F.col("change_id").alias("from_change_id"), F.lead("change_id").over(in_order).alias("to_change_id"),
        F.col("change_ts").alias("from_ts"), F.lead("change_ts").over(in_order).alias("to_ts"),
    ).where("chg_op <> 'D'")
    return versions.select(
        *[F.col(f"_base.{c}").alias(c) if c in KEPT_COLUMNS else F.col(c) for c in SEGMENT_COLUMNS],
        "version", "from_change_id", "to_change_id", "from_ts", "to_ts",
    )


def segments_as_of(history: DataFrame, change_id: int) -> DataFrame:
    """The segment table as it stood right after change ``change_id``, at most one row per segment."""
    begun = F.col("from_change_id").isNull() | (F.col("from_change_id") <= change_id)
    open_ = F.col("to_change_id").isNull() | (F.col("to_change_id") > change_id)
    return history.where(begun & open_).select(*SEGMENT_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------

SEGMENT_HISTORY_SQL = """
WITH base AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY load_ts DESC,
        orig_ap_cd NULLS FIRST, destn_ap_cd NULLS FIRST, fl_dt NULLS FIRST, OPT_ALN_CD NULLS FIRST,
        MKT_ALN_CD NULLS FIRST, FLT_NBR NULLS FIRST, CABIN_CD NULLS FIRST, PAX_CNT NULLS FIRST,
        SSR_TXT NULLS FIRST) AS rn
      FROM pnr_segments WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NOT NULL) WHERE rn = 1),
ch AS (SELECT DISTINCT change_id, PNRHash, SEG_SEQ_NBR, chg_op, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, change_ts
       FROM pnr_changes),
started AS (
  SELECT c.PNRHash, c.SEG_SEQ_NBR, c.orig_ap_cd, c.destn_ap_cd, c.fl_dt, c.OPT_ALN_CD, b.MKT_ALN_CD, b.FLT_NBR, b.CABIN_CD,
         b.PAX_CNT, b.SSR_TXT, b.load_ts, c.change_id AS from_change_id, c.change_ts AS from_ts
  FROM ch c LEFT JOIN base b ON b.PNRHash = c.PNRHash AND b.SEG_SEQ_NBR = c.SEG_SEQ_NBR WHERE c.chg_op <> 'D'
  UNION ALL
  SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, MKT_ALN_CD, FLT_NBR, CABIN_CD, PAX_CNT, SSR_TXT,
         load_ts, NULL, NULL FROM base),
ended AS (
  SELECT s.PNRHash, s.SEG_SEQ_NBR, s.from_change_id, MIN(c.change_id) AS to_change_id, arg_min(c.change_ts, c.change_id) AS to_ts
  FROM started s JOIN ch c ON c.PNRHash = s.PNRHash AND c.SEG_SEQ_NBR = s.SEG_SEQ_NBR AND c.change_id > COALESCE(s.from_change_id, -1)
  GROUP BY ALL)
SELECT s.PNRHash, s.SEG_SEQ_NBR, s.orig_ap_cd, s.destn_ap_cd, s.fl_dt, s.OPT_ALN_CD, s.MKT_ALN_CD, s.FLT_NBR, s.CABIN_CD, s.PAX_CNT,
       s.SSR_TXT, s.load_ts,
       CAST(row_number() OVER (PARTITION BY s.PNRHash, s.SEG_SEQ_NBR ORDER BY s.from_change_id NULLS FIRST) AS INTEGER) AS version,
       s.from_change_id, e.to_change_id, s.from_ts, e.to_ts
FROM started s LEFT JOIN ended e ON e.PNRHash = s.PNRHash AND e.SEG_SEQ_NBR = s.SEG_SEQ_NBR
  AND e.from_change_id IS NOT DISTINCT FROM s.from_change_id"""
