"""Change data capture: deduplicated segments and the booking change feed.

All per-key choices are partial aggregates (``min``/``max`` of a struct whose
first field is the deciding value), so a key with very many copies is
reduced in every task before the shuffle and never sits whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.operators.traffic import utc_date
from odflow.sources.tables import SEGMENTS

KEY = ["PNRHash", "SEG_SEQ_NBR"]
SEGMENT_COLUMNS = [f.name for f in SEGMENTS.fields]
CHANGED_COLUMNS = ["orig_ap_cd", "destn_ap_cd", "fl_dt", "OPT_ALN_CD"]
# Columns after the deciding load time that break ties, NULL first.
DEDUP_TIEBREAK = ["orig_ap_cd", "destn_ap_cd", "fl_dt", "OPT_ALN_CD", "MKT_ALN_CD", "FLT_NBR", "CABIN_CD",
                  "PAX_CNT", "SSR_TXT"]


def newest_first() -> list[Column]:
    """Order of the versions of a segment, NULL first: the latest delivered, then ties by the other columns."""
    return [(-F.unix_micros(F.col("load_ts"))).alias("_neg_ts"), *[F.col(c) for c in DEDUP_TIEBREAK]]


def segment_dedup_latest(segments: DataFrame, layout: Sequence[str] = ()) -> DataFrame:
    """One row per (booking, sequence): the latest delivered version.

    Keys with a NULL part are dropped.  The latest ``load_ts`` wins; rows
    tied on it are ordered by the remaining columns, NULL first, and the
    smallest wins, so the choice never depends on input order.

    ``layout`` names columns that follow from the key.  They are kept as last
    columns, and rows already shuffled by them are not shuffled again.
    """
    return (
        segments.where(F.col("PNRHash").isNotNull() & F.col("SEG_SEQ_NBR").isNotNull())
        .groupBy(*layout, *KEY)
        .agg(F.min(F.struct(*newest_first(), F.col("load_ts"))).alias("_row"))
        .select(*layout, *KEY, *[F.col(f"_row.{c}").alias(c) for c in DEDUP_TIEBREAK], F.col("_row.load_ts").alias("load_ts"))
        .select(*SEGMENT_COLUMNS, *layout)
    )


def change_feed_dedup(changes: DataFrame) -> DataFrame:
    """Each change number once; re-deliveries are identical copies."""
    return changes.dropDuplicates(["change_id"])


def change_activity_daily(changes: DataFrame) -> DataFrame:
    """Changes, bookings and segments changed per UTC day and kind of change."""
    return (
        change_feed_dedup(changes)
        .groupBy(utc_date(F.col("change_ts")).alias("change_date"), "chg_op")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct("PNRHash").alias("bookings"),
            F.count_distinct("PNRHash", "SEG_SEQ_NBR").alias("segments"),
        )
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the largest change number per segment key."""
    last = F.max(F.struct("change_id", "chg_op", *CHANGED_COLUMNS))
    return changes.groupBy(*KEY).agg(last.alias("_c")).select(
        *KEY, F.col("_c.change_id").alias("change_id"), F.col("_c.chg_op").alias("chg_op"),
        *[F.col(f"_c.{c}").alias(f"new_{c}") for c in CHANGED_COLUMNS],
    )


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to a keyed segment state.

    ``current`` has the segment columns plus ``last_change_id`` and
    ``deleted``.  Per key only the batch's largest change number counts, and
    only when it is newer than the change the state already reflects, so
    applying the same changes again, late, repeated or in another order,
    leaves the state as it is.  A delete keeps the key as a tombstone (its
    columns kept) so an older change arriving afterwards cannot bring it
    back; an update or insert sets the four changed columns and keeps the
    others, NULL for a key the state never had.
    """
    return _updated(current.join(latest_changes(changes), KEY, "full_outer"))


def apply_changes_within(current: DataFrame, latest: DataFrame, layout: Sequence[str]) -> DataFrame:
    """:func:`apply_changes` for :func:`latest_changes`, with one shuffle of both tables by ``layout``.

    ``layout`` names columns of both tables that follow from the key.  They are
    kept as last columns, and the rows stay grouped by them.
    """
    both = current.unionByName(latest, allowMissingColumns=True).repartition(*layout)
    # A key has at most one row in each table, and these share no other column: each value found is the only one.
    values = [F.max(c).alias(c) for c in both.columns if c not in (*KEY, *layout)]
    return _updated(both.groupBy(*layout, *KEY).agg(*values), layout)


def _updated(j: DataFrame, layout: Sequence[str] = ()) -> DataFrame:
    """The state of each key from its state and its last change, where it has them."""
    newer = F.col("change_id").isNotNull() & (
        F.col("last_change_id").isNull() | (F.col("change_id") > F.col("last_change_id"))
    )
    cols = []
    for c in SEGMENT_COLUMNS:
        if c in KEY:
            cols.append(F.col(c))
        elif c in CHANGED_COLUMNS:
            cols.append(F.when(newer, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(
        *cols,
        F.when(newer, F.col("change_id")).otherwise(F.col("last_change_id")).alias("last_change_id"),
        F.when(newer, F.col("chg_op") == "D").otherwise(F.coalesce(F.col("deleted"), F.lit(False))).alias("deleted"),
        *layout,
    )


def as_state(segments: DataFrame, layout: Sequence[str] = ()) -> DataFrame:
    """A keyed segment table as a change state with no change applied yet; ``layout`` columns are kept."""
    return segments.select(
        *SEGMENT_COLUMNS, F.lit(None).cast("bigint").alias("last_change_id"), F.lit(False).alias("deleted"), *layout
    )


def live_rows(state: DataFrame) -> DataFrame:
    """The current segment table of a change state: tombstones left out."""
    return state.where(~F.col("deleted")).select(*SEGMENT_COLUMNS, "last_change_id")


def segment_changes_merge(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """The current segment table after the whole change feed."""
    return live_rows(apply_changes(as_state(segment_dedup_latest(segments)), changes))


def row_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """What turns ``before`` into ``after``: one row per key that differs, with ``chg_op`` first.

    Both tables have the same columns and at most one row per key; keys are not
    NULL.  'I' marks a key only ``after`` has and 'U' one whose other columns
    differ (NULL equals NULL), both with the new row; 'D' marks a key only
    ``before`` has, with the old row.
    """
    old, new = (t.select(F.struct(*before.columns).alias(side), *key) for t, side in ((before, "_old"), (after, "_new")))
    both = old.join(new, key, "full_outer")
    op = F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D").when(~F.col("_old").eqNullSafe(F.col("_new")), "U")
    rows = both.select(op.alias("chg_op"), F.coalesce("_new", "_old").alias("_row")).where("chg_op is not null")
    return rows.select("chg_op", "_row.*")


def apply_row_changes(before: DataFrame, feed: DataFrame, key: list[str]) -> DataFrame:
    """``before`` with the changes of :func:`row_changes` applied by key."""
    kept = before.join(feed.select(*key), key, "left_anti").select(*before.columns)
    return kept.unionByName(feed.where("chg_op <> 'D'").drop("chg_op"))


# --- reference SQL (DuckDB) -------------------------------------------------

SEGMENT_DEDUP_LATEST_SQL = """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, MKT_ALN_CD, FLT_NBR, CABIN_CD, PAX_CNT,
       SSR_TXT, load_ts
FROM (SELECT *, row_number() OVER (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY load_ts DESC,
        orig_ap_cd NULLS FIRST, destn_ap_cd NULLS FIRST, fl_dt NULLS FIRST, OPT_ALN_CD NULLS FIRST,
        MKT_ALN_CD NULLS FIRST, FLT_NBR NULLS FIRST, CABIN_CD NULLS FIRST, PAX_CNT NULLS FIRST,
        SSR_TXT NULLS FIRST) AS rn
      FROM pnr_segments WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NOT NULL)
WHERE rn = 1"""

CHANGE_FEED_DEDUP_SQL = """
SELECT DISTINCT change_id, PNRHash, SEG_SEQ_NBR, chg_op, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, change_ts
FROM pnr_changes"""

CHANGE_ACTIVITY_DAILY_SQL = "WITH c AS (" + CHANGE_FEED_DEDUP_SQL + """)
SELECT CAST(timezone('UTC', change_ts) AS DATE) AS change_date, chg_op, COUNT(*) AS changes,
       COUNT(DISTINCT PNRHash) AS bookings, COUNT(DISTINCT (PNRHash, SEG_SEQ_NBR)) AS segments
FROM c GROUP BY 1, 2"""

SEGMENT_CHANGES_MERGE_SQL = "WITH base AS (" + SEGMENT_DEDUP_LATEST_SQL + """),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY change_id DESC) AS rn
                      FROM pnr_changes) WHERE rn = 1)
SELECT COALESCE(b.PNRHash, c.PNRHash) AS PNRHash, COALESCE(b.SEG_SEQ_NBR, c.SEG_SEQ_NBR) AS SEG_SEQ_NBR,
       CASE WHEN c.change_id IS NULL THEN b.orig_ap_cd ELSE c.orig_ap_cd END AS orig_ap_cd,
       CASE WHEN c.change_id IS NULL THEN b.destn_ap_cd ELSE c.destn_ap_cd END AS destn_ap_cd,
       CASE WHEN c.change_id IS NULL THEN b.fl_dt ELSE c.fl_dt END AS fl_dt,
       CASE WHEN c.change_id IS NULL THEN b.OPT_ALN_CD ELSE c.OPT_ALN_CD END AS OPT_ALN_CD,
       b.MKT_ALN_CD, b.FLT_NBR, b.CABIN_CD, b.PAX_CNT, b.SSR_TXT, b.load_ts, c.change_id AS last_change_id
FROM base b FULL OUTER JOIN ch c ON b.PNRHash = c.PNRHash AND b.SEG_SEQ_NBR = c.SEG_SEQ_NBR
WHERE c.chg_op IS NULL OR c.chg_op <> 'D'"""
