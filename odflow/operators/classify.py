"""The per-leg O&D decision and the columns of the output table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.config import Options

OUTPUT_COLUMNS = [
    "id",
    "PNRCreateDate",
    "IssueAirlineCode",
    "PNR",
    "SegSequenceNumber",
    "true_od",
    "online_od",
    "online_od_itinerary",
    "online_od_distance",
    "journey_operating",
    "point_of_commencement",
    "point_of_finish",
    "true_od_distance",
]


def pair_label(orig: Column, dest: Column) -> Column:
    """``'ORIG-DEST'``, NULL when either airport is NULL."""
    return F.concat(orig, F.lit("-"), dest)


def collapse_test(opts: Options) -> Column:
    """True when a leg is reported under its journey's pair.

    The journey distance must exceed the distance flown (strictly), or the
    journey must contain a backtrack exception.  A comparison with NULL
    counts as false.  With ``distance_basis="running"`` the flown distance is
    the running one at this leg, with ``"journey"`` the booking's total.
    """
    flown = "total_segment_distance" if opts.distance_basis == "running" else "journey_total_distance"
    by_distance = F.coalesce(F.col("od_distance") > F.col(flown), F.lit(False))
    by_exception = F.coalesce(F.col("is_break_sum") >= 1, F.lit(False))
    return by_distance | by_exception


def with_true_od(df: DataFrame, opts: Options) -> DataFrame:
    """Add ``collapsed``, ``true_od`` and ``true_od_distance``.

    A collapsed leg takes the journey distance; with ``rewrite_endpoints`` it
    is also labelled with the journey pair, otherwise it keeps its own label.
    """
    collapsed = F.col("collapsed")
    own = pair_label(F.col("orig_ap_cd"), F.col("destn_ap_cd"))
    journey = pair_label(F.col("od_orig"), F.col("od_dest"))
    label = F.when(collapsed, journey).otherwise(own) if opts.rewrite_endpoints else own
    return (
        df.withColumn("collapsed", collapse_test(opts))
        .withColumn("true_od", label)
        .withColumn(
            "true_od_distance", F.when(collapsed, F.col("od_distance")).otherwise(F.col("segment_distance"))
        )
    )


def online_columns(opts: Options) -> list[Column]:
    """Home-carrier view: label and journey distance on home-carrier legs only."""
    home = F.coalesce(F.col("OPT_ALN_CD") == F.lit(opts.home_carrier), F.lit(False))
    return [
        F.when(home, F.col("true_od")).alias("online_od"),
        pair_label(F.col("od_orig"), F.col("od_dest")).alias("online_od_itinerary"),
        F.when(home, F.col("od_distance")).alias("online_od_distance"),
    ]


def segment_id() -> Column:
    """The composite id, NULL when any part is NULL."""
    parts = [F.col("PNRHash"), F.date_format(F.col("fl_dt"), "yyyy-MM-dd"), F.col("SEG_SEQ_NBR").cast("string"),
             F.col("OPT_ALN_CD")]
    return F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit("-"), parts[3])


def segment_identity(segments: DataFrame) -> DataFrame:
    """Identity columns of the output row of each segment."""
    return segments.select(
        segment_id().alias("id"),
        F.col("fl_dt").cast("timestamp_ntz").alias("PNRCreateDate"),
        F.col("OPT_ALN_CD").alias("IssueAirlineCode"),
        F.col("PNRHash").alias("PNR"),
        F.col("SEG_SEQ_NBR").alias("SegSequenceNumber"),
    )


def commencement_columns() -> list[Column]:
    """Journey endpoints, falling back to the leg's own airports."""
    return [
        F.coalesce(F.col("od_orig"), F.col("orig_ap_cd")).alias("point_of_commencement"),
        F.coalesce(F.col("od_dest"), F.col("destn_ap_cd")).alias("point_of_finish"),
    ]


def to_output(df: DataFrame, opts: Options, keep: list[str] | None = None) -> DataFrame:
    """Project the 13 output columns from an enriched, classified frame.

    ``keep`` names extra columns to carry along after them (for example the
    booking bucket a partitioned write needs).
    """
    extra = list(keep or [])
    return df.select(
        segment_id().alias("id"),
        F.col("fl_dt").cast("timestamp_ntz").alias("PNRCreateDate"),
        F.col("OPT_ALN_CD").alias("IssueAirlineCode"),
        F.col("PNRHash").alias("PNR"),
        F.col("SEG_SEQ_NBR").alias("SegSequenceNumber"),
        "true_od",
        *online_columns(opts),
        "journey_operating",
        *commencement_columns(),
        "true_od_distance",
        *extra,
    ).select(*OUTPUT_COLUMNS, *extra)
