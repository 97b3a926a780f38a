"""Journey-level derivations over ordered legs.

A booking (journey) is all segment rows with one ``PNRHash``; rows with a NULL
``PNRHash`` form one booking together.  Legs are ordered by sequence number,
then flight date, origin, destination and operating carrier, NULL first, so
the order is total up to rows that are equal in every ordering column (such
rows are peers and are treated alike everywhere).

The leg-level lookups (exception flag, published and great-circle leg
distance) are broadcast joins that need no shuffle.  Everything that depends
on the whole booking is then computed in a single pass of windows that share
one partitioning (``PNRHash``) and one ordering, so the segment table is
shuffled exactly once.  The journey-level lookups that follow are again
broadcast joins that keep that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.config import Options
from odflow.functions.geo import great_circle_km
from odflow.operators.masters import Masters
from odflow.sources.sinks import BUCKET, booking_bucket

BOOKING = "PNRHash"
SLICE = "_booking_slice"
LEG_ORDER = ["SEG_SEQ_NBR", "fl_dt", "orig_ap_cd", "destn_ap_cd", "OPT_ALN_CD"]

# Distances are held as exact decimals of metres while they are summed, so
# sums and the strict collapse comparison never depend on summation order.
KM_DECIMAL = "decimal(18,3)"


def leg_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in LEG_ORDER]


def slices_of_bucket(spark: SparkSession, buckets: int) -> int:
    """Slices that each of ``buckets`` buckets is cut into for a shuffle.

    Buckets are folders of the stored table and may be few; cut into slices,
    they keep every task of a shuffle busy, with about four slices to a task.
    """
    return -(-4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)


def booking_slice(spark: SparkSession, buckets: int) -> Column:
    """Part of its bucket a booking belongs to."""
    return F.pmod(F.shiftright(F.xxhash64(BOOKING), 20), F.lit(slices_of_bucket(spark, buckets))).cast("int")


def ordered_window(df: DataFrame) -> Window:
    """Legs of a booking in leg order; the default frame includes peers.

    Where ``df`` holds the booking's bucket and slice, the window is also keyed
    by them (both follow from the booking key, so the groups are the same); a
    frame already shuffled by them then needs no further exchange.
    """
    keys = [c for c in (BUCKET, SLICE) if c in df.columns]
    return Window.partitionBy(*keys, BOOKING).orderBy(*leg_order())


def _coordinates(masters: Masters, prefix: str) -> DataFrame:
    return masters.lookup(
        masters.coordinates.select(
            F.col("ap_cd_val").alias(f"{prefix}_ap"),
            F.col("lat").alias(f"{prefix}_lat"),
            F.col("lon").alias(f"{prefix}_lon"),
        )
    )


def with_pair_distance(
    df: DataFrame, masters: Masters, orig: str, dest: str, master_col: str, distance_col: str
) -> DataFrame:
    """Add the published distance of ``(orig, dest)`` and its resolved distance.

    ``master_col`` is the cleaned master value (NULL when the exact directed
    pair is absent or an airport is NULL).  ``distance_col`` is that value
    when present, else the great-circle distance between the two airports'
    coordinates, else NULL.  A published value is never replaced.
    """
    tag = distance_col
    dist = masters.lookup(
        masters.distances.select(
            F.col("airport_origin_code").alias(f"_{tag}_o"),
            F.col("airport_destination_code").alias(f"_{tag}_d"),
            F.col("distance_in_km").alias(master_col),
        )
    )
    out = df.join(
        dist, (F.col(orig) == F.col(f"_{tag}_o")) & (F.col(dest) == F.col(f"_{tag}_d")), "left"
    ).drop(f"_{tag}_o", f"_{tag}_d")
    a, b = f"_{tag}_a", f"_{tag}_b"
    out = out.join(_coordinates(masters, a), F.col(orig) == F.col(f"{a}_ap"), "left")
    out = out.join(_coordinates(masters, b), F.col(dest) == F.col(f"{b}_ap"), "left")
    gc = great_circle_km(F.col(f"{a}_lat"), F.col(f"{a}_lon"), F.col(f"{b}_lat"), F.col(f"{b}_lon"))
    out = out.withColumn(distance_col, F.coalesce(F.col(master_col), gc))
    return out.drop(f"{a}_ap", f"{a}_lat", f"{a}_lon", f"{b}_ap", f"{b}_lat", f"{b}_lon")


def with_leg_distance(segments: DataFrame, masters: Masters) -> DataFrame:
    """Add ``master_km`` and ``segment_distance`` for each leg's own pair."""
    return with_pair_distance(segments, masters, "orig_ap_cd", "destn_ap_cd", "master_km", "segment_distance")


def with_exception_flag(segments: DataFrame, masters: Masters) -> DataFrame:
    """Add ``is_exception``: 1 when the leg's exact directed pair is a backtrack pair."""
    exc = masters.lookup(
        masters.exceptions.select(
            F.col("orig").alias("_exc_o"), F.col("dest").alias("_exc_d"), F.lit(1).alias("_exc_hit")
        )
    )
    joined = segments.join(
        exc, (F.col("orig_ap_cd") == F.col("_exc_o")) & (F.col("destn_ap_cd") == F.col("_exc_d")), "left"
    )
    return joined.withColumn("is_exception", F.coalesce(F.col("_exc_hit"), F.lit(0))).drop(
        "_exc_o", "_exc_d", "_exc_hit"
    )


def leg_piece(carrier: str = "OPT_ALN_CD", dest: str = "destn_ap_cd") -> Column:
    """``'<carrier> <destination>'`` of one leg, NULL when either is NULL."""
    return F.concat(F.col(carrier), F.lit(" "), F.col(dest))


def with_booking_window(df: DataFrame, opts: Options) -> DataFrame:
    """Add every booking-level value that needs the ordered legs.

    od_orig / od_dest: origin of the first leg and destination of the last,
    NULL values included.  is_break_sum: exception legs of the booking.
    total_segment_distance: leg distance flown up to and including this leg
    and its peers.  journey_total_distance: flown distance of the booking.
    journey_operating: the journey origin followed by carrier and destination
    of each leg in order.  Expects ``is_exception`` and ``segment_distance``.

    All window expressions share one partitioning and ordering and are
    computed in one ``select``, so they run as a single sort and window pass.
    """
    ordered = ordered_window(df)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    km = F.col("segment_distance").cast(KM_DECIMAL)
    out = df.select(
        "*",
        F.first("orig_ap_cd").over(whole).alias("od_orig"),
        F.last("destn_ap_cd").over(whole).alias("od_dest"),
        F.sum(F.col("is_exception").cast("bigint")).over(whole).alias("is_break_sum"),
        F.sum(km).over(ordered).cast("double").alias("total_segment_distance"),
        F.sum(km).over(whole).cast("double").alias("journey_total_distance"),
        F.collect_list(leg_piece()).over(whole).alias("_legs"),
    )
    itinerary = F.concat(F.col("od_orig"), F.lit(opts.origin_separator), F.array_join(F.col("_legs"), " "))
    return out.withColumn("journey_operating", itinerary).drop("_legs")


def with_journey_distance(df: DataFrame, masters: Masters) -> DataFrame:
    """Add ``od_master_km`` and ``od_distance`` for the journey pair."""
    return with_pair_distance(df, masters, "od_orig", "od_dest", "od_master_km", "od_distance")


def enrich_journeys(segments: DataFrame, masters: Masters, opts: Options) -> DataFrame:
    """Segments with every leg- and journey-level input of the O&D decision.

    The broadcast lookups of the legs run after the one shuffle of
    :func:`_journeys`, those of the journeys keep its partitioning.
    """
    rows = _journeys(segments, opts, lambda legs: with_leg_distance(with_exception_flag(legs, masters), masters))
    return with_journey_distance(rows, masters)


def booking_journeys(segments: DataFrame, opts: Options) -> DataFrame:
    """Segments with their journey's endpoints and itinerary, which need no master table."""
    no_lookups = {"is_exception": F.lit(0), "segment_distance": F.lit(None).cast("double")}
    rows = _journeys(segments, opts, lambda legs: legs.withColumns(no_lookups))
    return rows.select(*segments.columns, "od_orig", "od_dest", "journey_operating")


def _journeys(segments: DataFrame, opts: Options, with_lookups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Segments with what ``with_lookups`` adds to each leg and the values of their booking.

    The rows are shuffled once, by booking bucket and slice, before anything
    is added to them (the narrowest rows cross the network); the windows need
    no further exchange, and a bucket-partitioned write can follow directly
    (each task holds a few buckets, so each is written as few files).

    Bookings with too many rows for one task (see ``odflow.operators.skew``)
    are taken out first and derived by a path that spreads each of them
    over many tasks; the two parts are then unioned.
    """
    from odflow.operators.skew import hot_booking_window, hot_bookings, is_hot

    spark = segments.sparkSession
    keyed = segments.withColumns({BUCKET: booking_bucket(F.col(BOOKING), opts.buckets), SLICE: booking_slice(spark, opts.buckets)})
    hot = hot_bookings(segments, opts)
    normal = keyed.where(~is_hot(hot)) if hot else keyed
    rows = with_booking_window(with_lookups(normal.repartition(BUCKET, SLICE)), opts)
    if hot:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        hot_rows = hot_booking_window(with_lookups(keyed.where(is_hot(hot))), opts, parts)
        rows = rows.unionByName(hot_rows.select(*rows.columns))
    return rows.drop(SLICE)
