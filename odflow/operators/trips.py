"""One-way trips: bookings split where the traveller stays.

A return journey ends where it began, so as one journey it has no direction.
Split at stopovers, it counts as two trips with an origin and a destination
each.  Legs are the latest delivered version of each segment, so a booking has
at most one leg per sequence number and fits one task.  Where a missing or
unreadable leg would mislead, only the bookings of the clean segment table count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.config import HOME_CARRIER
from odflow.operators.cdc import segment_dedup_latest
from odflow.operators.cleaning import clean_segments
from odflow.operators.journeys import KM_DECIMAL, with_exception_flag, with_leg_distance, with_pair_distance
from odflow.operators.masters import Masters
from odflow.operators.traffic import utc_date

PAIR = ["trip_orig", "trip_dest"]


def trip_legs(segments: DataFrame) -> DataFrame:
    """The latest segments with ``trip_nbr``."""
    return numbered_trips(segment_dedup_latest(segments))


def numbered_trips(legs: DataFrame, stay_days: int = 1) -> DataFrame:
    """``legs``, one row per segment, with ``trip_nbr``, from 1 in leg order.

    A leg that departs more than ``stay_days`` days after the leg before it
    starts a trip; an unknown date on either side starts none.
    """
    in_order = Window.partitionBy("PNRHash").orderBy("SEG_SEQ_NBR")
    stay = F.date_diff("fl_dt", F.lag("fl_dt").over(in_order))
    starts = F.coalesce((stay > stay_days).cast("int"), F.lit(0))
    return legs.withColumn("_starts", starts).withColumn(
        "trip_nbr", (F.sum("_starts").over(in_order) + 1).cast("int")).drop("_starts")


def trips_of(legs: DataFrame, *more) -> DataFrame:
    """One row per trip: its endpoints, legs, first flight and passengers, and the aggregates ``more``."""
    ends = F.struct("SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd")
    return legs.groupBy("PNRHash", "trip_nbr").agg(
        F.count(F.lit(1)).alias("legs"), F.min(ends).alias("_first"), F.max(ends).alias("_last"),
        F.min("fl_dt").alias("first_flight"), F.max("PAX_CNT").alias("passengers"), *more,
    ).withColumns({"trip_orig": F.col("_first.orig_ap_cd"), "trip_dest": F.col("_last.destn_ap_cd")}).drop("_first", "_last")


def _flown_km():
    return F.sum(F.col("segment_distance").cast(KM_DECIMAL)).cast("double").alias("flown_km")


def trip_distances(segments: DataFrame, masters: Masters) -> DataFrame:
    """Every trip with the kilometres flown and the distance between its endpoints."""
    found = trips_of(with_leg_distance(trip_legs(segments), masters), _flown_km())
    return with_pair_distance(found, masters, *PAIR, "_published", "trip_km").select(
        "PNRHash", "trip_nbr", "legs", *PAIR, "first_flight", "passengers", "flown_km", "trip_km")


def trip_routings(segments: DataFrame, masters: Masters) -> DataFrame:
    """Trips and passengers per routing, and its share of the trips of its directed pair.

    Only trips whose every leg names both airports count.  Codes stay as
    stored, so a surface gap shows in the routing.
    """
    hop = F.concat_ws("-", "orig_ap_cd", "destn_ap_cd")
    hops = F.array_sort(F.collect_list(F.struct("SEG_SEQ_NBR", hop.alias("hop"))))
    whole = F.bool_and(F.col("orig_ap_cd").isNotNull() & F.col("destn_ap_cd").isNotNull())
    legs = with_leg_distance(trip_legs(segments), masters)
    found = trips_of(legs, _flown_km(), hops.alias("_hops"), whole.alias("_whole")).where("_whole")
    routings = found.withColumn("routing", F.array_join(F.col("_hops.hop"), " ")).groupBy(*PAIR, "routing").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"),
        F.max("flown_km").alias("flown_km"))
    of_pair = F.sum("trips").over(Window.partitionBy(*PAIR))
    return routings.select(
        *PAIR, "routing", "trips", "passengers", (F.col("trips") / of_pair).alias("trip_share"), "flown_km")


def booking_curve(segments: DataFrame) -> DataFrame:
    """Trips per pair and days between booking and departure, and the share booked by then.

    A booking dates from its first delivered row, so later deliveries change nothing.
    """
    booked = segments.where(F.col("PNRHash").isNotNull()).groupBy("PNRHash").agg(F.min("load_ts").alias("_booked"))
    known = trips_of(trip_legs(segments)).where(
        F.col("trip_orig").isNotNull() & F.col("trip_dest").isNotNull() & F.col("first_flight").isNotNull())
    days = known.join(booked, "PNRHash").withColumn("days_out", F.date_diff("first_flight", utc_date(F.col("_booked"))))
    per_day = days.groupBy(*PAIR, "days_out").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"))
    pair = Window.partitionBy(*PAIR)
    return per_day.withColumn("trips_so_far", F.sum("trips").over(pair.orderBy(F.desc("days_out")))).withColumn(
        "booked_share", F.col("trips_so_far") / F.sum("trips").over(pair))


def _clean_trips(segments: DataFrame) -> DataFrame:
    """The legs of usable bookings, each with its trip's endpoints, passengers and last sequence number."""
    trip = Window.partitionBy("PNRHash", "trip_nbr").orderBy("SEG_SEQ_NBR").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return numbered_trips(clean_segments(segments)[0]).withColumns({
        "trip_orig": F.first("orig_ap_cd").over(trip), "trip_dest": F.last("destn_ap_cd").over(trip),
        "passengers": F.max("PAX_CNT").over(trip), "_last_leg": F.last("SEG_SEQ_NBR").over(trip),
    })


def online_stretches(segments: DataFrame, masters: Masters, carrier: str = HOME_CARRIER) -> DataFrame:
    """Unbroken runs of a carrier's own legs within trips, and the carriers flown right before and after.

    A stretch is as long as possible, so neither neighbour is the carrier
    itself; NULL stands where the trip begins or ends with the stretch.
    """
    in_order = Window.partitionBy("PNRHash", "trip_nbr").orderBy("SEG_SEQ_NBR")
    own = F.col("OPT_ALN_CD") == carrier
    legs = _clean_trips(segments).withColumns({
        "_from": F.lag("OPT_ALN_CD").over(in_order), "_to": F.lead("OPT_ALN_CD").over(in_order)})
    begins = own & ~F.coalesce(F.col("_from") == carrier, F.lit(False))
    legs = legs.withColumn("stretch_nbr", F.sum(begins.cast("int")).over(in_order).cast("int")).where(own)
    found = legs.groupBy("PNRHash", "trip_nbr", "stretch_nbr", *PAIR, "passengers").agg(
        F.count(F.lit(1)).alias("legs"), F.min(F.struct("SEG_SEQ_NBR", "orig_ap_cd", "_from")).alias("_first"),
        F.max(F.struct("SEG_SEQ_NBR", "destn_ap_cd", "_to")).alias("_last"),
    ).withColumns({"online_orig": F.col("_first.orig_ap_cd"), "online_dest": F.col("_last.destn_ap_cd")})
    return with_pair_distance(found, masters, "online_orig", "online_dest", "_published", "online_km").select(
        "PNRHash", "trip_nbr", "stretch_nbr", "legs", "online_orig", "online_dest", "online_km",
        F.col("_first._from").alias("from_carrier"), F.col("_last._to").alias("to_carrier"), *PAIR, "passengers")


def backtrack_candidates(segments: DataFrame, masters: Masters) -> DataFrame:
    """Directed airport pairs whose legs end farther from the trip's destination than they began.

    Round trips and each trip's last leg say nothing about detours and are left
    out, as are legs whose distance to the destination is unknown.  ``listed``
    tells whether the pair already is a backtrack exception.  Legs are counted
    per pair and destination first, so distances are looked up once for each.
    """
    leg = ["orig_ap_cd", "destn_ap_cd"]
    onward = _clean_trips(segments).where((F.col("trip_orig") != F.col("trip_dest")) & (F.col("SEG_SEQ_NBR") != F.col("_last_leg")))
    counted = onward.groupBy(*leg, "trip_dest").agg(F.count(F.lit(1)).alias("n"))
    before = with_pair_distance(counted, masters, "orig_ap_cd", "trip_dest", "_published_before", "km_before")
    known = with_pair_distance(before, masters, "destn_ap_cd", "trip_dest", "_published_after", "km_after").where(
        F.col("km_before").isNotNull() & F.col("km_after").isNotNull())
    away = F.col("km_after") - F.col("km_before")
    pairs = known.groupBy(*leg).agg(
        F.sum("n").alias("legs"), F.sum(F.when(away > 0, F.col("n"))).alias("backtracks"),
        F.sum(F.when(away > 0, away * F.col("n"))).alias("_away"),
    ).where("backtracks > 0")
    return with_exception_flag(pairs, masters).select(
        *leg, "legs", "backtracks", (F.col("backtracks") / F.col("legs")).alias("backtrack_share"),
        (F.col("_away") / F.col("backtracks")).alias("away_km"), (F.col("is_exception") == 1).alias("listed"))
