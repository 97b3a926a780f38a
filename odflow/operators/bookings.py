"""Journey-level analytics: one row per booking, then grouped further.

``booking_stats`` reduces the segment table to one row per booking with
partial (map-side) aggregates: the first and last leg are a ``min`` and
``max`` of the leg-order struct, counts and sums merge across tasks.  A
booking with very many rows is therefore pre-reduced in every task before
the shuffle.  Only the analyses that need neighbouring legs (connections,
surface gaps) use a window over the ordered legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.config import DEFAULT, HOME_CARRIER, Options
from odflow.operators.journeys import BOOKING, KM_DECIMAL, LEG_ORDER, with_pair_distance
from odflow.operators.masters import Masters, airport_countries, broadcast_if_small
from odflow.operators.skew import with_next_leg
from odflow.plans.od_sql import LEG_ORDER_SQL


def _home():
    return F.coalesce(F.col("OPT_ALN_CD") == F.lit(HOME_CARRIER), F.lit(False))


def booking_stats(segments: DataFrame) -> DataFrame:
    """One row per booking (NULL keys together) with its journey facts."""
    order = [F.col(c) for c in LEG_ORDER]
    return segments.groupBy(BOOKING).agg(
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("SEG_SEQ_NBR").alias("distinct_legs"),
        F.max("PAX_CNT").alias("max_pax"),
        F.count_if(_home()).alias("home_legs"),
        F.min("fl_dt").alias("first_flight"),
        F.max("fl_dt").alias("last_flight"),
    ).select(
        BOOKING,
        F.col("_first.orig_ap_cd").alias("od_orig"),
        F.col("_last.destn_ap_cd").alias("od_dest"),
        F.col("_first.fl_dt").alias("first_leg_date"),
        "legs", "distinct_legs", "max_pax", "home_legs", "first_flight", "last_flight",
    )


def journeys_only(stats: DataFrame) -> DataFrame:
    return stats.where(F.col(BOOKING).isNotNull())


def round_trip_share(segments: DataFrame) -> DataFrame:
    """Per journey origin: journeys and those that return to it."""
    j = journeys_only(booking_stats(segments)).where(F.col("od_orig").isNotNull())
    return j.groupBy("od_orig").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("od_dest") == F.col("od_orig")).alias("round_trips"),
    ).withColumn("round_trip_share", F.col("round_trips") / F.col("journeys"))


def journey_length_distribution(segments: DataFrame) -> DataFrame:
    """Journeys per number of legs, and those with repeated sequence numbers."""
    j = journeys_only(booking_stats(segments))
    return j.groupBy(F.col("legs")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("distinct_legs") < F.col("legs")).alias("journeys_with_repeats"),
    )


def journey_od_volume(segments: DataFrame) -> DataFrame:
    """Journeys, legs and passengers per journey origin-destination pair."""
    j = journeys_only(booking_stats(segments)).where(F.col("od_orig").isNotNull() & F.col("od_dest").isNotNull())
    return j.groupBy("od_orig", "od_dest").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("legs").cast("bigint").alias("legs"),
        F.sum(F.col("max_pax").cast("bigint")).alias("passengers"),
    )


def top_od_pairs(segments: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` journey pairs with the most journeys, ranked without gaps."""
    order = [F.col("journeys").desc(), F.col("od_orig").asc(), F.col("od_dest").asc()]
    best = journey_od_volume(segments).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "od_orig", "od_dest", "journeys"
    )


def monthly_od_trend(segments: DataFrame) -> DataFrame:
    """Journeys per journey pair per month of the first leg's flight."""
    j = journeys_only(booking_stats(segments)).withColumn("month", F.trunc("first_leg_date", "month"))
    j = j.where(F.col("month").isNotNull() & F.col("od_orig").isNotNull() & F.col("od_dest").isNotNull())
    return j.groupBy("month", "od_orig", "od_dest").agg(F.count(F.lit(1)).alias("journeys"))


def country_od_matrix(segments: DataFrame, locations: DataFrame) -> DataFrame:
    """Journeys between the countries of each journey's endpoints."""
    countries = broadcast_if_small(airport_countries(locations))
    j = journeys_only(booking_stats(segments))
    o = countries.select(F.col("ap_cd_val").alias("od_orig"), F.col("ctry_cd").alias("orig_country"))
    d = countries.select(F.col("ap_cd_val").alias("od_dest"), F.col("ctry_cd").alias("dest_country"))
    return (
        j.join(o, "od_orig").join(d, "od_dest")
        .groupBy("orig_country", "dest_country")
        .agg(F.count(F.lit(1)).alias("journeys"))
        .withColumn("domestic", F.col("orig_country") == F.col("dest_country"))
    )


def online_share_by_od(segments: DataFrame) -> DataFrame:
    """Share of each journey pair's legs operated by the home carrier."""
    j = booking_stats(segments).where(F.col("od_orig").isNotNull() & F.col("od_dest").isNotNull())
    return j.groupBy("od_orig", "od_dest").agg(
        F.sum("legs").cast("bigint").alias("legs"), F.sum("home_legs").cast("bigint").alias("home_legs")
    ).withColumn("home_share", F.col("home_legs") / F.col("legs"))


def journey_circuity(segments: DataFrame, masters: Masters) -> DataFrame:
    """Per journey: distance flown against its origin-destination distance.

    Leg distances are attached by broadcast lookups, summed per booking in a
    partial aggregate, and the journey distance is looked up once per
    booking.
    """
    legs = with_pair_distance(
        segments.where(F.col(BOOKING).isNotNull()), masters, "orig_ap_cd", "destn_ap_cd", "_m", "_km"
    )
    order = [F.col(c) for c in LEG_ORDER]
    per = legs.groupBy(BOOKING).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.col("_km").cast(KM_DECIMAL)).cast("double").alias("flown_km"),
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
    ).select(BOOKING, "legs", "flown_km", F.col("_first.orig_ap_cd").alias("od_orig"),
             F.col("_last.destn_ap_cd").alias("od_dest"))
    od = with_pair_distance(per, masters, "od_orig", "od_dest", "_om", "od_km")
    circuity = F.when(F.col("flown_km").isNotNull() & (F.col("od_km") > 0), F.col("flown_km") / F.col("od_km"))
    return od.select(BOOKING, "legs", "flown_km", "od_km", circuity.alias("circuity"))


def journey_summary(classified: DataFrame) -> DataFrame:
    """One row per booking from the classified segments.

    The classified frame is already partitioned by booking bucket (its
    windows shuffled it so); grouping by bucket and booking keeps that
    partitioning, so this aggregate adds no shuffle.
    """
    from odflow.sources.sinks import BUCKET

    keys = [BUCKET, BOOKING] if BUCKET in classified.columns else [BOOKING]
    summary = classified.where(F.col(BOOKING).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("legs"),
        F.first("od_orig").alias("od_orig"),
        F.first("od_dest").alias("od_dest"),
        F.first("od_distance").alias("od_distance"),
        F.first("journey_total_distance").alias("flown_km"),
        F.first("is_break_sum").alias("exception_legs"),
        F.count_if(F.col("collapsed")).alias("collapsed_legs"),
        F.first("journey_operating").alias("journey_operating"),
        F.min("fl_dt").alias("first_flight"),
        F.max("fl_dt").alias("last_flight"),
        F.count_if(_home()).alias("home_legs"),
    )
    return summary.drop(BUCKET) if BUCKET in keys else summary


# Leg order refined by the remaining columns, so neighbouring legs are
# deterministic even among rows equal in every journey ordering column.
NEIGHBOUR_TIEBREAK = ["PAX_CNT", "MKT_ALN_CD", "FLT_NBR", "CABIN_CD", "load_ts"]


def connections(segments: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """Adjacent leg pairs of one booking that form a connection.

    The first leg arrives where the second departs, the journey does not
    return to the first leg's origin, and the second leg flies the same or
    the next day.  Neighbouring legs come from a skew-aware ``lead``.
    """
    legs = segments.where(F.col(BOOKING).isNotNull()).select(
        BOOKING, *LEG_ORDER, *NEIGHBOUR_TIEBREAK)
    nxt = with_next_leg(legs, LEG_ORDER + NEIGHBOUR_TIEBREAK,
                        ["orig_ap_cd", "destn_ap_cd", "fl_dt", "OPT_ALN_CD"], opts)
    gap = F.datediff(F.col("next_fl_dt"), F.col("fl_dt"))
    ok = (
        (F.col("destn_ap_cd") == F.col("next_orig_ap_cd"))
        & (F.col("orig_ap_cd") != F.col("next_destn_ap_cd"))
        & gap.isin(0, 1)
    )
    return nxt.where(F.coalesce(ok, F.lit(False))).select(
        BOOKING,
        F.col("destn_ap_cd").alias("via"),
        F.col("orig_ap_cd").alias("from_airport"),
        F.col("next_destn_ap_cd").alias("to_airport"),
        "PAX_CNT",
        (F.coalesce(F.col("OPT_ALN_CD") == HOME_CARRIER, F.lit(False))
         & F.coalesce(F.col("next_OPT_ALN_CD") == HOME_CARRIER, F.lit(False))).alias("home"),
    )


def connection_flows(segments: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """Connections and passengers per via airport, inbound origin and outbound destination."""
    return connections(segments, opts).groupBy("via", "from_airport", "to_airport").agg(
        F.count(F.lit(1)).alias("connections"),
        F.coalesce(F.sum(F.col("PAX_CNT").cast("bigint")), F.lit(0)).alias("passengers"),
    )


def connection_points(segments: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """Connections, connecting bookings and home-carrier connections per airport."""
    return connections(segments, opts).groupBy("via").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_distinct(BOOKING).alias("bookings"),
        F.count_if(F.col("home")).alias("home_connections"),
    )


def open_jaw_journeys(segments: DataFrame, opts: Options = DEFAULT) -> DataFrame:
    """Bookings with a leg departing somewhere other than the previous arrival.

    Each leg is paired with the next one (skew-aware ``lead``); a gap is the
    next leg when its origin differs from this leg's destination.
    """
    legs = segments.where(F.col(BOOKING).isNotNull()).select(BOOKING, *LEG_ORDER)
    nxt = with_next_leg(legs, LEG_ORDER, LEG_ORDER, opts)
    gap = F.coalesce(F.col("next_orig_ap_cd") != F.col("destn_ap_cd"), F.lit(False))
    next_order = F.struct(*[F.col(f"next_{c}").alias(c) for c in LEG_ORDER])
    per = nxt.groupBy(BOOKING).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(gap).alias("gaps"),
        F.min(F.when(gap, next_order)).alias("_first_gap"),
    )
    return per.where(F.col("gaps") > 0).select(
        BOOKING, "legs", "gaps", F.col("_first_gap.SEG_SEQ_NBR").alias("first_gap_seq")
    )


def sequence_tie_audit(segments: DataFrame) -> DataFrame:
    """Bookings with NULL or repeated sequence numbers, and their exact repeats."""
    whole = segments.where(F.col(BOOKING).isNotNull()).groupBy(*segments.columns).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_seq = whole.groupBy(BOOKING, "SEG_SEQ_NBR").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per = per_seq.groupBy(BOOKING).agg(
        F.sum("rows").cast("bigint").alias("legs"),
        F.coalesce(F.sum(F.when(F.col("SEG_SEQ_NBR").isNull(), F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("null_sequences"),
        F.count_if(F.col("SEG_SEQ_NBR").isNotNull() & (F.col("rows") >= 2)).alias("tied_sequences"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
    )
    return per.where((F.col("null_sequences") > 0) | (F.col("tied_sequences") > 0))


# --- reference SQL (DuckDB) -------------------------------------------------


BOOKINGS_SQL = f"""
WITH b AS (
  SELECT PNRHash, COUNT(*) AS legs, COUNT(DISTINCT SEG_SEQ_NBR) AS distinct_legs, MAX(PAX_CNT) AS max_pax,
         COUNT(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS home_legs,
         first(orig_ap_cd ORDER BY {LEG_ORDER_SQL}) AS od_orig,
         first(fl_dt ORDER BY {LEG_ORDER_SQL}) AS first_leg_date,
         last(destn_ap_cd ORDER BY {LEG_ORDER_SQL}) AS od_dest
  FROM pnr_segments GROUP BY PNRHash)"""

ROUND_TRIP_SHARE_SQL = BOOKINGS_SQL + """
SELECT od_orig, COUNT(*) AS journeys, COUNT(*) FILTER (WHERE od_dest = od_orig) AS round_trips,
       COUNT(*) FILTER (WHERE od_dest = od_orig) / COUNT(*) AS round_trip_share
FROM b WHERE PNRHash IS NOT NULL AND od_orig IS NOT NULL GROUP BY od_orig"""

JOURNEY_LENGTH_DISTRIBUTION_SQL = BOOKINGS_SQL + """
SELECT legs, COUNT(*) AS journeys, COUNT(*) FILTER (WHERE distinct_legs < legs) AS journeys_with_repeats
FROM b WHERE PNRHash IS NOT NULL GROUP BY legs"""

JOURNEY_OD_VOLUME_SQL = BOOKINGS_SQL + """
SELECT od_orig, od_dest, COUNT(*) AS journeys, CAST(SUM(legs) AS BIGINT) AS legs,
       CAST(SUM(max_pax) AS BIGINT) AS passengers
FROM b WHERE PNRHash IS NOT NULL AND od_orig IS NOT NULL AND od_dest IS NOT NULL GROUP BY 1, 2"""

TOP_OD_PAIRS_SQL = "WITH v AS (" + JOURNEY_OD_VOLUME_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY journeys DESC, od_orig, od_dest) AS INTEGER) AS rank, od_orig, od_dest,
       journeys
FROM v ORDER BY journeys DESC, od_orig, od_dest LIMIT 20"""

MONTHLY_OD_TREND_SQL = BOOKINGS_SQL + """
SELECT CAST(date_trunc('month', first_leg_date) AS DATE) AS month, od_orig, od_dest, COUNT(*) AS journeys
FROM b WHERE PNRHash IS NOT NULL AND first_leg_date IS NOT NULL AND od_orig IS NOT NULL AND od_dest IS NOT NULL
GROUP BY 1, 2, 3"""

COUNTRY_OD_MATRIX_SQL = BOOKINGS_SQL + """,
c AS (SELECT ap_cd_val, MIN(ctry_cd) AS ctry FROM location_master WHERE ctry_cd IS NOT NULL GROUP BY 1)
SELECT o.ctry AS orig_country, d.ctry AS dest_country, COUNT(*) AS journeys, o.ctry = d.ctry AS domestic
FROM b JOIN c o ON b.od_orig = o.ap_cd_val JOIN c d ON b.od_dest = d.ap_cd_val
WHERE b.PNRHash IS NOT NULL GROUP BY 1, 2"""

ONLINE_SHARE_BY_OD_SQL = BOOKINGS_SQL + """
SELECT od_orig, od_dest, CAST(SUM(legs) AS BIGINT) AS legs, CAST(SUM(home_legs) AS BIGINT) AS home_legs,
       SUM(home_legs) / SUM(legs) AS home_share
FROM b WHERE od_orig IS NOT NULL AND od_dest IS NOT NULL GROUP BY 1, 2"""

_NEIGHBOUR_ORDER_SQL = LEG_ORDER_SQL + (
    ", PAX_CNT NULLS FIRST, MKT_ALN_CD NULLS FIRST, FLT_NBR NULLS FIRST, CABIN_CD NULLS FIRST, load_ts NULLS FIRST")

CONNECTIONS_SQL = f"""
WITH n AS (
  SELECT PNRHash, orig_ap_cd, destn_ap_cd, fl_dt, PAX_CNT, OPT_ALN_CD,
         lead(orig_ap_cd) OVER w AS next_orig, lead(destn_ap_cd) OVER w AS next_dest,
         lead(fl_dt) OVER w AS next_date, lead(OPT_ALN_CD) OVER w AS next_carrier
  FROM pnr_segments WHERE PNRHash IS NOT NULL
  WINDOW w AS (PARTITION BY PNRHash ORDER BY {_NEIGHBOUR_ORDER_SQL})),
c AS (
  SELECT PNRHash, destn_ap_cd AS via, orig_ap_cd AS from_airport, next_dest AS to_airport, PAX_CNT,
         COALESCE(OPT_ALN_CD = 'EY', false) AND COALESCE(next_carrier = 'EY', false) AS home
  FROM n
  WHERE destn_ap_cd = next_orig AND orig_ap_cd <> next_dest AND date_diff('day', fl_dt, next_date) IN (0, 1))"""

CONNECTION_FLOWS_SQL = CONNECTIONS_SQL + """
SELECT via, from_airport, to_airport, COUNT(*) AS connections, CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passengers
FROM c GROUP BY 1, 2, 3"""

CONNECTION_POINTS_SQL = CONNECTIONS_SQL + """
SELECT via, COUNT(*) AS connections, COUNT(DISTINCT PNRHash) AS bookings,
       COUNT(*) FILTER (WHERE home) AS home_connections
FROM c GROUP BY 1"""

OPEN_JAW_JOURNEYS_SQL = f"""
WITH l AS (
  SELECT PNRHash, SEG_SEQ_NBR, fl_dt, orig_ap_cd, destn_ap_cd, OPT_ALN_CD,
         lag(destn_ap_cd) OVER (PARTITION BY PNRHash ORDER BY {LEG_ORDER_SQL}) AS prev_dest
  FROM pnr_segments WHERE PNRHash IS NOT NULL),
g AS (SELECT *, COALESCE(orig_ap_cd <> prev_dest, false) AS gap FROM l)
SELECT PNRHash, COUNT(*) AS legs, COUNT(*) FILTER (WHERE gap) AS gaps,
       first(SEG_SEQ_NBR ORDER BY {LEG_ORDER_SQL}) FILTER (WHERE gap) AS first_gap_seq
FROM g GROUP BY PNRHash HAVING COUNT(*) FILTER (WHERE gap) > 0"""

SEQUENCE_TIE_AUDIT_SQL = """
WITH w AS (
  SELECT PNRHash, SEG_SEQ_NBR, COUNT(*) AS n FROM pnr_segments WHERE PNRHash IS NOT NULL
  GROUP BY PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, MKT_ALN_CD, FLT_NBR, CABIN_CD,
           PAX_CNT, SSR_TXT, load_ts),
s AS (SELECT PNRHash, SEG_SEQ_NBR, SUM(n) AS rows, COUNT(*) AS distinct_rows FROM w GROUP BY 1, 2),
p AS (
  SELECT PNRHash, CAST(SUM(rows) AS BIGINT) AS legs,
         CAST(COALESCE(SUM(rows) FILTER (WHERE SEG_SEQ_NBR IS NULL), 0) AS BIGINT) AS null_sequences,
         COUNT(*) FILTER (WHERE SEG_SEQ_NBR IS NOT NULL AND rows >= 2) AS tied_sequences,
         CAST(SUM(rows) - SUM(distinct_rows) AS BIGINT) AS exact_repeats
  FROM s GROUP BY PNRHash)
SELECT * FROM p WHERE null_sequences > 0 OR tied_sequences > 0"""
