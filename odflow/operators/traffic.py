"""Traffic volumes per airport, route, carrier, cabin and day.

Every aggregate is a single ``groupBy`` whose partial aggregation runs before
the shuffle, so a hub airport or busy route carrying a large share of all
rows is pre-reduced in every task.  Distances are looked up per route after
aggregation (one lookup per pair instead of per row) and summed as exact
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.config import HOME_CARRIER
from odflow.operators.journeys import KM_DECIMAL, with_pair_distance
from odflow.operators.masters import Masters

ROUTE = ["orig_ap_cd", "destn_ap_cd"]


def _pax_sum() -> Column:
    return F.coalesce(F.sum(F.col("PAX_CNT").cast("bigint")), F.lit(0)).cast("bigint")


def _is_home(col: str = "OPT_ALN_CD") -> Column:
    return F.coalesce(F.col(col) == F.lit(HOME_CARRIER), F.lit(False))


def routes_flown(segments: DataFrame) -> DataFrame:
    """Rows with both airports present."""
    return segments.where(F.col("orig_ap_cd").isNotNull() & F.col("destn_ap_cd").isNotNull())


def airport_traffic(segments: DataFrame) -> DataFrame:
    """Departures, arrivals and departing passengers per exact airport code."""
    ends = segments.select(
        F.explode(
            F.array(
                F.struct(F.col("orig_ap_cd").alias("airport"), F.lit(1).alias("dep"),
                         F.col("PAX_CNT").alias("pax")),
                F.struct(F.col("destn_ap_cd").alias("airport"), F.lit(0).alias("dep"),
                         F.lit(None).cast("int").alias("pax")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.where(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            F.sum("dep").cast("bigint").alias("departures"),
            F.sum(1 - F.col("dep")).cast("bigint").alias("arrivals"),
            F.coalesce(F.sum(F.col("pax").cast("bigint")), F.lit(0)).alias("departing_passengers"),
        )
    )


def route_leg_volume(segments: DataFrame, masters: Masters) -> DataFrame:
    """Legs, passenger legs, distinct bookings and resolved distance per route."""
    agg = routes_flown(segments).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("legs"),
        _pax_sum().alias("passenger_legs"),
        F.count_distinct("PNRHash").alias("bookings"),
    )
    with_km = with_pair_distance(agg, masters, "orig_ap_cd", "destn_ap_cd", "_master", "leg_km")
    return with_km.select(*ROUTE, "legs", "passenger_legs", "bookings", "leg_km")


def carrier_traffic(segments: DataFrame, masters: Masters) -> DataFrame:
    """Legs, passengers, kilometres and revenue passenger kilometres per carrier.

    Rows are first reduced per (carrier, route); the route distance is then
    looked up once per pair and multiplied out exactly.
    """
    per_route = segments.where(F.col("OPT_ALN_CD").isNotNull()).groupBy("OPT_ALN_CD", *ROUTE).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.col("PAX_CNT").cast("bigint")).alias("pax"),
    )
    km = with_pair_distance(per_route, masters, "orig_ap_cd", "destn_ap_cd", "_master", "_km")
    d = F.col("_km").cast(KM_DECIMAL)
    return km.groupBy("OPT_ALN_CD").agg(
        F.sum("legs").cast("bigint").alias("legs"),
        F.coalesce(F.sum("pax"), F.lit(0)).cast("bigint").alias("passengers"),
        F.coalesce(F.sum(d * F.col("legs")), F.lit(0)).cast("double").alias("km_flown"),
        F.coalesce(F.sum(d * F.col("pax")), F.lit(0)).cast("double").alias("rpk"),
        F.coalesce(F.sum(F.when(F.col("_km").isNull(), F.col("legs"))), F.lit(0)).cast("bigint")
        .alias("unresolved_legs"),
    )


def daily_departures(segments: DataFrame) -> DataFrame:
    """Legs, passengers and home-carrier legs per origin and flight date."""
    return (
        segments.where(F.col("orig_ap_cd").isNotNull() & F.col("fl_dt").isNotNull())
        .groupBy("orig_ap_cd", "fl_dt")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _pax_sum().alias("passengers"),
            F.count_if(_is_home()).alias("home_legs"),
        )
    )


def cabin_mix_by_route(segments: DataFrame) -> DataFrame:
    """Passengers per cabin on each route and the cabin's share of the route."""
    per_cabin = (
        routes_flown(segments)
        .where(F.col("CABIN_CD").isNotNull())
        .groupBy(*ROUTE, "CABIN_CD")
        .agg(F.count(F.lit(1)).alias("legs"), _pax_sum().alias("passengers"))
    )
    route_total = F.sum("passengers").over(Window.partitionBy(*ROUTE))
    return per_cabin.withColumn(
        "cabin_share", F.when(route_total != 0, F.col("passengers") / route_total)
    )


def codeshare_legs(segments: DataFrame) -> DataFrame:
    """Legs marketed by one carrier and operated by another."""
    return (
        segments.where(
            F.col("MKT_ALN_CD").isNotNull() & F.col("OPT_ALN_CD").isNotNull()
            & (F.col("MKT_ALN_CD") != F.col("OPT_ALN_CD"))
        )
        .groupBy("MKT_ALN_CD", "OPT_ALN_CD")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _pax_sum().alias("passengers"),
            F.count_distinct("orig_ap_cd", "destn_ap_cd").alias("routes"),
        )
    )


SSR_CODE = r"^\s*(\S+)"


def special_service_counts(segments: DataFrame) -> DataFrame:
    """Segments per leading service-request code of their remarks."""
    code = F.upper(F.regexp_extract(F.col("SSR_TXT"), SSR_CODE, 1))
    return (
        segments.where(F.col("SSR_TXT").rlike(r"\S"))
        .select(code.alias("code"), "PAX_CNT", F.length("SSR_TXT").alias("_len"))
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _pax_sum().alias("passengers"),
            F.count_if(F.col("_len") > 1000).alias("long_texts"),
        )
    )


def top_destinations_per_origin(segments: DataFrame, top: int = 3) -> DataFrame:
    """Each origin's ``top`` destinations by legs, ties by destination code."""
    counts = routes_flown(segments).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("legs"))
    rank = F.row_number().over(
        Window.partitionBy("orig_ap_cd").orderBy(F.col("legs").desc(), F.col("destn_ap_cd").asc())
    )
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("orig_ap_cd", F.col("rank").cast("int"), "destn_ap_cd", "legs")
    )


def duplicate_segment_rows(segments: DataFrame) -> DataFrame:
    """Whole rows delivered more than once, with their number of copies."""
    return (
        segments.groupBy(*segments.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "fl_dt", "OPT_ALN_CD", "load_ts", "copies")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def late_segment_rows(segments: DataFrame) -> DataFrame:
    """Per load day, rows landing more than 24 hours after their booking's first row.

    The booking's first load time is a partial aggregate joined back to its
    rows; a booking with very many rows is split by adaptive skew handling
    instead of sitting in one task.
    """
    keyed = segments.where(F.col("PNRHash").isNotNull()).select("PNRHash", "load_ts")
    first = keyed.groupBy("PNRHash").agg(F.min("load_ts").alias("_first"))
    delay_us = F.unix_micros(F.col("load_ts")) - F.unix_micros(F.col("_first"))
    late = keyed.join(first, "PNRHash").where(delay_us > F.lit(86_400_000_000))
    return late.groupBy(utc_date(F.col("load_ts")).alias("load_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("PNRHash").alias("late_bookings"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def unknown_airports(segments: DataFrame, locations: DataFrame, distances: DataFrame) -> DataFrame:
    """Flown codes absent from the location master, with their traffic."""
    from odflow.operators.masters import broadcast_if_small

    traffic = airport_traffic(segments).select("airport", "departures", "arrivals")
    known = broadcast_if_small(locations.select(F.col("ap_cd_val").alias("airport")).distinct())
    in_master = distances.select(F.col("airport_origin_code").alias("airport")).unionByName(
        distances.select(F.col("airport_destination_code").alias("airport"))
    ).distinct().withColumn("in_distance_master", F.lit(True))
    return (
        traffic.join(known, "airport", "left_anti")
        .join(in_master, "airport", "left")
        .select("airport", "departures", "arrivals",
                F.coalesce(F.col("in_distance_master"), F.lit(False)).alias("in_distance_master"))
    )


def backtrack_exception_hits(segments: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Legs and bookings flying each backtrack pair, zero for pairs never flown.

    Segments are reduced per route first; the distinct exception pairs are
    then matched against the route totals, so the join sees one row per
    flown pair instead of one per leg.
    """
    from odflow.operators.masters import exception_pairs

    flown = routes_flown(segments).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("legs"), F.count_distinct("PNRHash").alias("bookings")
    )
    pairs = exception_pairs(exceptions)
    return pairs.join(
        flown, (F.col("orig") == F.col("orig_ap_cd")) & (F.col("dest") == F.col("destn_ap_cd")), "left"
    ).select(
        "orig", "dest",
        F.coalesce(F.col("legs"), F.lit(0)).alias("legs"),
        F.coalesce(F.col("bookings"), F.lit(0)).alias("bookings"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

AIRPORT_TRAFFIC_SQL = """
WITH e AS (
  SELECT orig_ap_cd AS airport, 1 AS dep, PAX_CNT AS pax FROM pnr_segments
  UNION ALL SELECT destn_ap_cd, 0, NULL FROM pnr_segments)
SELECT airport, CAST(SUM(dep) AS BIGINT) AS departures, CAST(SUM(1 - dep) AS BIGINT) AS arrivals,
       CAST(COALESCE(SUM(pax), 0) AS BIGINT) AS departing_passengers
FROM e WHERE airport IS NOT NULL GROUP BY airport"""

DAILY_DEPARTURES_SQL = """
SELECT orig_ap_cd, fl_dt, COUNT(*) AS legs, CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passengers,
       COUNT(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS home_legs
FROM pnr_segments WHERE orig_ap_cd IS NOT NULL AND fl_dt IS NOT NULL GROUP BY 1, 2"""

CABIN_MIX_BY_ROUTE_SQL = """
WITH c AS (
  SELECT orig_ap_cd, destn_ap_cd, CABIN_CD, COUNT(*) AS legs, CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passengers
  FROM pnr_segments WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL AND CABIN_CD IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(passengers) OVER (PARTITION BY orig_ap_cd, destn_ap_cd) <> 0
          THEN passengers / SUM(passengers) OVER (PARTITION BY orig_ap_cd, destn_ap_cd) END AS cabin_share
FROM c"""

CODESHARE_LEGS_SQL = """
SELECT MKT_ALN_CD, OPT_ALN_CD, COUNT(*) AS legs, CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passengers,
       COUNT(DISTINCT CASE WHEN orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL
                           THEN orig_ap_cd || '>' || destn_ap_cd END) AS routes
FROM pnr_segments
WHERE MKT_ALN_CD IS NOT NULL AND OPT_ALN_CD IS NOT NULL AND MKT_ALN_CD <> OPT_ALN_CD GROUP BY 1, 2"""

SPECIAL_SERVICE_COUNTS_SQL = r"""
SELECT upper(regexp_extract(SSR_TXT, '^\s*(\S+)', 1)) AS code, COUNT(*) AS legs,
       CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passengers,
       COUNT(*) FILTER (WHERE length(SSR_TXT) > 1000) AS long_texts
FROM pnr_segments WHERE regexp_matches(SSR_TXT, '\S') GROUP BY 1"""

TOP_DESTINATIONS_PER_ORIGIN_SQL = """
WITH r AS (SELECT orig_ap_cd, destn_ap_cd, COUNT(*) AS legs FROM pnr_segments
           WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY orig_ap_cd ORDER BY legs DESC, destn_ap_cd) AS rank FROM r)
SELECT orig_ap_cd, CAST(rank AS INTEGER) AS rank, destn_ap_cd, legs FROM k WHERE rank <= 3"""

DUPLICATE_SEGMENT_ROWS_SQL = """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, load_ts, COUNT(*) AS copies
FROM pnr_segments
GROUP BY PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, fl_dt, OPT_ALN_CD, MKT_ALN_CD, FLT_NBR, CABIN_CD,
         PAX_CNT, SSR_TXT, load_ts
HAVING COUNT(*) >= 2"""

LATE_SEGMENT_ROWS_SQL = """
WITH s AS (SELECT PNRHash, load_ts, MIN(load_ts) OVER (PARTITION BY PNRHash) AS first_ts
           FROM pnr_segments WHERE PNRHash IS NOT NULL),
l AS (SELECT *, (epoch_us(load_ts) - epoch_us(first_ts)) AS delay_us FROM s
      WHERE epoch_us(load_ts) - epoch_us(first_ts) > 86400000000)
SELECT CAST(timezone('UTC', load_ts) AS DATE) AS load_date, COUNT(*) AS late_rows,
       COUNT(DISTINCT PNRHash) AS late_bookings, MAX(delay_us) / 3600000000.0 AS max_delay_hours
FROM l GROUP BY 1"""

UNKNOWN_AIRPORTS_SQL = """
WITH e AS (
  SELECT orig_ap_cd AS airport, 1 AS dep FROM pnr_segments
  UNION ALL SELECT destn_ap_cd, 0 FROM pnr_segments),
t AS (SELECT airport, CAST(SUM(dep) AS BIGINT) AS departures, CAST(SUM(1 - dep) AS BIGINT) AS arrivals
      FROM e WHERE airport IS NOT NULL GROUP BY airport),
m AS (SELECT airport_origin_code AS airport FROM distance_master
      UNION SELECT airport_destination_code FROM distance_master)
SELECT t.airport, t.departures, t.arrivals, t.airport IN (SELECT airport FROM m) AS in_distance_master
FROM t WHERE t.airport NOT IN (SELECT ap_cd_val FROM location_master)"""

BACKTRACK_EXCEPTION_HITS_SQL = """
WITH e AS (SELECT DISTINCT orig, dest FROM backtrack_master WHERE orig IS NOT NULL AND dest IS NOT NULL),
f AS (SELECT orig_ap_cd, destn_ap_cd, COUNT(*) AS legs, COUNT(DISTINCT PNRHash) AS bookings FROM pnr_segments
      WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL GROUP BY 1, 2)
SELECT e.orig, e.dest, COALESCE(f.legs, 0) AS legs, COALESCE(f.bookings, 0) AS bookings
FROM e LEFT JOIN f ON e.orig = f.orig_ap_cd AND e.dest = f.destn_ap_cd"""


def _od_sql() -> str:
    from odflow.plans.od_sql import od_base_sql

    return od_base_sql()


ROUTE_LEG_VOLUME_SQL = _od_sql() + """
SELECT orig_ap_cd, destn_ap_cd, COUNT(*) AS legs, CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passenger_legs,
       COUNT(DISTINCT PNRHash) AS bookings, any_value(segment_distance) AS leg_km
FROM cls WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL GROUP BY 1, 2"""

CARRIER_TRAFFIC_SQL = _od_sql() + """
SELECT OPT_ALN_CD, COUNT(*) AS legs, CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passengers,
       CAST(COALESCE(SUM(CAST(segment_distance AS DECIMAL(18,3))), 0) AS DOUBLE) AS km_flown,
       CAST(COALESCE(SUM(PAX_CNT * CAST(segment_distance AS DECIMAL(18,3))), 0) AS DOUBLE) AS rpk,
       COUNT(*) FILTER (WHERE segment_distance IS NULL) AS unresolved_legs
FROM cls WHERE OPT_ALN_CD IS NOT NULL GROUP BY OPT_ALN_CD"""
