"""Distance tables per directed airport pair and the published-distance model.

All of these work on distinct pairs, whose number is bounded by the airport
network rather than by booking volume: flown pairs are reduced with a
partial aggregate before any lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.geo import great_circle_km
from odflow.operators.journeys import with_pair_distance
from odflow.operators.masters import Masters
from odflow.operators.traffic import ROUTE, routes_flown


def flown_pairs(segments: DataFrame) -> DataFrame:
    """Distinct directed pairs flown, with their number of legs."""
    return routes_flown(segments).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("legs"))


def _with_coordinates(df: DataFrame, masters: Masters, orig: str, dest: str) -> DataFrame:
    c = masters.coordinates
    a = masters.lookup(c.select(F.col("ap_cd_val").alias("_a"), F.col("lat").alias("_alat"),
                                F.col("lon").alias("_alon")))
    b = masters.lookup(c.select(F.col("ap_cd_val").alias("_b"), F.col("lat").alias("_blat"),
                                F.col("lon").alias("_blon")))
    return df.join(a, F.col(orig) == F.col("_a"), "left").join(b, F.col(dest) == F.col("_b"), "left")


def great_circle_routes(segments: DataFrame, masters: Masters) -> DataFrame:
    """Haversine distance of every directed pair flown; NULL without coordinates."""
    pairs = flown_pairs(segments).select(*ROUTE)
    both = _with_coordinates(pairs, masters, "orig_ap_cd", "destn_ap_cd")
    km = great_circle_km(F.col("_alat"), F.col("_alon"), F.col("_blat"), F.col("_blon"))
    return both.select(*ROUTE, km.alias("great_circle_km"))


def great_circle_backfill_table(segments: DataFrame, masters: Masters) -> DataFrame:
    """Every flown pair's distance with its source: master, great circle or none."""
    pairs = flown_pairs(segments).select(*ROUTE)
    resolved = with_pair_distance(pairs, masters, "orig_ap_cd", "destn_ap_cd", "_master", "distance_km")
    source = (
        F.when(F.col("_master").isNotNull(), "master")
        .when(F.col("distance_km").isNotNull(), "great_circle")
        .otherwise("none")
    )
    return resolved.select(*ROUTE, "distance_km", source.alias("source"))


def unresolved_leg_pairs(segments: DataFrame, masters: Masters) -> DataFrame:
    """Flown pairs left without any distance, and which airport lacks coordinates."""
    pairs = flown_pairs(segments)
    resolved = with_pair_distance(pairs, masters, "orig_ap_cd", "destn_ap_cd", "_master", "_km")
    flagged = _with_coordinates(resolved.where(F.col("_km").isNull()), masters, "orig_ap_cd", "destn_ap_cd")
    return flagged.select(
        *ROUTE, "legs", F.col("_a").isNotNull().alias("orig_has_coordinates"),
        F.col("_b").isNotNull().alias("dest_has_coordinates"),
    )


def master_vs_great_circle(masters: Masters) -> DataFrame:
    """Each published distance next to the great-circle distance of its airports."""
    pairs = masters.distances
    both = _with_coordinates(pairs, masters, "airport_origin_code", "airport_destination_code")
    both = both.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    km = great_circle_km(F.col("_alat"), F.col("_alon"), F.col("_blat"), F.col("_blon"))
    return both.select(
        "airport_origin_code", "airport_destination_code", F.col("distance_in_km").alias("master_km"),
        km.alias("great_circle_km"),
    ).withColumn(
        "ratio", F.when(F.col("great_circle_km") != 0, F.col("master_km") / F.col("great_circle_km"))
    )


def distance_regression(masters: Masters) -> DataFrame:
    """Least-squares line of published distance against great-circle distance.

    One aggregate pass: Spark's ``regr_*`` functions keep running moments
    that merge across tasks, so the fit is exact ordinary least squares
    without collecting any pair.
    """
    pairs = master_vs_great_circle(masters)
    y, x = F.col("master_km"), F.col("great_circle_km")
    return pairs.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        F.count(F.lit(1)).alias("n"),
    )


def missing_distance_prediction(segments: DataFrame, masters: Masters) -> DataFrame:
    """Published-style distance predicted for flown pairs the master lacks."""
    fit = distance_regression(masters).first()
    pairs = flown_pairs(segments)
    gc = great_circle_routes(segments, masters)
    published = masters.lookup(
        masters.distances.select(F.col("airport_origin_code").alias("orig_ap_cd"),
                                 F.col("airport_destination_code").alias("destn_ap_cd"),
                                 F.lit(True).alias("_published"))
    )
    missing = gc.where(F.col("great_circle_km").isNotNull()).join(published, ROUTE, "left_anti")
    predicted = F.lit(fit["slope"]) * F.col("great_circle_km") + F.lit(fit["intercept"])
    return missing.join(pairs, ROUTE).select(*ROUTE, "great_circle_km", predicted.alias("predicted_km"), "legs")


# --- reference SQL (DuckDB) -------------------------------------------------

def _gc_sql() -> str:
    from odflow.plans.od_sql import haversine_sql

    return haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")


def _masters_sql() -> str:
    from odflow.plans.od_sql import masters_sql

    return masters_sql()


GREAT_CIRCLE_ROUTES_SQL = f"""WITH {_masters_sql()},
p AS (SELECT DISTINCT orig_ap_cd, destn_ap_cd FROM pnr_segments
      WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL)
SELECT p.orig_ap_cd, p.destn_ap_cd, {_gc_sql()} AS great_circle_km
FROM p LEFT JOIN coords a ON p.orig_ap_cd = a.ap_cd_val LEFT JOIN coords b ON p.destn_ap_cd = b.ap_cd_val"""

GREAT_CIRCLE_BACKFILL_TABLE_SQL = f"""WITH {_masters_sql()},
p AS (SELECT DISTINCT orig_ap_cd, destn_ap_cd FROM pnr_segments
      WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL),
g AS (SELECT p.*, d.km AS master_km, {_gc_sql()} AS gc FROM p
      LEFT JOIN dist d ON p.orig_ap_cd = d.o AND p.destn_ap_cd = d.d
      LEFT JOIN coords a ON p.orig_ap_cd = a.ap_cd_val LEFT JOIN coords b ON p.destn_ap_cd = b.ap_cd_val)
SELECT orig_ap_cd, destn_ap_cd, COALESCE(master_km, gc) AS distance_km,
       CASE WHEN master_km IS NOT NULL THEN 'master' WHEN gc IS NOT NULL THEN 'great_circle' ELSE 'none' END
         AS source
FROM g"""

UNRESOLVED_LEG_PAIRS_SQL = f"""WITH {_masters_sql()},
p AS (SELECT orig_ap_cd, destn_ap_cd, COUNT(*) AS legs FROM pnr_segments
      WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL GROUP BY 1, 2)
SELECT p.orig_ap_cd, p.destn_ap_cd, p.legs, a.ap_cd_val IS NOT NULL AS orig_has_coordinates,
       b.ap_cd_val IS NOT NULL AS dest_has_coordinates
FROM p LEFT JOIN dist d ON p.orig_ap_cd = d.o AND p.destn_ap_cd = d.d
LEFT JOIN coords a ON p.orig_ap_cd = a.ap_cd_val LEFT JOIN coords b ON p.destn_ap_cd = b.ap_cd_val
WHERE d.km IS NULL AND {_gc_sql()} IS NULL"""

MASTER_VS_GREAT_CIRCLE_SQL = f"""WITH {_masters_sql()},
m AS (SELECT d.o AS airport_origin_code, d.d AS airport_destination_code, d.km AS master_km,
             {_gc_sql()} AS great_circle_km
      FROM dist d JOIN coords a ON d.o = a.ap_cd_val JOIN coords b ON d.d = b.ap_cd_val)
SELECT *, CASE WHEN great_circle_km <> 0 THEN master_km / great_circle_km END AS ratio FROM m"""

DISTANCE_REGRESSION_SQL = "WITH q AS (" + MASTER_VS_GREAT_CIRCLE_SQL + """)
SELECT regr_slope(master_km, great_circle_km) AS slope, regr_intercept(master_km, great_circle_km) AS intercept,
       regr_r2(master_km, great_circle_km) AS r2, COUNT(*) AS n FROM q"""

MISSING_DISTANCE_PREDICTION_SQL = "WITH q AS (" + MASTER_VS_GREAT_CIRCLE_SQL + """),
fit AS (SELECT regr_slope(master_km, great_circle_km) AS slope, regr_intercept(master_km, great_circle_km) AS b
        FROM q),
g AS (""" + GREAT_CIRCLE_ROUTES_SQL.replace("WITH ", "WITH ", 1) + """),
dm AS (SELECT DISTINCT airport_origin_code AS o, airport_destination_code AS d FROM distance_master
       WHERE distance_in_km IS NOT NULL),
l AS (SELECT orig_ap_cd, destn_ap_cd, COUNT(*) AS legs FROM pnr_segments GROUP BY 1, 2)
SELECT g.orig_ap_cd, g.destn_ap_cd, g.great_circle_km, fit.slope * g.great_circle_km + fit.b AS predicted_km, l.legs
FROM g, fit, l
WHERE g.great_circle_km IS NOT NULL AND l.orig_ap_cd = g.orig_ap_cd AND l.destn_ap_cd = g.destn_ap_cd
  AND NOT EXISTS (SELECT 1 FROM dm WHERE dm.o = g.orig_ap_cd AND dm.d = g.destn_ap_cd)"""
