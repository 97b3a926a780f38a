"""Cleaning and auditing of the three reference masters.

The masters (published distances, airport locations, backtrack exceptions)
have a fixed size, independent of the booking volume, but they carry repeated
keys and malformed text.  Every join against them first reduces each master
to one row per key, so a repeated master row can never multiply segments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.config import DEFAULT, Options
from odflow.functions.geo import dms_to_decimal
from odflow.session import checkpoint_root


def decode_locations(locations: DataFrame, signed_hemispheres: bool = True) -> DataFrame:
    """Every location row with its coordinates in decimal degrees.

    Rows are kept as they are, repeats included; text that does not decode
    gives NULL in ``latitude_decimal`` / ``longitude_decimal``.
    """
    return locations.select(
        "ap_cd_val",
        "latitude",
        "longitude",
        dms_to_decimal(F.col("latitude"), signed_hemispheres).alias("latitude_decimal"),
        dms_to_decimal(F.col("longitude"), signed_hemispheres).alias("longitude_decimal"),
    )


def airport_coordinates(locations: DataFrame, signed_hemispheres: bool = True) -> DataFrame:
    """One ``(lat, lon)`` per exact airport code, from its fully decoded rows.

    Conflicting rows of one code are resolved deterministically: the row
    with the smallest latitude, then the smallest longitude, wins.  Codes
    whose every row fails to decode are absent.
    """
    decoded = decode_locations(locations, signed_hemispheres).where(
        F.col("latitude_decimal").isNotNull() & F.col("longitude_decimal").isNotNull()
    )
    best = F.min(F.struct(F.col("latitude_decimal").alias("lat"), F.col("longitude_decimal").alias("lon")))
    return (
        decoded.groupBy("ap_cd_val")
        .agg(best.alias("p"))
        .select("ap_cd_val", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
    )


def distance_master_clean(distances: DataFrame) -> DataFrame:
    """One published distance per exact directed pair: the smallest non-NULL."""
    return (
        distances.where(F.col("distance_in_km").isNotNull())
        .groupBy("airport_origin_code", "airport_destination_code")
        .agg(F.min("distance_in_km").alias("distance_in_km"))
    )


def exception_pairs(exceptions: DataFrame) -> DataFrame:
    """Distinct backtrack pairs with both airports present."""
    return exceptions.where(F.col("orig").isNotNull() & F.col("dest").isNotNull()).select("orig", "dest").distinct()


def airport_countries(locations: DataFrame) -> DataFrame:
    """One country per exact airport code: the smallest non-NULL ``ctry_cd``."""
    return (
        locations.where(F.col("ctry_cd").isNotNull())
        .groupBy("ap_cd_val")
        .agg(F.min("ctry_cd").alias("ctry_cd"))
    )


def duplicate_distance_keys(distances: DataFrame) -> DataFrame:
    """Directed pairs listed more than once, and how far their values disagree."""
    return (
        distances.groupBy("airport_origin_code", "airport_destination_code")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("distance_in_km").alias("distinct_values"),
            F.min("distance_in_km").alias("min_km"),
            F.max("distance_in_km").alias("max_km"),
        )
        .where(F.col("row_count") >= 2)
        .withColumn("conflicting", F.col("distinct_values") > 1)
    )


def asymmetric_distances(distances: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` whose published distance depends on direction."""
    clean = distance_master_clean(distances)
    ab = clean.select(
        F.col("airport_origin_code").alias("a"),
        F.col("airport_destination_code").alias("b"),
        F.col("distance_in_km").alias("ab_km"),
    ).where(F.col("a") < F.col("b"))
    ba = clean.select(
        F.col("airport_destination_code").alias("a"),
        F.col("airport_origin_code").alias("b"),
        F.col("distance_in_km").alias("ba_km"),
    ).where(F.col("a") < F.col("b"))
    return (
        ab.join(ba, ["a", "b"], "inner")
        .where(F.col("ab_km") != F.col("ba_km"))
        .select("a", "b", "ab_km", "ba_km", (F.col("ab_km") - F.col("ba_km")).alias("difference"))
    )


def location_conflicts(locations: DataFrame) -> DataFrame:
    """Airport codes listed more than once, and whether their positions agree."""
    decoded = decode_locations(locations)
    ok = F.col("latitude_decimal").isNotNull() & F.col("longitude_decimal").isNotNull()
    position = F.when(ok, F.struct("latitude_decimal", "longitude_decimal"))
    return (
        decoded.groupBy("ap_cd_val")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(ok, 1)).alias("decodable_rows"),
            F.count_distinct(position).alias("distinct_positions"),
        )
        .where(F.col("row_count") >= 2)
        .withColumn("conflicting", F.col("distinct_positions") > 1)
    )


def location_decode_failures(locations: DataFrame) -> DataFrame:
    """Location rows whose text does not decode, and whether the code is lost."""
    decoded = decode_locations(locations)
    usable = airport_coordinates(locations).select("ap_cd_val", F.lit(True).alias("_usable"))
    return (
        decoded.where(F.col("latitude_decimal").isNull() | F.col("longitude_decimal").isNull())
        .join(usable, "ap_cd_val", "left")
        .select(
            "ap_cd_val",
            "latitude",
            "longitude",
            F.col("latitude_decimal").isNotNull().alias("latitude_ok"),
            F.col("longitude_decimal").isNotNull().alias("longitude_ok"),
            F.col("_usable").isNull().alias("airport_lost"),
        )
    )


@dataclass(frozen=True)
class Masters:
    """Masters reduced to one row per key and ready to join.

    ``broadcast`` tells whether the size check allowed broadcasting them.
    """

    distances: DataFrame  # airport_origin_code, airport_destination_code, distance_in_km
    coordinates: DataFrame  # ap_cd_val, lat, lon
    exceptions: DataFrame  # orig, dest
    broadcast: bool

    def lookup(self, df: DataFrame) -> DataFrame:
        """``df`` hinted for a broadcast join when the size check allowed it."""
        return F.broadcast(df) if self.broadcast else df


def value_bytes(df: DataFrame) -> Column:
    """Bytes of one row's values, each with the slot it takes in memory."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    return sum(texts, F.lit(8 + 8 * len(df.columns))).cast("long")


def is_small(df: DataFrame, max_bytes: int) -> bool:
    """True when the values of ``df`` take at most ``max_bytes``, summed where the rows lie."""
    return (df.agg(F.sum(value_bytes(df))).first()[0] or 0) <= max_bytes


def prepare_masters(distances: DataFrame, locations: DataFrame, exceptions: DataFrame, opts: Options) -> Masters:
    """Clean the masters and check, with one small job, that they may be broadcast.

    Broadcasting is allowed only when the values of every cleaned master take at
    most ``opts.broadcast_max_bytes``; otherwise the joins are left to the
    planner, which shuffles both sides.  The sizes are summed in every task.
    Masters that pass the check are cached as one partition each (they are
    small and used by up to seven lookups each).
    """
    dist = distance_master_clean(distances)
    coords = airport_coordinates(locations, opts.signed_hemispheres)
    exc = exception_pairs(exceptions)
    sizes = [df.select(F.lit(i).alias("t"), value_bytes(df).alias("size")) for i, df in enumerate((dist, coords, exc))]
    totals = sizes[0].union(sizes[1]).union(sizes[2]).groupBy("t").agg(F.sum("size").alias("size")).collect()
    small = all(row["size"] <= opts.broadcast_max_bytes for row in totals)
    if small:
        # Proven small: written down as one partition each, so every broadcast of
        # them is a single short task.  A cache would outlive the run and hide
        # masters replaced since; these files belong to this run's plan alone.
        checkpoint_root(dist.sparkSession)
        dist, coords, exc = (df.coalesce(1).checkpoint(eager=True) for df in (dist, coords, exc))
    return Masters(distances=dist, coordinates=coords, exceptions=exc, broadcast=small)


# --- reference SQL (DuckDB) -------------------------------------------------

def _decode(text: str) -> str:
    from odflow.plans.od_sql import decode_sql

    return decode_sql(text)


DECODE_LOCATIONS_SQL = f"""
SELECT ap_cd_val, latitude, longitude, {_decode('latitude')} AS latitude_decimal,
       {_decode('longitude')} AS longitude_decimal
FROM location_master"""

AIRPORT_COORDINATES_SQL = "WITH d AS (" + DECODE_LOCATIONS_SQL + """)
SELECT ap_cd_val, lat, lon FROM (
  SELECT ap_cd_val, latitude_decimal AS lat, longitude_decimal AS lon,
         row_number() OVER (PARTITION BY ap_cd_val ORDER BY latitude_decimal, longitude_decimal) AS rn
  FROM d WHERE latitude_decimal IS NOT NULL AND longitude_decimal IS NOT NULL) WHERE rn = 1"""

DISTANCE_MASTER_CLEAN_SQL = """
SELECT airport_origin_code, airport_destination_code, MIN(distance_in_km) AS distance_in_km
FROM distance_master WHERE distance_in_km IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_DISTANCE_KEYS_SQL = """
SELECT airport_origin_code, airport_destination_code, COUNT(*) AS row_count,
       COUNT(DISTINCT distance_in_km) AS distinct_values, MIN(distance_in_km) AS min_km,
       MAX(distance_in_km) AS max_km, COUNT(DISTINCT distance_in_km) > 1 AS conflicting
FROM distance_master GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

ASYMMETRIC_DISTANCES_SQL = "WITH c AS (" + DISTANCE_MASTER_CLEAN_SQL + """)
SELECT x.airport_origin_code AS a, x.airport_destination_code AS b, x.distance_in_km AS ab_km,
       y.distance_in_km AS ba_km, x.distance_in_km - y.distance_in_km AS difference
FROM c x JOIN c y ON x.airport_origin_code = y.airport_destination_code
                 AND x.airport_destination_code = y.airport_origin_code
WHERE x.airport_origin_code < x.airport_destination_code AND x.distance_in_km <> y.distance_in_km"""

LOCATION_CONFLICTS_SQL = "WITH d AS (" + DECODE_LOCATIONS_SQL + """)
SELECT ap_cd_val, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE latitude_decimal IS NOT NULL AND longitude_decimal IS NOT NULL) AS decodable_rows,
       COUNT(DISTINCT CASE WHEN latitude_decimal IS NOT NULL AND longitude_decimal IS NOT NULL
                           THEN struct_pack(a := latitude_decimal, b := longitude_decimal) END) AS distinct_positions,
       COUNT(DISTINCT CASE WHEN latitude_decimal IS NOT NULL AND longitude_decimal IS NOT NULL
                           THEN struct_pack(a := latitude_decimal, b := longitude_decimal) END) > 1 AS conflicting
FROM d GROUP BY ap_cd_val HAVING COUNT(*) >= 2"""

LOCATION_DECODE_FAILURES_SQL = "WITH d AS (" + DECODE_LOCATIONS_SQL + """),
ok AS (SELECT DISTINCT ap_cd_val FROM d WHERE latitude_decimal IS NOT NULL AND longitude_decimal IS NOT NULL)
SELECT ap_cd_val, latitude, longitude, latitude_decimal IS NOT NULL AS latitude_ok,
       longitude_decimal IS NOT NULL AS longitude_ok, ap_cd_val NOT IN (SELECT ap_cd_val FROM ok) AS airport_lost
FROM d WHERE latitude_decimal IS NULL OR longitude_decimal IS NULL"""


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT.broadcast_max_bytes) -> DataFrame:
    """``df`` hinted for broadcast only after a check that its values take at most ``max_bytes``.

    Beyond that the join is left to the planner, which shuffles both sides.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df
