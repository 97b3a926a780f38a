"""Coordinate decoding and great-circle distance as native Spark expressions.

Both run inside whole-stage code generation: no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from odflow.config import EARTH_RADIUS_KM

# Degrees-minutes-seconds text: optional minus, 1-3 degree digits, 1-2 minute
# digits, 1-2 second digits separated by dots, optional spaces, then optional
# ASCII letters (a hemisphere such as N, s, West).  Surrounding white space is
# ignored.  Anything else does not decode.
DMS_PATTERN = r"^\s*(-?)([0-9]{1,3})\.([0-9]{1,2})\.([0-9]{1,2}) *([A-Za-z]*)\s*$"

# Largest possible haversine distance: half the circumference, in km.
MAX_GREAT_CIRCLE_KM = 20015.087


def dms_to_decimal(text: Column, signed_hemispheres: bool = True) -> Column:
    """Decimal degrees of a ``D.M.S`` coordinate text, NULL when malformed.

    With ``signed_hemispheres`` the value is ``|D| + M/60 + S/3600``, negated
    when a minus leads or the letters start with ``S`` or ``W`` (any case).
    Without it the letters are dropped and the value is ``D + M/60 + S/3600``
    with ``D`` keeping its own sign, as the legacy job computed it.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, DMS_PATTERN, i)

    degrees = part(2).cast("double")
    fraction = part(3).cast("double") / 60.0 + part(4).cast("double") / 3600.0
    if signed_hemispheres:
        hemisphere = F.upper(F.substring(part(5), 1, 1))
        negative = (part(1) == "-") | hemisphere.isin("S", "W")
        value = F.when(negative, -(degrees + fraction)).otherwise(degrees + fraction)
    else:
        value = F.when(part(1) == "-", -degrees).otherwise(degrees) + fraction
    return F.when(text.rlike(DMS_PATTERN), value)


def _clamp_unit(x: Column) -> Column:
    # NULL stays NULL; least/greatest would turn it into a bound.
    return F.when(x < 0.0, F.lit(0.0)).when(x > 1.0, F.lit(1.0)).otherwise(x)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371.0, rounded to metres.

    ``a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2)`` is clamped to
    [0, 1] so rounding near antipodes cannot make the root fail; the result
    is ``2·R·atan2(√a, √(1−a))`` rounded to 3 decimals.  NULL in, NULL out.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    half_dlat = F.sin((p2 - p1) / 2.0)
    half_dlon = F.sin((F.radians(lon2) - F.radians(lon1)) / 2.0)
    a = _clamp_unit(half_dlat * half_dlat + F.cos(p1) * F.cos(p2) * half_dlon * half_dlon)
    return F.round(2.0 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1.0 - a)), 3)


# The same formula as a SQL function body, for CREATE TEMPORARY FUNCTION.
CALCULATE_DISTANCE_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION calculate_distance(
    lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
RETURNS DOUBLE
RETURN round(2.0 * {EARTH_RADIUS_KM} * atan2(
    sqrt(CASE WHEN hav < 0.0 THEN 0.0 WHEN hav > 1.0 THEN 1.0 ELSE hav END),
    sqrt(1.0 - CASE WHEN hav < 0.0 THEN 0.0 WHEN hav > 1.0 THEN 1.0 ELSE hav END)), 3)
"""

_HAVERSINE_TERM = (
    "(sin((radians(lat2) - radians(lat1)) / 2.0) * sin((radians(lat2) - radians(lat1)) / 2.0)"
    " + cos(radians(lat1)) * cos(radians(lat2))"
    " * sin((radians(lon2) - radians(lon1)) / 2.0) * sin((radians(lon2) - radians(lon1)) / 2.0))"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``calculate_distance(lat1, lon1, lat2, lon2)`` for SQL use.

    It is a SQL function, not a Python UDF: Catalyst inlines its body, so a
    query calling it still runs as generated JVM code.  Any NULL argument
    gives NULL.
    """
    spark.sql(CALCULATE_DISTANCE_SQL.replace("hav", _HAVERSINE_TERM))
