"""Models over the O&D data: airport clustering and journey demand forecast."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.bookings import booking_stats, journeys_only
from odflow.operators.masters import airport_coordinates


def _assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Nearest centre of each point (squared Euclidean), ties to the lower number.

    The k centres are a literal array in the expression, so no join is
    needed: each task compares its points with all k centres in place.
    """
    cands = F.array(*[
        F.struct(
            ((F.col("lat") - F.lit(la)) * (F.col("lat") - F.lit(la))
             + (F.col("lon") - F.lit(lo)) * (F.col("lon") - F.lit(lo))).alias("d2"),
            F.lit(j).alias("cluster"),
        )
        for j, (la, lo) in enumerate(centres)
    ])
    return points.withColumn("cluster", F.array_min(cands)["cluster"].cast("int"))


def airport_kmeans(locations: DataFrame, k: int = 8) -> DataFrame:
    """Lloyd's k-means of airport positions (degrees, plain Euclidean).

    Initial centres are the positions of the k smallest codes.  Each round
    assigns points to the nearest centre and moves each centre to the mean
    of its points (a centre without points stays); it stops when no
    assignment changes.  Only the k centres travel to the driver.
    """
    points = airport_coordinates(locations).checkpoint(eager=True)
    seeds = points.orderBy("ap_cd_val").limit(k).collect()
    centres = [(r["lat"], r["lon"]) for r in seeds]
    assigned = _assign(points, centres).checkpoint(eager=True)
    for _ in count():
        means = {r["cluster"]: (r["lat"], r["lon"]) for r in
                 assigned.groupBy("cluster").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).collect()}
        centres = [means.get(j, c) for j, c in enumerate(centres)]
        again = _assign(points, centres).checkpoint(eager=True)
        changed = again.join(assigned.select("ap_cd_val", F.col("cluster").alias("_old")), "ap_cd_val").where(
            F.col("cluster") != F.col("_old")).count()
        assigned = again
        if changed == 0:
            break
    centre_rows = assigned.sparkSession.createDataFrame(
        [(j, la, lo) for j, (la, lo) in enumerate(centres)], "cluster int, centre_lat double, centre_lon double")
    return assigned.join(F.broadcast(centre_rows), "cluster").select("ap_cd_val", "cluster", "centre_lat", "centre_lon")


def weekly_journeys(segments: DataFrame) -> DataFrame:
    """Journeys per journey pair per week (Monday) of the first leg's flight."""
    j = journeys_only(booking_stats(segments)).where(
        F.col("od_orig").isNotNull() & F.col("od_dest").isNotNull() & F.col("first_leg_date").isNotNull())
    return j.groupBy("od_orig", "od_dest", F.date_trunc("week", "first_leg_date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("journeys"))


def od_demand_forecast(segments: DataFrame, horizon: int = 4, history: int = 8) -> DataFrame:
    """Weekly journeys per journey pair for the ``horizon`` weeks after the data ends.

    The forecast is the mean weekly journeys of the last ``history`` weeks
    up to the last week with data (weeks without journeys count as zero),
    the same for every forecast week.  Series are reduced to weekly counts
    first, so a busy pair is a few dozen rows, never its bookings.
    """
    weekly = weekly_journeys(segments)
    last_week = weekly.agg(F.max("week")).first()[0]
    if last_week is None:
        return segments.sparkSession.createDataFrame(
            [], "od_orig string, od_dest string, week date, forecast_journeys double, recent_weeks_with_data bigint")
    first_used = F.date_sub(F.lit(last_week), 7 * (history - 1))
    recent = weekly.where(F.col("week") >= first_used)
    level = recent.groupBy("od_orig", "od_dest").agg(
        (F.sum("journeys") / F.lit(float(history))).alias("forecast_journeys"),
        F.count(F.lit(1)).alias("recent_weeks_with_data"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return level.select("*", ahead).select(
        "od_orig", "od_dest", F.date_add(F.lit(last_week), F.col("h") * 7).alias("week"),
        "forecast_journeys", "recent_weeks_with_data")

