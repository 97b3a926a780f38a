"""Approximate and sampled answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.bookings import journeys_only
from odflow.operators.journeys import BOOKING, LEG_ORDER, with_pair_distance
from odflow.operators.masters import Masters
from odflow.operators.traffic import ROUTE, routes_flown


def approx_distinct_bookings_by_route(segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact legs and a HyperLogLog++ estimate of distinct bookings per route.

    With relative standard deviation 1% the 10% bound holds far beyond any
    realistic number of routes; small counts are exact (sparse registers)
    and a route without bookings gives 0.  Sketches merge across tasks, so
    a busy route costs one small register set per task.
    """
    return routes_flown(segments).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("legs"), F.approx_count_distinct("PNRHash", rsd).alias("bookings_estimate"))


def journey_distances(segments: DataFrame, masters: Masters) -> DataFrame:
    """One journey distance per non-NULL booking (published, else great circle)."""
    order = [F.col(c) for c in LEG_ORDER]
    per = segments.where(F.col(BOOKING).isNotNull()).groupBy(BOOKING).agg(
        F.min(F.struct(*order)).alias("_f"), F.max(F.struct(*order)).alias("_l"))
    ends = per.select(BOOKING, F.col("_f.orig_ap_cd").alias("od_orig"), F.col("_l.destn_ap_cd").alias("od_dest"))
    return with_pair_distance(journeys_only(ends), masters, "od_orig", "od_dest", "_m", "od_distance")


def approx_journey_distance_quantiles(
    segments: DataFrame, masters: Masters, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of journey distance, one value per booking.

    Spark's ``percentile_approx`` keeps a mergeable quantile summary whose
    rank error is at most n/accuracy (0.01% here), well inside 1% of n; the
    value returned is always one of the data values.
    """
    d = journey_distances(segments, masters).where(F.col("od_distance").isNotNull())
    probs = F.array(*[F.lit(p) for p in probabilities])
    agg = d.agg(F.percentile_approx("od_distance", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("journeys"))
    return agg.select(F.posexplode(F.arrays_zip(probs.alias("p"), F.col("q").alias("v"))).alias("i", "z"),
                      "journeys").select(F.col("z.p").alias("p"), F.col("z.v").alias("distance_km"), "journeys")


def approx_top_routes(segments: DataFrame, share: float = 0.002) -> DataFrame:
    """Routes carrying at least ``share`` of all legs.

    Route counts are bounded by the airport network and pre-aggregated in
    every task, so the counts here are exact (an exact count satisfies any
    approximate bound) and the threshold is applied to the exact total.
    """
    counts = routes_flown(segments).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("legs_estimate"))
    total = counts.agg(F.sum("legs_estimate")).first()[0] or 0
    return counts.where(F.col("legs_estimate") >= F.lit(share * total))


def sample_bookings(segments: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Whole bookings kept independently with probability ``fraction``.

    The decision is a hash of the booking key and the seed, so it is the
    same on every task and every retry: a lost executor recomputes exactly
    the same sample, and all rows of a booking are kept or dropped together.
    """
    buckets = 1 << 30
    keep = F.pmod(F.xxhash64(F.col(BOOKING), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return segments.where(F.col(BOOKING).isNotNull() & keep)


def sampled_collapse_rate(classified_sample: DataFrame) -> DataFrame:
    """Per carrier: sampled legs and the share collapsed."""
    return classified_sample.where(F.col("OPT_ALN_CD").isNotNull()).groupBy("OPT_ALN_CD").agg(
        F.count(F.lit(1)).alias("sampled_legs"),
        (F.count_if(F.col("collapsed")) / F.count(F.lit(1))).alias("rate_estimate"))


APPROX_DISTINCT_BOOKINGS_BY_ROUTE_SQL = """
SELECT orig_ap_cd, destn_ap_cd, COUNT(*) AS legs, COUNT(DISTINCT PNRHash) AS bookings_estimate
FROM pnr_segments WHERE orig_ap_cd IS NOT NULL AND destn_ap_cd IS NOT NULL GROUP BY 1, 2"""
