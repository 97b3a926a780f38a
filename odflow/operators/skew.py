"""Bookings too large for one task.

A NULL or placeholder booking key can gather a large share of all rows into
one booking.  The ordinary path keeps each booking in one task (its window
needs all of its legs together), which would leave one task with that whole
share.  Such "hot" bookings are found with a mergeable sketch of frequent keys
and derived here instead:

* booking-level values (endpoints, exception count, flown total, itinerary)
  are partial aggregates, reduced in every task before the shuffle;
* the running flown distance is a distributed prefix sum: the hot rows are
  range-partitioned by (booking, leg order), so a booking spans several
  tasks in order, each task sums its own range, and each range adds the
  totals of the ranges before it (a table of at most tasks x hot keys rows).

Rows equal in every ordering column fall into one range, so the running sum
still includes all peers.  The itinerary of a hot booking is one value by
definition and is built once per booking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.config import Options
from odflow.operators.journeys import BOOKING, KM_DECIMAL, LEG_ORDER, leg_order, leg_piece
from odflow.session import checkpoint_root

# Keys that the sketch of frequent bookings returns, and keys that it keeps counts of.
_CANDIDATES = 10_000
_TRACKED = 100_000


def hot_bookings(segments: DataFrame, opts: Options) -> list:
    """Booking keys (``None`` for the NULL booking) with more than ``hot_booking_rows`` rows.

    Every task sketches the frequent keys of its rows; only the sketches meet,
    never one row per booking.  The few keys that may be large are then counted
    exactly.  With the sizes below, no key with more than about a
    ten-thousandth of all rows is missed: a smaller one adds little to its task,
    however large the table.
    """
    sketch = F.expr(f"approx_top_k({BOOKING}, {_CANDIDATES}, {_TRACKED})")
    found = segments.agg(sketch.alias("top")).first()["top"] or []
    likely = [r["item"] for r in found if r["count"] > opts.hot_booking_rows]
    if not likely:
        return []
    counts = segments.where(is_hot(likely)).groupBy(BOOKING).agg(F.count(F.lit(1)).alias("n"))
    return [r[BOOKING] for r in counts.where(F.col("n") > opts.hot_booking_rows).collect()]


def is_hot(keys: list) -> Column:
    """True on rows of the given bookings; NULL keys count when ``None`` is listed."""
    named = [k for k in keys if k is not None]
    test = F.coalesce(F.col(BOOKING).isin(named), F.lit(False)) if named else F.lit(False)
    return test | F.col(BOOKING).isNull() if None in keys else test


def fix_ranges(ranged: DataFrame) -> DataFrame:
    """Number the ranges in ``_range`` and write the rows down.

    Spark samples new range bounds for every job that uses a range
    partitioning.  Values summed per range only fit rows that keep theirs.
    """
    checkpoint_root(ranged.sparkSession)
    return ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def _same_booking(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[BOOKING].eqNullSafe(right[key])


def hot_booking_window(legs: DataFrame, opts: Options, parts: int) -> DataFrame:
    """The booking-window columns for rows of hot bookings, spread over ``parts`` ranges.

    Adds the same columns as ``with_booking_window``.  Expects
    ``is_exception`` and ``segment_distance``.
    """
    km = F.col("segment_distance").cast(KM_DECIMAL)
    order = F.struct(*[F.col(c) for c in LEG_ORDER])
    piece = F.when(leg_piece().isNotNull(), F.struct(order.alias("o"), leg_piece().alias("p")))
    per = legs.groupBy(BOOKING).agg(
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.sum(F.col("is_exception").cast("bigint")).alias("is_break_sum"),
        F.sum(km).cast("double").alias("journey_total_distance"),
        F.array_sort(F.collect_list(piece)).alias("_pieces"),
    )
    per = per.select(
        F.col(BOOKING).alias("_hot_key"),
        F.col("_first.orig_ap_cd").alias("od_orig"),
        F.col("_last.destn_ap_cd").alias("od_dest"),
        "is_break_sum",
        "journey_total_distance",
        F.transform("_pieces", lambda x: x["p"]).alias("_legs"),
    )
    per = per.withColumn(
        "journey_operating",
        F.concat(F.col("od_orig"), F.lit(opts.origin_separator), F.array_join(F.col("_legs"), " ")),
    ).drop("_legs")

    ranged = legs.repartitionByRange(parts, *[F.col(BOOKING).asc_nulls_first()], *leg_order())
    ranged = fix_ranges(ranged)
    local = Window.partitionBy("_range", BOOKING).orderBy(*leg_order())
    whole_range = Window.partitionBy("_range", BOOKING)
    ranged = ranged.select(
        "*",
        F.sum(km).over(local).alias("_run"),
        F.count(km).over(local).alias("_run_n"),
        F.sum(km).over(whole_range).alias("_range_km"),
        F.count(km).over(whole_range).alias("_range_n"),
    )
    before = Window.partitionBy("_off_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.select("_range", F.col(BOOKING).alias("_off_key"), "_range_km", "_range_n").distinct()
    offsets = totals.select(
        F.col("_range").alias("_off_range"), "_off_key",
        F.sum("_range_km").over(before).alias("_off_km"),
        F.sum("_range_n").over(before).alias("_off_n"),
    )
    with_off = ranged.join(
        F.broadcast(offsets),
        (ranged["_range"] == offsets["_off_range"]) & _same_booking(ranged, offsets, "_off_key"),
        "left",
    )
    flown = F.coalesce(F.col("_run"), F.lit(0)) + F.coalesce(F.col("_off_km"), F.lit(0))
    seen = F.col("_run_n") + F.coalesce(F.col("_off_n"), F.lit(0))
    with_off = with_off.withColumn(
        "total_segment_distance", F.when(seen > 0, flown).cast("double")
    ).drop("_run", "_run_n", "_range_km", "_range_n", "_off_range", "_off_key", "_off_km", "_off_n", "_range")
    return with_off.join(F.broadcast(per), _same_booking(with_off, per, "_hot_key"), "left").drop("_hot_key")


def with_next_leg(legs: DataFrame, order_cols: list[str], columns: list[str], opts: Options,
                  parts: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each of ``columns``: the value on the booking's next leg.

    ``order_cols`` give the total leg order (ascending, NULL first).
    Ordinary bookings use ``lead`` over a window per booking.  Hot bookings
    are range-partitioned by (booking, order) so each spans several tasks;
    ``lead`` runs inside each range, and the last leg of a range takes the
    first leg of the booking's next range from a small table (at most
    ranges x hot keys rows).
    """
    spark = legs.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    hot = hot_bookings(legs, opts)
    ordinary = legs.where(~is_hot(hot)) if hot else legs
    w = Window.partitionBy(BOOKING).orderBy(*order)
    out = ordinary.select("*", *[F.lead(c).over(w).alias(f"next_{c}") for c in columns])
    if not hot:
        return out
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = legs.where(is_hot(hot)).repartitionByRange(parts, F.col(BOOKING).asc_nulls_first(), *order)
    ranged = fix_ranges(ranged)
    inner = Window.partitionBy("_range", BOOKING).orderBy(*order)
    ranged = ranged.select("*", *[F.lead(c).over(inner).alias(f"_in_{c}") for c in columns],
                           F.count(F.lit(1)).over(Window.partitionBy("_range", BOOKING)).alias("_n"),
                           F.row_number().over(inner).alias("_pos"))
    first_leg = F.min(F.struct(F.struct(*[F.col(c) for c in order_cols]).alias("k"), *[F.col(c) for c in columns]))
    firsts = ranged.groupBy("_range", F.col(BOOKING).alias("_key")).agg(first_leg.alias("_first"))
    following = Window.partitionBy("_key").orderBy("_range")
    nexts = firsts.select(F.col("_range").alias("_next_of"), "_key",
                          F.lead("_first").over(following).alias("_next_first"))
    joined = ranged.join(
        F.broadcast(nexts),
        (ranged["_range"] == nexts["_next_of"]) & ranged[BOOKING].eqNullSafe(nexts["_key"]), "left")
    at_end = F.col("_pos") == F.col("_n")
    filled = joined.select(
        *legs.columns,
        *[F.when(at_end, F.col(f"_next_first.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"next_{c}")
          for c in columns],
    )
    return out.unionByName(filled)
