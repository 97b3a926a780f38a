"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``<name>.parquet``) and returns a DataFrame.  Jobs whose purpose
includes writing a table write it under the session's checkpoint folder
(``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.config import AS_WRITTEN, DEFAULT, JOURNEY_BASIS, Options
from odflow.operators import bookings, classify, itineraries, journeys, masters, routes, traffic, trips
from odflow.operators.masters import Masters, prepare_masters
from odflow.plans.od import classified, derive_od
from odflow.session import table_home
from odflow.sources.tables import Inputs, read_inputs


def _inputs(spark: SparkSession, sf_dir: str) -> Inputs:
    return read_inputs(spark, sf_dir)


def _masters(inputs: Inputs, opts: Options = DEFAULT) -> Masters:
    return prepare_masters(inputs.distances, inputs.locations, inputs.exceptions, opts)


def _classified(spark: SparkSession, sf_dir: str, opts: Options = DEFAULT) -> DataFrame:
    inputs = _inputs(spark, sf_dir)
    return classified(inputs.segments, _masters(inputs, opts), opts)


# --- the O&D table and its parts -------------------------------------------


def _enriched(spark: SparkSession, sf_dir: str, opts: Options = DEFAULT) -> DataFrame:
    """Segments with every journey value, through the skew-aware derivation.

    Queries select the columns they need; Catalyst drops the window
    expressions and lookups whose output is not used.
    """
    inputs = _inputs(spark, sf_dir)
    return journeys.enrich_journeys(inputs.segments, _masters(inputs, opts), opts)


def journey_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each segment with where its booking's journey starts and ends."""
    return journeys.booking_journeys(_segments(spark, sf_dir), DEFAULT).select(
        "PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "od_orig", "od_dest")


def journey_exceptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtrack-exception flag per segment and exception legs per booking."""
    return _enriched(spark, sf_dir).select(
        "PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "is_exception", "is_break_sum")


def leg_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each segment's published leg distance, else its great-circle backfill.

    A per-row lookup: no shuffle at all, the masters are broadcast.
    """
    inputs = _inputs(spark, sf_dir)
    return journeys.with_leg_distance(inputs.segments, _masters(inputs)).select(
        "PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "master_km", "segment_distance"
    )


def journey_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each segment's journey distance, published or backfilled."""
    return _enriched(spark, sf_dir).select(
        "PNRHash", "SEG_SEQ_NBR", "od_orig", "od_dest", "od_master_km", "od_distance")


def running_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distance flown so far at each segment and the booking's flown total."""
    return _enriched(spark, sf_dir).select(
        "PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "segment_distance", "total_segment_distance",
        "journey_total_distance")


def true_od(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each segment is reported under its own pair or its journey's."""
    return _classified(spark, sf_dir).select(
        "PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "collapsed", "true_od", "true_od_distance"
    )


def online_od(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Home-carrier view of each segment."""
    return _classified(spark, sf_dir).select(
        "PNRHash", "SEG_SEQ_NBR", "OPT_ALN_CD", *classify.online_columns(DEFAULT)
    )


def segment_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identity columns of each segment's output row."""
    return classify.segment_identity(_inputs(spark, sf_dir).segments)


def commencement_and_finish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Point of commencement and of finish of each segment."""
    return journeys.booking_journeys(_segments(spark, sf_dir), DEFAULT).select("PNRHash", "SEG_SEQ_NBR", *classify.commencement_columns())


def journey_itinerary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Space-separated itinerary of each segment's booking."""
    return journeys.booking_journeys(_segments(spark, sf_dir), DEFAULT).select("PNRHash", "SEG_SEQ_NBR", "journey_operating")


def od_output_lazy(spark: SparkSession, sf_dir: str, opts: Options = DEFAULT) -> DataFrame:
    """The O&D table as a lazy DataFrame, without writing it."""
    inputs = _inputs(spark, sf_dir)
    return derive_od(inputs.segments, _masters(inputs, opts), opts)


def od_output_journey_basis_lazy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return od_output_lazy(spark, sf_dir, JOURNEY_BASIS)


def od_output_as_written(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The O&D table with the legacy decoding, labels and itinerary text."""
    return od_output_lazy(spark, sf_dir, AS_WRITTEN)


def od_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the O&D table, replace ``PNR_OD_OUTPUT`` and return it as written."""
    from odflow.plans.od import run_od_job, read_output

    metrics = run_od_job(spark, sf_dir, table_home(spark, "od_output", sf_dir))
    return read_output(spark, metrics["path"])


def od_output_journey_basis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The O&D table with the whole-journey collapse rule, written and read back."""
    from odflow.plans.od import run_od_job, read_output

    metrics = run_od_job(spark, sf_dir, table_home(spark, "od_output_journey_basis", sf_dir), JOURNEY_BASIS)
    return read_output(spark, metrics["path"])


def od_job_separate_inputs(spark: SparkSession, sf_dir: str, fmt: str = "parquet") -> DataFrame:
    """The O&D job with a path for each input and one for its output; returns the table as written."""
    from odflow.plans.od import read_output, run_od_job_on
    from odflow.sources.tables import read_inputs_at, table_path

    inputs = read_inputs_at(
        spark, segments=table_path(sf_dir, "pnr_segments"), distances=table_path(sf_dir, "distance_master"),
        locations=table_path(sf_dir, "location_master"), exceptions=table_path(sf_dir, "backtrack_master"), fmt=fmt)
    metrics = run_od_job_on(inputs, table_home(spark, "od_job_separate_inputs", sf_dir), fmt=fmt)
    return read_output(spark, metrics["path"], fmt)


def od_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-row summary of an O&D run."""
    from odflow.operators.audit import run_audit

    inputs = _inputs(spark, sf_dir)
    rows = classified(inputs.segments, _masters(inputs), DEFAULT)
    return run_audit(spark, rows, inputs.segments, inputs.distances, inputs.locations, inputs.exceptions)


def collapse_basis_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segments whose reported O&D differs between the two collapse rules.

    Both decisions are taken on the same enriched rows in one pass, so no
    row pairing or second derivation is needed.
    """
    inputs = _inputs(spark, sf_dir)
    rows = journeys.enrich_journeys(inputs.segments, _masters(inputs), DEFAULT)
    running = classify.collapse_test(DEFAULT)
    whole = classify.collapse_test(JOURNEY_BASIS)
    def label(c):
        own = classify.pair_label(F.col("orig_ap_cd"), F.col("destn_ap_cd"))
        return F.when(c, classify.pair_label(F.col("od_orig"), F.col("od_dest"))).otherwise(own)

    def km(c):
        return F.when(c, F.col("od_distance")).otherwise(F.col("segment_distance"))

    out = rows.select(
        "PNRHash", "SEG_SEQ_NBR",
        label(running).alias("running_true_od"), km(running).alias("running_distance"),
        label(whole).alias("journey_true_od"), km(whole).alias("journey_distance"),
    )
    same = out["running_true_od"].eqNullSafe(out["journey_true_od"]) & out["running_distance"].eqNullSafe(
        out["journey_distance"])
    return out.where(~same)


def collapse_rate_by_carrier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per operating carrier, the share of legs reported under their journey's O&D."""
    rows = _classified(spark, sf_dir).where(F.col("OPT_ALN_CD").isNotNull())
    return rows.groupBy("OPT_ALN_CD").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("collapsed")).alias("collapsed_legs"),
        F.count_if(F.col("is_break_sum") >= 1).alias("by_exception"),
    ).withColumn("collapse_rate", F.col("collapsed_legs") / F.col("legs"))


def true_od_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reported segments and kilometres per true O&D label."""
    out = od_output_lazy(spark, sf_dir).where(F.col("true_od").isNotNull())
    return out.groupBy("true_od").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("PNR").alias("bookings"),
        F.count_if(F.coalesce(F.col("IssueAirlineCode") == "EY", F.lit(False))).alias("home_legs"),
        F.sum(F.col("true_od_distance").cast(journeys.KM_DECIMAL)).cast("double").alias("reported_km"),
    )


def online_od_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Home-carrier legs and journey kilometres per online O&D label."""
    out = od_output_lazy(spark, sf_dir).where(F.col("online_od").isNotNull())
    return out.groupBy("online_od").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("PNR").alias("bookings"),
        F.sum(F.col("online_od_distance").cast(journeys.KM_DECIMAL)).cast("double").alias("online_km"),
    )


def journey_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per booking: endpoints, distances, exceptions, collapses, itinerary."""
    from odflow.operators.bookings import journey_summary as summarize

    return summarize(_classified(spark, sf_dir))


# --- traffic, routes and bookings ------------------------------------------


def _segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    from odflow.sources.tables import read_table, table_path

    return read_table(spark, table_path(sf_dir, "pnr_segments"), "pnr_segments")


def _both(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, Masters]:
    inputs = _inputs(spark, sf_dir)
    return inputs.segments, _masters(inputs)


def airport_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departures, arrivals and departing passengers per airport code."""
    return traffic.airport_traffic(_segments(spark, sf_dir))


def route_leg_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legs, passenger legs, bookings and resolved distance per directed route."""
    return traffic.route_leg_volume(*_both(spark, sf_dir))


def carrier_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legs, passengers, kilometres and revenue passenger kilometres per carrier."""
    return traffic.carrier_traffic(*_both(spark, sf_dir))


def daily_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legs and passengers per origin airport per flight date."""
    return traffic.daily_departures(_segments(spark, sf_dir))


def cabin_mix_by_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passengers per cabin on each directed route."""
    return traffic.cabin_mix_by_route(_segments(spark, sf_dir))


def codeshare_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legs sold by one carrier and operated by another."""
    return traffic.codeshare_legs(_segments(spark, sf_dir))


def special_service_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segments per leading service-request code of their remarks."""
    return traffic.special_service_counts(_segments(spark, sf_dir))


def top_destinations_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each origin's three destinations with the most legs."""
    return traffic.top_destinations_per_origin(_segments(spark, sf_dir))


def duplicate_segment_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment rows delivered more than once, identical in every column."""
    return traffic.duplicate_segment_rows(_segments(spark, sf_dir))


def late_segment_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per load day, rows that landed over a day after their booking's first row."""
    return traffic.late_segment_rows(_segments(spark, sf_dir))


def unknown_airports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flown airport codes the location master does not know."""
    inputs = _inputs(spark, sf_dir)
    return traffic.unknown_airports(inputs.segments, inputs.locations, inputs.distances)


def great_circle_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Great-circle distance of every directed pair flown."""
    return routes.great_circle_routes(*_both(spark, sf_dir))


def great_circle_backfill_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete distance table for the flown pairs, written and read back."""
    from odflow.sources.sinks import overwrite

    path = table_home(spark, "great_circle_backfill_table", sf_dir)
    overwrite(routes.great_circle_backfill_table(*_both(spark, sf_dir)), path)
    return spark.read.parquet(path)


def unresolved_leg_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flown pairs left without any distance, and why."""
    return routes.unresolved_leg_pairs(*_both(spark, sf_dir))


def master_vs_great_circle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each published distance next to its great-circle distance."""
    return routes.master_vs_great_circle(_masters(_inputs(spark, sf_dir)))


def distance_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares line of published against great-circle distance."""
    return routes.distance_regression(_masters(_inputs(spark, sf_dir)))


def missing_distance_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted published-style distance of flown pairs the master lacks."""
    return routes.missing_distance_prediction(*_both(spark, sf_dir))


def decode_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Location master coordinates as signed decimal degrees."""
    return masters.decode_locations(_inputs(spark, sf_dir).locations)


def airport_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One coordinate pair per airport code."""
    return masters.airport_coordinates(_inputs(spark, sf_dir).locations)


def distance_master_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One published distance per directed pair."""
    return masters.distance_master_clean(_inputs(spark, sf_dir).distances)


def duplicate_distance_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Directed pairs listed more than once in the distance master."""
    return masters.duplicate_distance_keys(_inputs(spark, sf_dir).distances)


def asymmetric_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Airport pairs whose published distance differs by direction."""
    return masters.asymmetric_distances(_inputs(spark, sf_dir).distances)


def location_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Airport codes listed more than once and whether their positions agree."""
    return masters.location_conflicts(_inputs(spark, sf_dir).locations)


def location_decode_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Location rows whose coordinates do not decode."""
    return masters.location_decode_failures(_inputs(spark, sf_dir).locations)


def backtrack_exception_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each backtrack pair is flown and by how many bookings."""
    inputs = _inputs(spark, sf_dir)
    return traffic.backtrack_exception_hits(inputs.segments, inputs.exceptions)


def round_trip_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per journey origin, the share of journeys returning to it."""
    return bookings.round_trip_share(_segments(spark, sf_dir))


def journey_length_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journeys per number of legs."""
    return bookings.journey_length_distribution(_segments(spark, sf_dir))


def journey_od_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journeys, legs and passengers per journey pair."""
    return bookings.journey_od_volume(_segments(spark, sf_dir))


def top_od_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty journey pairs with the most journeys."""
    return bookings.top_od_pairs(_segments(spark, sf_dir))


def monthly_od_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journeys per journey pair per month of departure."""
    return bookings.monthly_od_trend(_segments(spark, sf_dir))


def country_od_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journeys between the countries of their endpoints."""
    inputs = _inputs(spark, sf_dir)
    return bookings.country_od_matrix(inputs.segments, inputs.locations)


def online_share_by_od(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each journey pair's legs flown by the home carrier."""
    return bookings.online_share_by_od(_segments(spark, sf_dir))


def journey_circuity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per journey, distance flown against the origin-destination distance."""
    return bookings.journey_circuity(*_both(spark, sf_dir))


def connection_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connections per via airport, inbound origin and outbound destination."""
    return bookings.connection_flows(_segments(spark, sf_dir))


def connection_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connections and connecting bookings per airport."""
    return bookings.connection_points(_segments(spark, sf_dir))


def open_jaw_journeys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Journeys with a surface gap between legs."""
    return bookings.open_jaw_journeys(_segments(spark, sf_dir))


def sequence_tie_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings whose leg order is ambiguous."""
    return bookings.sequence_tie_audit(_segments(spark, sf_dir))


def trip_od(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-way trips of every booking, split at stopovers, with flown and direct distance."""
    return trips.trip_distances(*_both(spark, sf_dir))


def trip_routings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Routings between each trip's origin and destination, with their shares."""
    return trips.trip_routings(*_both(spark, sf_dir))


def booking_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the trips of each pair were booked over the days before departure."""
    return trips.booking_curve(_segments(spark, sf_dir))


def online_trip_od(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The parts of each trip that the home carrier flies, and the carriers before and after."""
    return trips.online_stretches(*_both(spark, sf_dir))


def backtrack_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Airport pairs whose legs lead travellers away from their destination."""
    return trips.backtrack_candidates(*_both(spark, sf_dir))


def broken_itineraries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legs that no longer connect since their booking was changed."""
    return itineraries.broken_itineraries(_segments(spark, sf_dir), _changes(spark, sf_dir))


# --- change data capture, history and validation ----------------------------


def _changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    from odflow.sources.tables import read_changes

    return read_changes(spark, sf_dir)


def segment_dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest delivered version of each segment, written and read back."""
    from odflow.operators.cdc import segment_dedup_latest as dedup
    from odflow.sources.sinks import BUCKET, booking_bucket, overwrite

    path = table_home(spark, "segment_dedup_latest", sf_dir)
    rows = dedup(_segments(spark, sf_dir)).withColumn(BUCKET, booking_bucket(F.col("PNRHash")))
    overwrite(rows, path, partition_by=[BUCKET])
    return spark.read.parquet(path).drop(BUCKET)


def segment_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trusted segment table, written next to the quarantine of the bookings left out."""
    from odflow.operators.cleaning import clean_segments
    from odflow.sources.sinks import overwrite

    clean, quarantine = clean_segments(_segments(spark, sf_dir))
    home = table_home(spark, "segment_clean", sf_dir)
    overwrite(quarantine, f"{home}/quarantine")
    overwrite(clean, f"{home}/segments")
    return spark.read.parquet(f"{home}/segments")


def segment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each segment through the change feed, written as a table."""
    from odflow.operators.history import segment_history as history
    from odflow.sources.sinks import overwrite

    path = table_home(spark, "segment_history", sf_dir)
    overwrite(history(_segments(spark, sf_dir), _changes(spark, sf_dir)), path)
    return spark.read.parquet(path)


def od_output_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the booking changes did to the O&D table, written as a table of changes."""
    from odflow.plans.refresh import od_change_feed
    from odflow.sources.sinks import overwrite

    inputs = _inputs(spark, sf_dir)
    path = table_home(spark, "od_output_change_feed", sf_dir)
    overwrite(od_change_feed(inputs.segments, _changes(spark, sf_dir), _masters(inputs)), path)
    return spark.read.parquet(path)


def change_feed_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each change number of the change feed once."""
    from odflow.operators.cdc import change_feed_dedup as dedup

    return dedup(_changes(spark, sf_dir))


def change_activity_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking changes per UTC day and kind."""
    from odflow.operators.cdc import change_activity_daily as daily

    return daily(_changes(spark, sf_dir))


def segment_changes_merge_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current segment table after the whole change feed (computed, not stored)."""
    from odflow.operators.cdc import segment_changes_merge as merge

    return merge(_segments(spark, sf_dir), _changes(spark, sf_dir))


def od_output_history(spark: SparkSession, sf_dir: str, snapshot: str | None = None) -> DataFrame:
    """Add today's (UTC) snapshot of the O&D table to its history and return the history.

    Earlier snapshots stay readable by their ``snapshot`` value; running
    again on the same day replaces that day's snapshot only.
    """
    import datetime

    from odflow.plans.refresh import read_od_snapshot, write_od_snapshot

    label = snapshot or datetime.datetime.now(datetime.timezone.utc).date().isoformat()
    path = table_home(spark, "od_output_history", sf_dir)
    write_od_snapshot(od_output_lazy(spark, sf_dir), path, label)
    return read_od_snapshot(spark, path)


def segment_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine segments failing the O&D job's checks, one row per failed check.

    Passing rows are written on unchanged next to the quarantine table; the
    quarantine is returned as written.
    """
    from odflow.operators.validation import split_valid
    from odflow.sources.sinks import overwrite

    inputs = _inputs(spark, sf_dir)
    passed, failed = split_valid(inputs.segments, inputs.locations)
    home = table_home(spark, "segment_validation", sf_dir)
    overwrite(failed, f"{home}/quarantine")
    overwrite(passed, f"{home}/passed")
    return spark.read.parquet(f"{home}/quarantine")


# --- streams -----------------------------------------------------------------


# A stream keeps its checkpoint next to its sink, in a folder that depends only on
# the job and its input: the next run goes on where the last one stopped.


def stream_route_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running leg and passenger counts per route over the segment stream."""
    from odflow.streaming.jobs import route_counts_stream, segment_stream

    home = table_home(spark, "stream_route_counts", sf_dir)
    out = os.path.join(home, "route_counts")
    route_counts_stream(segment_stream(spark, sf_dir, "pnr_segments.parquet"), out, os.path.join(home, "ckpt"))
    return spark.read.parquet(out)


def stream_hourly_load_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment rows, bookings and passengers per load hour over the segment stream."""
    from odflow.streaming.jobs import hourly_load_partials_stream, hourly_load_volume, segment_stream

    home = table_home(spark, "stream_hourly_load_volume", sf_dir)
    partials = os.path.join(home, "partials")
    hourly_load_partials_stream(segment_stream(spark, sf_dir, "pnr_segments.parquet"), partials,
                                os.path.join(home, "ckpt"))
    return hourly_load_volume(spark, partials)


def stream_change_windows_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly change counts over the change stream, closed after one hour of lateness."""
    from odflow.streaming.jobs import change_stream, change_windows_stream

    home = table_home(spark, "stream_change_windows_watermark", sf_dir)
    out = os.path.join(home, "windows")
    change_windows_stream(change_stream(spark, sf_dir, "pnr_changes.parquet"), out, os.path.join(home, "ckpt"))
    return spark.read.parquet(out)


def stream_changes_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The segment table kept current by the change stream."""
    from odflow.plans.refresh import current_segments
    from odflow.streaming.jobs import change_stream, changes_upsert_stream

    home = table_home(spark, "stream_changes_upsert", sf_dir)
    table = os.path.join(home, "segments")
    changes_upsert_stream(spark, change_stream(spark, sf_dir, "pnr_changes.parquet"),
                          _segments(spark, sf_dir), table, os.path.join(home, "ckpt"))
    return current_segments(spark, table)


def stream_od_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The O&D table kept current while segment rows stream in."""
    from odflow.plans.od import read_output
    from odflow.streaming.jobs import od_output_stream, segment_stream

    inputs = _inputs(spark, sf_dir)
    home = table_home(spark, "stream_od_output", sf_dir)
    od_path = od_output_stream(spark, segment_stream(spark, sf_dir, "pnr_segments.parquet"),
                               _masters(inputs), home, os.path.join(home, "ckpt"))
    return read_output(spark, od_path)


# --- network, models and approximate answers --------------------------------


def route_network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connected parts of the flown route network."""
    from odflow.operators.graph import route_network_components as components

    return components(_segments(spark, sf_dir))


def hub_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fewest legs from the busiest departure airport to every reachable airport."""
    from odflow.operators.graph import hub_hops as hops

    return hops(_segments(spark, sf_dir))


def shortest_route_km(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shortest flown distance from the busiest departure airport."""
    from odflow.operators.graph import shortest_route_km as shortest

    return shortest(*_both(spark, sf_dir))


def airport_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Random-walk importance of each airport in the route network."""
    from odflow.operators.graph import airport_rank as rank

    return rank(_segments(spark, sf_dir))


def airport_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of airports by position."""
    from odflow.operators.models import airport_kmeans as kmeans

    return kmeans(_inputs(spark, sf_dir).locations)


def od_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly journeys per journey pair for the four weeks after the data ends."""
    from odflow.operators.models import od_demand_forecast as forecast

    return forecast(_segments(spark, sf_dir))


def approx_distinct_bookings_by_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct bookings per route."""
    from odflow.operators.sketches import approx_distinct_bookings_by_route as approx

    return approx(_segments(spark, sf_dir))


def approx_journey_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of journey distance."""
    from odflow.operators.sketches import approx_journey_distance_quantiles as quantiles

    return quantiles(*_both(spark, sf_dir))


def approx_top_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Routes carrying at least 0.2 percent of all legs."""
    from odflow.operators.sketches import approx_top_routes as top

    return top(_segments(spark, sf_dir))


def sampled_collapse_rate(spark: SparkSession, sf_dir: str, fraction: float = 0.1) -> DataFrame:
    """Per-carrier collapse rate estimated on a 10% sample of whole bookings.

    Only the sampled bookings go through the O&D derivation.
    """
    from odflow.operators.sketches import sample_bookings, sampled_collapse_rate as rate

    inputs = _inputs(spark, sf_dir)
    sample = sample_bookings(inputs.segments, fraction)
    return rate(classified(sample, _masters(inputs), DEFAULT))


def great_circle_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register ``calculate_distance`` in SQL and tabulate it over flown and published pairs.

    The function is a SQL function (inlined by Catalyst).  It is applied to
    every ordered pair of distinct airports with coordinates that is flown
    or published; the all-pairs product of the location master is not
    built.
    """
    from odflow.functions.geo import register_sql_functions

    inputs = _inputs(spark, sf_dir)
    m = _masters(inputs)
    register_sql_functions(spark)
    flown = inputs.segments.select(F.col("orig_ap_cd").alias("orig"), F.col("destn_ap_cd").alias("dest"))
    published = m.distances.select(F.col("airport_origin_code").alias("orig"),
                                   F.col("airport_destination_code").alias("dest"))
    pairs = flown.unionByName(published).where(F.col("orig") != F.col("dest")).distinct()
    pairs.createOrReplaceTempView("odflow_pairs")
    m.lookup(m.coordinates).createOrReplaceTempView("odflow_coordinates")
    return spark.sql("""
        SELECT p.orig, p.dest, calculate_distance(a.lat, a.lon, b.lat, b.lon) AS km
        FROM odflow_pairs p
        JOIN odflow_coordinates a ON p.orig = a.ap_cd_val
        JOIN odflow_coordinates b ON p.dest = b.ap_cd_val""")


# --- scans, SQL views and run counts ----------------------------------------


def scan_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The segment table read with its declared schema."""
    return _segments(spark, sf_dir)


def scan_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distance master read with its declared schema."""
    return _inputs(spark, sf_dir).distances


def scan_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The location master read with its declared schema."""
    return _inputs(spark, sf_dir).locations


def scan_exceptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The backtrack master read with its declared schema."""
    return _inputs(spark, sf_dir).exceptions


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of each input table and of the O&D output, one row per table."""
    from odflow.operators.audit import row_counts as counts

    inputs = _inputs(spark, sf_dir)
    found = counts(pnr_segments=inputs.segments, distance_master=inputs.distances,
                   location_master=inputs.locations, backtrack_master=inputs.exceptions)
    found |= counts(PNR_OD_OUTPUT=od_output(spark, sf_dir))
    return spark.createDataFrame(sorted(found.items()), "table_name string, row_count bigint")


def sql_over_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The inputs and the O&D stage registered as SQL views, queried with SQL.

    Registers ``pnr_segments``, ``distance_master``, ``location_master``,
    ``backtrack_master`` and ``pnr_od_stage`` (every segment with its journey
    values and collapse decision) and reports, per operating carrier, legs,
    collapsed legs and journeys through SQL over those views.
    """
    from odflow.sources.tables import register_views

    inputs = _inputs(spark, sf_dir)
    register_views(inputs)
    classified(inputs.segments, _masters(inputs), DEFAULT).createOrReplaceTempView("pnr_od_stage")
    return spark.sql("""
        SELECT s.OPT_ALN_CD, COUNT(*) AS legs, COUNT_IF(s.collapsed) AS collapsed_legs,
               COUNT(DISTINCT s.PNRHash) AS journeys
        FROM pnr_od_stage s
        WHERE s.OPT_ALN_CD IS NOT NULL
        GROUP BY s.OPT_ALN_CD""")


def missing_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segments lacking a published leg or journey distance, before backfill."""
    rows = _enriched(spark, sf_dir)
    return rows.where(F.col("master_km").isNull() | F.col("od_master_km").isNull()).select(
        "PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "od_orig", "od_dest",
        F.col("master_km").isNull().alias("missing_leg"), F.col("od_master_km").isNull().alias("missing_journey"),
        "segment_distance", "od_distance",
    )


def distance_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row: legs lacking published leg / journey distances, before and after backfill."""
    return _enriched(spark, sf_dir).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("master_km").isNull()).alias("missing_master_leg"),
        F.count_if(F.col("od_master_km").isNull()).alias("missing_master_journey"),
        F.count_if(F.col("segment_distance").isNull()).alias("unresolved_leg"),
        F.count_if(F.col("od_distance").isNull()).alias("unresolved_journey"),
    )
