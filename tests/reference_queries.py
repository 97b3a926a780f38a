"""Pairs of (query function, reference SQL) compared by the tests."""

from odflow.operators import bookings, cleaning, history, itineraries, masters, routes, traffic
from odflow.plans import catalog, od_sql

PAIRS = {
    "journey_endpoints": (catalog.journey_endpoints, od_sql.JOURNEY_ENDPOINTS_SQL),
    "journey_exceptions": (catalog.journey_exceptions, od_sql.JOURNEY_EXCEPTIONS_SQL),
    "leg_distance": (catalog.leg_distance, od_sql.LEG_DISTANCE_SQL),
    "journey_distance": (catalog.journey_distance, od_sql.JOURNEY_DISTANCE_SQL),
    "running_distance": (catalog.running_distance, od_sql.RUNNING_DISTANCE_SQL),
    "true_od": (catalog.true_od, od_sql.TRUE_OD_SQL),
    "online_od": (catalog.online_od, od_sql.ONLINE_OD_SQL),
    "segment_identity": (catalog.segment_identity, od_sql.SEGMENT_IDENTITY_SQL),
    "commencement_and_finish": (catalog.commencement_and_finish, od_sql.COMMENCEMENT_AND_FINISH_SQL),
    "journey_itinerary": (catalog.journey_itinerary, od_sql.JOURNEY_ITINERARY_SQL),
    "od_output": (catalog.od_output, od_sql.OD_OUTPUT_SQL),
    "od_output_journey_basis": (catalog.od_output_journey_basis, od_sql.OD_OUTPUT_JOURNEY_BASIS_SQL),
    "od_output_as_written": (catalog.od_output_as_written, od_sql.OD_OUTPUT_AS_WRITTEN_SQL),
    "od_run_audit": (catalog.od_run_audit, od_sql.OD_RUN_AUDIT_SQL),
    "collapse_basis_diff": (catalog.collapse_basis_diff, od_sql.COLLAPSE_BASIS_DIFF_SQL),
    "collapse_rate_by_carrier": (catalog.collapse_rate_by_carrier, od_sql.COLLAPSE_RATE_BY_CARRIER_SQL),
    "true_od_volume": (catalog.true_od_volume, od_sql.TRUE_OD_VOLUME_SQL),
    "online_od_volume": (catalog.online_od_volume, od_sql.ONLINE_OD_VOLUME_SQL),
    "journey_summary": (catalog.journey_summary, od_sql.JOURNEY_SUMMARY_SQL),
    "journey_circuity": (catalog.journey_circuity, od_sql.JOURNEY_CIRCUITY_SQL),
    "airport_traffic": (catalog.airport_traffic, traffic.AIRPORT_TRAFFIC_SQL),
    "route_leg_volume": (catalog.route_leg_volume, traffic.ROUTE_LEG_VOLUME_SQL),
    "carrier_traffic": (catalog.carrier_traffic, traffic.CARRIER_TRAFFIC_SQL),
    "daily_departures": (catalog.daily_departures, traffic.DAILY_DEPARTURES_SQL),
    "cabin_mix_by_route": (catalog.cabin_mix_by_route, traffic.CABIN_MIX_BY_ROUTE_SQL),
    "codeshare_legs": (catalog.codeshare_legs, traffic.CODESHARE_LEGS_SQL),
    "special_service_counts": (catalog.special_service_counts, traffic.SPECIAL_SERVICE_COUNTS_SQL),
    "top_destinations_per_origin": (catalog.top_destinations_per_origin, traffic.TOP_DESTINATIONS_PER_ORIGIN_SQL),
    "duplicate_segment_rows": (catalog.duplicate_segment_rows, traffic.DUPLICATE_SEGMENT_ROWS_SQL),
    "late_segment_rows": (catalog.late_segment_rows, traffic.LATE_SEGMENT_ROWS_SQL),
    "unknown_airports": (catalog.unknown_airports, traffic.UNKNOWN_AIRPORTS_SQL),
    "backtrack_exception_hits": (catalog.backtrack_exception_hits, traffic.BACKTRACK_EXCEPTION_HITS_SQL),
    "great_circle_routes": (catalog.great_circle_routes, routes.GREAT_CIRCLE_ROUTES_SQL),
    "great_circle_backfill_table": (catalog.great_circle_backfill_table, routes.GREAT_CIRCLE_BACKFILL_TABLE_SQL),
    "unresolved_leg_pairs": (catalog.unresolved_leg_pairs, routes.UNRESOLVED_LEG_PAIRS_SQL),
    "master_vs_great_circle": (catalog.master_vs_great_circle, routes.MASTER_VS_GREAT_CIRCLE_SQL),
    "distance_regression": (catalog.distance_regression, routes.DISTANCE_REGRESSION_SQL),
    "missing_distance_prediction": (catalog.missing_distance_prediction, routes.MISSING_DISTANCE_PREDICTION_SQL),
    "decode_locations": (catalog.decode_locations, masters.DECODE_LOCATIONS_SQL),
    "airport_coordinates": (catalog.airport_coordinates, masters.AIRPORT_COORDINATES_SQL),
    "distance_master_clean": (catalog.distance_master_clean, masters.DISTANCE_MASTER_CLEAN_SQL),
    "duplicate_distance_keys": (catalog.duplicate_distance_keys, masters.DUPLICATE_DISTANCE_KEYS_SQL),
    "asymmetric_distances": (catalog.asymmetric_distances, masters.ASYMMETRIC_DISTANCES_SQL),
    "location_conflicts": (catalog.location_conflicts, masters.LOCATION_CONFLICTS_SQL),
    "location_decode_failures": (catalog.location_decode_failures, masters.LOCATION_DECODE_FAILURES_SQL),
    "round_trip_share": (catalog.round_trip_share, bookings.ROUND_TRIP_SHARE_SQL),
    "journey_length_distribution": (catalog.journey_length_distribution, bookings.JOURNEY_LENGTH_DISTRIBUTION_SQL),
    "journey_od_volume": (catalog.journey_od_volume, bookings.JOURNEY_OD_VOLUME_SQL),
    "top_od_pairs": (catalog.top_od_pairs, bookings.TOP_OD_PAIRS_SQL),
    "monthly_od_trend": (catalog.monthly_od_trend, bookings.MONTHLY_OD_TREND_SQL),
    "country_od_matrix": (catalog.country_od_matrix, bookings.COUNTRY_OD_MATRIX_SQL),
    "online_share_by_od": (catalog.online_share_by_od, bookings.ONLINE_SHARE_BY_OD_SQL),
    "connection_flows": (catalog.connection_flows, bookings.CONNECTION_FLOWS_SQL),
    "connection_points": (catalog.connection_points, bookings.CONNECTION_POINTS_SQL),
    "open_jaw_journeys": (catalog.open_jaw_journeys, bookings.OPEN_JAW_JOURNEYS_SQL),
    "sequence_tie_audit": (catalog.sequence_tie_audit, bookings.SEQUENCE_TIE_AUDIT_SQL),
    "segment_history": (catalog.segment_history, history.SEGMENT_HISTORY_SQL),
    "broken_itineraries": (catalog.broken_itineraries, itineraries.BROKEN_ITINERARIES_SQL),
    "segment_clean": (catalog.segment_clean, cleaning.SEGMENT_CLEAN_SQL),
    "od_output_change_feed": (catalog.od_output_change_feed, od_sql.od_change_feed_sql()),
    "scan_segments": (catalog.scan_segments, od_sql.SCAN_SEGMENTS_SQL),
    "scan_distances": (catalog.scan_distances, od_sql.SCAN_DISTANCES_SQL),
    "scan_locations": (catalog.scan_locations, od_sql.SCAN_LOCATIONS_SQL),
    "scan_exceptions": (catalog.scan_exceptions, od_sql.SCAN_EXCEPTIONS_SQL),
    "row_counts": (catalog.row_counts, od_sql.ROW_COUNTS_SQL),
    "sql_over_views": (catalog.sql_over_views, od_sql.SQL_OVER_VIEWS_SQL),
    "missing_distances": (catalog.missing_distances, od_sql.MISSING_DISTANCES_SQL),
    "distance_coverage": (catalog.distance_coverage, od_sql.DISTANCE_COVERAGE_SQL),
}
