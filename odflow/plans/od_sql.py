"""Reference SQL (DuckDB dialect) for the O&D derivation and its parts.

These statements restate each O&D step in plain SQL over the input tables
registered as views under their own names (``pnr_segments``,
``distance_master``, ``location_master``, ``backtrack_master``).  The tests run
them in DuckDB and compare their rows with the Spark operators'.  They are
written independently of the DataFrame code: NULL-propagating ``||``,
explicit ``NULLS FIRST`` and ordered ``string_agg`` instead of window lists.
"""

from __future__ import annotations

from odflow.operators.classify import OUTPUT_COLUMNS

DMS = r"^\s*(-?)([0-9]{1,3})\.([0-9]{1,2})\.([0-9]{1,2}) *([A-Za-z]*)\s*$"

LEG_ORDER_SQL = (
    "SEG_SEQ_NBR NULLS FIRST, fl_dt NULLS FIRST, orig_ap_cd NULLS FIRST, "
    "destn_ap_cd NULLS FIRST, OPT_ALN_CD NULLS FIRST"
)


def decode_sql(text: str, signed: bool = True) -> str:
    """Decimal degrees of a D.M.S text column, NULL when it does not match."""
    def g(i: int) -> str:
        return f"regexp_extract({text}, '{DMS}', {i})"

    deg = f"CAST({g(2)} AS DOUBLE)"
    frac = f"(CAST({g(3)} AS DOUBLE) / 60.0 + CAST({g(4)} AS DOUBLE) / 3600.0)"
    if signed:
        neg = f"({g(1)} = '-' OR upper(left({g(5)}, 1)) IN ('S', 'W'))"
        value = f"CASE WHEN {neg} THEN -({deg} + {frac}) ELSE ({deg} + {frac}) END"
    else:
        value = f"(CASE WHEN {g(1)} = '-' THEN -{deg} ELSE {deg} END + {frac})"
    return f"CASE WHEN regexp_full_match({text}, '{DMS}') THEN {value} END"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km, radius 6371.0, clamped and rounded to 3 decimals."""
    dlat = f"sin((radians({lat2}) - radians({lat1})) / 2.0)"
    dlon = f"sin((radians({lon2}) - radians({lon1})) / 2.0)"
    a = f"({dlat} * {dlat} + cos(radians({lat1})) * cos(radians({lat2})) * {dlon} * {dlon})"
    ca = f"(CASE WHEN {a} < 0.0 THEN 0.0 WHEN {a} > 1.0 THEN 1.0 ELSE {a} END)"
    return f"round(2.0 * 6371.0 * atan2(sqrt({ca}), sqrt(1.0 - {ca})), 3)"


def masters_sql(signed: bool = True) -> str:
    """CTEs: dist (clean distances), decoded, coords, exc (exception pairs)."""
    return f"""
dist AS (
  SELECT airport_origin_code AS o, airport_destination_code AS d, MIN(distance_in_km) AS km
  FROM distance_master WHERE distance_in_km IS NOT NULL GROUP BY 1, 2),
decoded AS (
  SELECT ap_cd_val, latitude, longitude,
         {decode_sql('latitude', signed)} AS lat, {decode_sql('longitude', signed)} AS lon
  FROM location_master),
coords AS (
  SELECT ap_cd_val, lat, lon FROM (
    SELECT ap_cd_val, lat, lon, row_number() OVER (PARTITION BY ap_cd_val ORDER BY lat, lon) AS rn
    FROM decoded WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1),
exc AS (SELECT DISTINCT orig, dest FROM backtrack_master WHERE orig IS NOT NULL AND dest IS NOT NULL)"""


def od_base_sql(signed: bool = True, basis: str = "running", rewrite: bool = True, sep: str = " ") -> str:
    """CTE chain ending in ``cls``: every segment row with all O&D columns."""
    leg_gc = haversine_sql("c1.lat", "c1.lon", "c2.lat", "c2.lon")
    flown = "total_segment_distance" if basis == "running" else "journey_total_distance"
    label = (
        "CASE WHEN collapsed THEN od_orig || '-' || od_dest ELSE orig_ap_cd || '-' || destn_ap_cd END"
        if rewrite
        else "orig_ap_cd || '-' || destn_ap_cd"
    )
    return f"""WITH {masters_sql(signed)},
seg AS (SELECT *, row_number() OVER () AS _rid FROM pnr_segments),
legs AS (
  SELECT s.*, d.km AS master_km, COALESCE(d.km, {leg_gc}) AS segment_distance,
         CASE WHEN e.orig IS NULL THEN 0 ELSE 1 END AS is_exception
  FROM seg s
  LEFT JOIN dist d ON s.orig_ap_cd = d.o AND s.destn_ap_cd = d.d
  LEFT JOIN coords c1 ON s.orig_ap_cd = c1.ap_cd_val
  LEFT JOIN coords c2 ON s.destn_ap_cd = c2.ap_cd_val
  LEFT JOIN exc e ON s.orig_ap_cd = e.orig AND s.destn_ap_cd = e.dest),
win AS (
  SELECT *,
    first_value(orig_ap_cd) OVER (PARTITION BY PNRHash ORDER BY {LEG_ORDER_SQL}
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS od_orig,
    last_value(destn_ap_cd) OVER (PARTITION BY PNRHash ORDER BY {LEG_ORDER_SQL}
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS od_dest,
    CAST(SUM(is_exception) OVER (PARTITION BY PNRHash) AS BIGINT) AS is_break_sum,
    CAST(SUM(CAST(segment_distance AS DECIMAL(18,3))) OVER (PARTITION BY PNRHash ORDER BY {LEG_ORDER_SQL})
      AS DOUBLE) AS total_segment_distance,
    CAST(SUM(CAST(segment_distance AS DECIMAL(18,3))) OVER (PARTITION BY PNRHash) AS DOUBLE)
      AS journey_total_distance
  FROM legs),
itin AS (
  SELECT PNRHash, string_agg(OPT_ALN_CD || ' ' || destn_ap_cd, ' ' ORDER BY {LEG_ORDER_SQL}) AS legs_text
  FROM pnr_segments GROUP BY PNRHash),
jd AS (
  SELECT w.*, w.od_orig || '{sep}' || COALESCE(i.legs_text, '') AS journey_operating,
         d.km AS od_master_km, COALESCE(d.km, {haversine_sql('c1.lat', 'c1.lon', 'c2.lat', 'c2.lon')}) AS od_distance
  FROM win w
  LEFT JOIN itin i ON w.PNRHash IS NOT DISTINCT FROM i.PNRHash
  LEFT JOIN dist d ON w.od_orig = d.o AND w.od_dest = d.d
  LEFT JOIN coords c1 ON w.od_orig = c1.ap_cd_val
  LEFT JOIN coords c2 ON w.od_dest = c2.ap_cd_val),
col AS (
  SELECT *, (COALESCE(od_distance > {flown}, false) OR COALESCE(is_break_sum >= 1, false)) AS collapsed FROM jd),
cls AS (
  SELECT *, {label} AS true_od,
         CASE WHEN collapsed THEN od_distance ELSE segment_distance END AS true_od_distance
  FROM col)
"""


OUTPUT_SELECT = """
SELECT PNRHash || '-' || strftime(fl_dt, '%Y-%m-%d') || '-' || CAST(SEG_SEQ_NBR AS VARCHAR) || '-' || OPT_ALN_CD AS id,
       CAST(fl_dt AS TIMESTAMP) AS PNRCreateDate,
       OPT_ALN_CD AS IssueAirlineCode,
       PNRHash AS PNR,
       SEG_SEQ_NBR AS SegSequenceNumber,
       true_od,
       CASE WHEN OPT_ALN_CD = 'EY' THEN true_od END AS online_od,
       od_orig || '-' || od_dest AS online_od_itinerary,
       CASE WHEN OPT_ALN_CD = 'EY' THEN od_distance END AS online_od_distance,
       journey_operating,
       COALESCE(od_orig, orig_ap_cd) AS point_of_commencement,
       COALESCE(od_dest, destn_ap_cd) AS point_of_finish,
       true_od_distance
FROM cls
"""

OD_OUTPUT_SQL = od_base_sql() + OUTPUT_SELECT
OD_OUTPUT_JOURNEY_BASIS_SQL = od_base_sql(basis="journey") + OUTPUT_SELECT
OD_OUTPUT_AS_WRITTEN_SQL = od_base_sql(signed=False, rewrite=False, sep="") + OUTPUT_SELECT

JOURNEY_ENDPOINTS_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, od_orig, od_dest FROM cls"""

JOURNEY_EXCEPTIONS_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, is_exception, is_break_sum FROM cls"""

LEG_DISTANCE_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, master_km, segment_distance FROM cls"""

JOURNEY_DISTANCE_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, od_orig, od_dest, od_master_km, od_distance FROM cls"""

RUNNING_DISTANCE_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, segment_distance, total_segment_distance,
       journey_total_distance FROM cls"""

TRUE_OD_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, collapsed, true_od, true_od_distance FROM cls"""

ONLINE_OD_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, OPT_ALN_CD,
       CASE WHEN OPT_ALN_CD = 'EY' THEN true_od END AS online_od,
       od_orig || '-' || od_dest AS online_od_itinerary,
       CASE WHEN OPT_ALN_CD = 'EY' THEN od_distance END AS online_od_distance
FROM cls"""

SEGMENT_IDENTITY_SQL = """
SELECT PNRHash || '-' || strftime(fl_dt, '%Y-%m-%d') || '-' || CAST(SEG_SEQ_NBR AS VARCHAR) || '-' || OPT_ALN_CD AS id,
       CAST(fl_dt AS TIMESTAMP) AS PNRCreateDate, OPT_ALN_CD AS IssueAirlineCode, PNRHash AS PNR,
       SEG_SEQ_NBR AS SegSequenceNumber
FROM pnr_segments"""

COMMENCEMENT_AND_FINISH_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, COALESCE(od_orig, orig_ap_cd) AS point_of_commencement,
       COALESCE(od_dest, destn_ap_cd) AS point_of_finish FROM cls"""

JOURNEY_ITINERARY_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, journey_operating FROM cls"""

COLLAPSE_BASIS_DIFF_SQL = (
    "WITH r AS (" + od_base_sql() + " SELECT _rid, PNRHash, SEG_SEQ_NBR, true_od, "
    "true_od_distance FROM cls), j AS (" + od_base_sql(basis="journey")
    + " SELECT _rid, true_od, true_od_distance FROM cls) "
    """SELECT r.PNRHash, r.SEG_SEQ_NBR, r.true_od AS running_true_od, r.true_od_distance AS running_distance,
       j.true_od AS journey_true_od, j.true_od_distance AS journey_distance
FROM r JOIN j ON r._rid = j._rid
WHERE r.true_od IS DISTINCT FROM j.true_od OR r.true_od_distance IS DISTINCT FROM j.true_od_distance"""
)

COLLAPSE_RATE_BY_CARRIER_SQL = od_base_sql() + """
SELECT OPT_ALN_CD, COUNT(*) AS legs, COUNT(*) FILTER (WHERE collapsed) AS collapsed_legs,
       COUNT(*) FILTER (WHERE is_break_sum >= 1) AS by_exception,
       COUNT(*) FILTER (WHERE collapsed) / COUNT(*) AS collapse_rate
FROM cls WHERE OPT_ALN_CD IS NOT NULL GROUP BY OPT_ALN_CD"""

TRUE_OD_VOLUME_SQL = "WITH o AS (" + OD_OUTPUT_SQL + """)
SELECT true_od, COUNT(*) AS legs, COUNT(DISTINCT PNR) AS bookings,
       COUNT(*) FILTER (WHERE IssueAirlineCode = 'EY') AS home_legs, SUM(true_od_distance) AS reported_km
FROM o WHERE true_od IS NOT NULL GROUP BY true_od"""

ONLINE_OD_VOLUME_SQL = "WITH o AS (" + OD_OUTPUT_SQL + """)
SELECT online_od, COUNT(*) AS legs, COUNT(DISTINCT PNR) AS bookings, SUM(online_od_distance) AS online_km
FROM o WHERE online_od IS NOT NULL GROUP BY online_od"""

JOURNEY_SUMMARY_SQL = od_base_sql() + """
SELECT PNRHash, COUNT(*) AS legs, any_value(od_orig) AS od_orig, any_value(od_dest) AS od_dest,
       any_value(od_distance) AS od_distance, any_value(journey_total_distance) AS flown_km,
       any_value(is_break_sum) AS exception_legs, COUNT(*) FILTER (WHERE collapsed) AS collapsed_legs,
       any_value(journey_operating) AS journey_operating, MIN(fl_dt) AS first_flight, MAX(fl_dt) AS last_flight,
       COUNT(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS home_legs
FROM cls WHERE PNRHash IS NOT NULL GROUP BY PNRHash"""

JOURNEY_CIRCUITY_SQL = od_base_sql() + """
SELECT PNRHash, COUNT(*) AS legs, any_value(journey_total_distance) AS flown_km, any_value(od_distance) AS od_km,
       CASE WHEN any_value(journey_total_distance) IS NOT NULL AND any_value(od_distance) > 0
            THEN any_value(journey_total_distance) / any_value(od_distance) END AS circuity
FROM cls WHERE PNRHash IS NOT NULL GROUP BY PNRHash"""

CARRIER_TRAFFIC_SQL = od_base_sql() + """
SELECT OPT_ALN_CD, COUNT(*) AS legs, CAST(COALESCE(SUM(PAX_CNT), 0) AS BIGINT) AS passengers,
       COALESCE(SUM(segment_distance), 0) AS km_flown,
       COALESCE(SUM(PAX_CNT * segment_distance), 0) AS rpk,
       COUNT(*) FILTER (WHERE segment_distance IS NULL) AS unresolved_legs
FROM cls WHERE OPT_ALN_CD IS NOT NULL GROUP BY OPT_ALN_CD"""

OD_RUN_AUDIT_SQL = od_base_sql() + """
SELECT (SELECT COUNT(*) FROM pnr_segments) AS segment_rows,
       (SELECT COUNT(*) FROM distance_master) AS distance_rows,
       (SELECT COUNT(*) FROM location_master) AS location_rows,
       (SELECT COUNT(*) FROM backtrack_master) AS backtrack_rows,
       COUNT(*) AS output_rows,
       COUNT(*) FILTER (WHERE master_km IS NULL) AS missing_master_leg,
       COUNT(*) FILTER (WHERE od_master_km IS NULL) AS missing_master_journey,
       COUNT(*) FILTER (WHERE segment_distance IS NULL) AS unresolved_leg,
       COUNT(*) FILTER (WHERE od_distance IS NULL) AS unresolved_journey,
       COUNT(*) FILTER (WHERE PNRHash IS NULL) AS null_booking_rows,
       COUNT(*) FILTER (WHERE SEG_SEQ_NBR IS NULL) AS null_sequence_rows,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM pnr_segments
         WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NOT NULL GROUP BY PNRHash, SEG_SEQ_NBR HAVING COUNT(*) > 1))
         AS tied_sequence_rows
FROM cls"""


def _over(table_sql: str, base: str) -> str:
    """``base`` (a WITH chain over pnr_segments) run over another segment table."""
    return "WITH seg_input AS (" + table_sql + "), " + base.replace("pnr_segments", "seg_input")[len("WITH "):]


def od_after_changes_sql() -> str:
    from odflow.operators.cdc import SEGMENT_CHANGES_MERGE_SQL

    return _over(SEGMENT_CHANGES_MERGE_SQL, od_base_sql()) + OUTPUT_SELECT


def od_change_feed_sql() -> str:
    from odflow.operators.cdc import SEGMENT_CHANGES_MERGE_SQL, SEGMENT_DEDUP_LATEST_SQL

    before = _over(SEGMENT_DEDUP_LATEST_SQL, od_base_sql()) + OUTPUT_SELECT
    others = [c for c in OUTPUT_COLUMNS if c not in ("PNR", "SegSequenceNumber")]
    differs = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in others)
    columns = ", ".join(f"CASE WHEN a.PNR IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in OUTPUT_COLUMNS)
    return f"""
SELECT CASE WHEN b.PNR IS NULL THEN 'I' WHEN a.PNR IS NULL THEN 'D' ELSE 'U' END AS chg_op, {columns}
FROM ({before}) b FULL OUTER JOIN ({od_after_changes_sql()}) a ON a.PNR = b.PNR AND a.SegSequenceNumber = b.SegSequenceNumber
WHERE a.PNR IS NULL OR b.PNR IS NULL OR {differs}"""


def od_month_refresh_sql(month: str = "2026-03") -> str:
    sel = (f" WHERE PNRHash IN (SELECT PNRHash FROM pnr_segments WHERE PNRHash IS NOT NULL"
           f" AND strftime(fl_dt, '%Y-%m') = '{month}')")
    return od_base_sql() + OUTPUT_SELECT + sel


SCAN_SEGMENTS_SQL = "SELECT * FROM pnr_segments"
SCAN_DISTANCES_SQL = "SELECT * FROM distance_master"
SCAN_LOCATIONS_SQL = "SELECT * FROM location_master"
SCAN_EXCEPTIONS_SQL = "SELECT * FROM backtrack_master"

ROW_COUNTS_SQL = """
SELECT table_name, row_count FROM (
  SELECT 'PNR_OD_OUTPUT' AS table_name, COUNT(*) AS row_count FROM pnr_segments
  UNION ALL SELECT 'backtrack_master', COUNT(*) FROM backtrack_master
  UNION ALL SELECT 'distance_master', COUNT(*) FROM distance_master
  UNION ALL SELECT 'location_master', COUNT(*) FROM location_master
  UNION ALL SELECT 'pnr_segments', COUNT(*) FROM pnr_segments)"""

SQL_OVER_VIEWS_SQL = od_base_sql() + """
SELECT OPT_ALN_CD, COUNT(*) AS legs, COUNT(*) FILTER (WHERE collapsed) AS collapsed_legs,
       COUNT(DISTINCT PNRHash) AS journeys
FROM cls WHERE OPT_ALN_CD IS NOT NULL GROUP BY OPT_ALN_CD"""

MISSING_DISTANCES_SQL = od_base_sql() + """
SELECT PNRHash, SEG_SEQ_NBR, orig_ap_cd, destn_ap_cd, od_orig, od_dest, master_km IS NULL AS missing_leg,
       od_master_km IS NULL AS missing_journey, segment_distance, od_distance
FROM cls WHERE master_km IS NULL OR od_master_km IS NULL"""

DISTANCE_COVERAGE_SQL = od_base_sql() + """
SELECT COUNT(*) AS legs, COUNT(*) FILTER (WHERE master_km IS NULL) AS missing_master_leg,
       COUNT(*) FILTER (WHERE od_master_km IS NULL) AS missing_master_journey,
       COUNT(*) FILTER (WHERE segment_distance IS NULL) AS unresolved_leg,
       COUNT(*) FILTER (WHERE od_distance IS NULL) AS unresolved_journey
FROM cls"""
