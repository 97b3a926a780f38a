"""A hand-built set of journeys covering each branch of the O&D decision.

Distances are invented round numbers and coordinates approximate; the rows
are made up for the test.
"""

import datetime

DAY = datetime.date(2024, 3, 1)

DISTANCES = [
    ("AUH", "LHR", 5500.0), ("AUH", "LHR", 5600.0), ("LHR", "AUH", 5500.0), ("BOM", "AUH", 2000.0),
    ("AUH", "BOM", 2000.0), ("BOM", "LHR", 7200.0), ("DEL", "AUH", 2300.0), ("DEL", "BOM", 1100.0),
]
EXCEPTIONS = [("AUH", "BOM"), ("AUH", "BOM"), (None, "LHR")]
LOCATIONS = [
    ("AUH", "24.25.59N", "054.39.04E"), ("LHR", "51.28.39N", "000.27.41W"), ("JFK", "40.38.23N", "073.46.44W"),
    ("SYD", "33.56.46S", "151.10.38E"), ("BOM", "19.05.19N", "072.52.05E"), ("DEL", "28.33.59N", "077.06.11E"),
    ("BAD", "24.25N", None),
]
# booking, sequence, origin, destination, carrier
SEGMENTS = [
    ("G1", 1, "AUH", "LHR", "EY"),
    ("G2", 1, "BOM", "AUH", "EY"), ("G2", 2, "AUH", "LHR", "XA"),
    ("G3", 1, "DEL", "AUH", "EY"), ("G3", 2, "AUH", "BOM", "EY"),
    ("G4", 1, "AUH", "LHR", "EY"), ("G4", 2, "LHR", "AUH", "EY"),
    ("G5", 1, "SYD", "JFK", "XA"),
    ("G6", 1, "AUH", "ZZZ", "EY"), ("G6", 2, "ZZZ", "LHR", "XA"),
    ("G7", 1, "BOM", "AUH", "EY"), ("G7", 2, "LHR", "JFK", "XA"),
    ("G8", 1, None, "AUH", None), ("G8", 2, "AUH", "LHR", "EY"),
]
# (booking, sequence) -> (true_od, true_od_distance, journey_operating)
EXPECTED = {
    ("G1", 1): ("AUH-LHR", 5500.0, "AUH EY LHR"),
    ("G2", 1): ("BOM-LHR", 7200.0, "BOM EY AUH XA LHR"),
    ("G2", 2): ("AUH-LHR", 5500.0, "BOM EY AUH XA LHR"),
    ("G3", 1): ("DEL-BOM", 1100.0, "DEL EY AUH EY BOM"),
    ("G3", 2): ("DEL-BOM", 1100.0, "DEL EY AUH EY BOM"),
    ("G4", 1): ("AUH-LHR", 5500.0, "AUH EY LHR EY AUH"),
    ("G4", 2): ("LHR-AUH", 5500.0, "AUH EY LHR EY AUH"),
    ("G5", 1): ("SYD-JFK", 16013.527, "SYD XA JFK"),
    ("G6", 1): ("AUH-ZZZ", None, "AUH EY ZZZ XA LHR"),
    ("G6", 2): ("ZZZ-LHR", None, "AUH EY ZZZ XA LHR"),
    ("G7", 1): ("BOM-JFK", 12532.276, "BOM EY AUH XA JFK"),
    ("G7", 2): ("BOM-JFK", 12532.276, "BOM EY AUH XA JFK"),
    ("G8", 1): (None, None, None),
    ("G8", 2): ("AUH-LHR", 5500.0, None),
}


def frames(spark):
    from odflow.sources.tables import DISTANCES as DS, EXCEPTIONS as ES, LOCATIONS as LS, SEGMENTS as SS

    seg_rows = [(p, s, o, d, DAY, c, c, 1, "Y", 1, None, datetime.datetime(2024, 1, 1)) for p, s, o, d, c in SEGMENTS]
    return (
        spark.createDataFrame(seg_rows, SS),
        spark.createDataFrame(DISTANCES, DS),
        spark.createDataFrame([(a, b, c, None, None) for a, b, c in LOCATIONS], LS),
        spark.createDataFrame(EXCEPTIONS, ES),
    )
