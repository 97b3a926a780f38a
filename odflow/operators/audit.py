"""Run audits: row counts, missing distances, NULL keys and tied sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_COLUMNS = [
    "segment_rows", "distance_rows", "location_rows", "backtrack_rows", "output_rows",
    "missing_master_leg", "missing_master_journey", "unresolved_leg", "unresolved_journey",
    "null_booking_rows", "null_sequence_rows", "tied_sequence_rows",
]


def distance_coverage_metrics() -> list:
    """Aggregates over a classified frame: the counts a run reports."""
    return [
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("master_km").isNull()).alias("missing_master_leg"),
        F.count_if(F.col("od_master_km").isNull()).alias("missing_master_journey"),
        F.count_if(F.col("segment_distance").isNull()).alias("unresolved_leg"),
        F.count_if(F.col("od_distance").isNull()).alias("unresolved_journey"),
        F.count_if(F.col("PNRHash").isNull()).alias("null_booking_rows"),
        F.count_if(F.col("SEG_SEQ_NBR").isNull()).alias("null_sequence_rows"),
    ]


def tied_sequence_rows(segments: DataFrame) -> DataFrame:
    """One value: rows whose non-NULL (booking, sequence) pair occurs more than once."""
    per_key = (
        segments.where(F.col("PNRHash").isNotNull() & F.col("SEG_SEQ_NBR").isNotNull())
        .groupBy("PNRHash", "SEG_SEQ_NBR")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("tied_sequence_rows"))


def row_counts(**tables: DataFrame) -> dict[str, int]:
    """Row counts of several tables, each repeats included, in one job."""
    parts = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table")).groupBy("table").count()
        parts = part if parts is None else parts.unionByName(part)
    found = {r["table"]: r["count"] for r in parts.collect()} if parts is not None else {}
    return {name: int(found.get(name, 0)) for name in tables}


def run_audit(spark: SparkSession, classified: DataFrame, segments: DataFrame, distances: DataFrame,
              locations: DataFrame, exceptions: DataFrame) -> DataFrame:
    """One-row run summary of an O&D derivation.

    The per-segment counts come from one aggregate over the classified
    segments; the input counts and the tie count are separate aggregates whose
    single values are attached as literals, so a row lost on the way shows.
    """
    counts = row_counts(segment=segments, distance=distances, location=locations, backtrack=exceptions)
    tied = tied_sequence_rows(segments).first()["tied_sequence_rows"]
    stats = classified.agg(*distance_coverage_metrics())
    return stats.select(
        F.lit(counts["segment"]).cast("bigint").alias("segment_rows"),
        F.lit(counts["distance"]).cast("bigint").alias("distance_rows"),
        F.lit(counts["location"]).cast("bigint").alias("location_rows"),
        F.lit(counts["backtrack"]).cast("bigint").alias("backtrack_rows"),
        "output_rows", "missing_master_leg", "missing_master_journey", "unresolved_leg",
        "unresolved_journey", "null_booking_rows", "null_sequence_rows",
        F.lit(tied).cast("bigint").alias("tied_sequence_rows"),
    )
