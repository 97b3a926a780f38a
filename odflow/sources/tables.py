"""Declared schemas of the input tables and readers that enforce them.

Each input has an explicit ``StructType``, so that its types never depend on how
it was stored and a missing column fails before any write.
Column names keep the source system's spelling and case.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENTS = T.StructType(
    [
        T.StructField("PNRHash", T.StringType()),
        T.StructField("SEG_SEQ_NBR", T.IntegerType()),
        T.StructField("orig_ap_cd", T.StringType()),
        T.StructField("destn_ap_cd", T.StringType()),
        T.StructField("fl_dt", T.DateType()),
        T.StructField("OPT_ALN_CD", T.StringType()),
        T.StructField("MKT_ALN_CD", T.StringType()),
        T.StructField("FLT_NBR", T.IntegerType()),
        T.StructField("CABIN_CD", T.StringType()),
        T.StructField("PAX_CNT", T.IntegerType()),
        T.StructField("SSR_TXT", T.StringType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)

CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("PNRHash", T.StringType()),
        T.StructField("SEG_SEQ_NBR", T.IntegerType()),
        T.StructField("chg_op", T.StringType()),
        T.StructField("orig_ap_cd", T.StringType()),
        T.StructField("destn_ap_cd", T.StringType()),
        T.StructField("fl_dt", T.DateType()),
        T.StructField("OPT_ALN_CD", T.StringType()),
        T.StructField("change_ts", T.TimestampType()),
    ]
)

DISTANCES = T.StructType(
    [
        T.StructField("airport_origin_code", T.StringType()),
        T.StructField("airport_destination_code", T.StringType()),
        T.StructField("distance_in_km", T.DoubleType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("ap_cd_val", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("ap_nm", T.StringType()),
        T.StructField("ctry_cd", T.StringType()),
    ]
)

EXCEPTIONS = T.StructType(
    [
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
    ]
)

SCHEMAS = {
    "pnr_segments": SEGMENTS,
    "pnr_changes": CHANGES,
    "distance_master": DISTANCES,
    "location_master": LOCATIONS,
    "backtrack_master": EXCEPTIONS,
}

# Columns the O&D derivation cannot run without, per input table.
REQUIRED = {
    "pnr_segments": ["PNRHash", "SEG_SEQ_NBR", "orig_ap_cd", "destn_ap_cd", "fl_dt", "OPT_ALN_CD"],
    "pnr_changes": ["change_id", "PNRHash", "SEG_SEQ_NBR", "chg_op", "change_ts"],
    "distance_master": ["airport_origin_code", "airport_destination_code", "distance_in_km"],
    "location_master": ["ap_cd_val", "latitude", "longitude"],
    "backtrack_master": ["orig", "dest"],
}


class MissingColumnError(ValueError):
    """An input table lacks a column the job needs."""


def require_columns(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail early, before any action, when ``df`` lacks one of ``columns``.

    Names are compared case-insensitively, the way Spark resolves them.
    """
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {table} lacks required columns {missing}; has {df.columns}")
    return df


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read input table ``name`` from ``path`` with its declared columns and types.

    The table's own schema is read first and a missing required column raises
    :class:`MissingColumnError` instead of silently reading NULLs.  The declared
    types are then applied by casts, as transactional formats such as Delta
    keep a schema of their own and refuse one given to the reader; a cast to
    the type a column already has costs nothing.  Absent optional columns are
    filled with typed NULLs.
    """
    found = spark.read.format(fmt).load(path)
    require_columns(found, REQUIRED[name], name)
    present = {c.lower() for c in found.columns}
    return found.select(
        *[(F.col(f.name) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
    )


@dataclass(frozen=True)
class Inputs:
    """The four inputs of the O&D job."""

    segments: DataFrame
    distances: DataFrame
    locations: DataFrame
    exceptions: DataFrame


def read_inputs(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Inputs:
    """Read segments and the three masters from ``base_dir``."""
    names = ("pnr_segments", "distance_master", "location_master", "backtrack_master")
    return read_inputs_at(spark, *(table_path(base_dir, name) for name in names), fmt=fmt)


def read_inputs_at(
    spark: SparkSession, segments: str, distances: str, locations: str, exceptions: str, fmt: str = "parquet"
) -> Inputs:
    """Read segments and the three masters, each from a path of its own."""
    return Inputs(
        segments=read_table(spark, segments, "pnr_segments", fmt),
        distances=read_table(spark, distances, "distance_master", fmt),
        locations=read_table(spark, locations, "location_master", fmt),
        exceptions=read_table(spark, exceptions, "backtrack_master", fmt),
    )


def read_changes(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the segment change feed from ``base_dir``."""
    return read_table(spark, table_path(base_dir, "pnr_changes"), "pnr_changes", fmt)


def register_views(inputs: Inputs) -> None:
    """Make the inputs queryable from SQL under their table names."""
    inputs.segments.createOrReplaceTempView("pnr_segments")
    inputs.distances.createOrReplaceTempView("distance_master")
    inputs.locations.createOrReplaceTempView("location_master")
    inputs.exceptions.createOrReplaceTempView("backtrack_master")
