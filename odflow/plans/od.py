"""The O&D derivation: four inputs in, one row per segment out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from odflow.config import DEFAULT, Options
from odflow.operators.classify import to_output, with_true_od
from odflow.operators.journeys import enrich_journeys
from odflow.operators.masters import Masters, prepare_masters
from odflow.sources.tables import Inputs


def masters_of(inputs: Inputs, opts: Options = DEFAULT) -> Masters:
    return prepare_masters(inputs.distances, inputs.locations, inputs.exceptions, opts)


def classified(segments: DataFrame, masters: Masters, opts: Options = DEFAULT) -> DataFrame:
    """Segments with all journey inputs and the collapse decision."""
    return with_true_od(enrich_journeys(segments, masters, opts), opts)


def derive_od(segments: DataFrame, masters: Masters, opts: Options = DEFAULT, keep_bucket: bool = False) -> DataFrame:
    """The O&D table (lazy): exactly one output row per input segment row.

    Repeated input rows give repeated output rows; reordering input rows or
    repeating master rows changes nothing.  With ``keep_bucket`` the booking
    bucket the rows were shuffled by is kept as a last column, for a
    partitioned write that needs no further exchange.
    """
    from odflow.sources.sinks import BUCKET

    return to_output(classified(segments, masters, opts), opts, keep=[BUCKET] if keep_bucket else None)


def write_od_table(segments: DataFrame, masters: Masters, path: str, opts: Options = DEFAULT,
                   fmt: str = "parquet") -> None:
    """Replace the O&D table at ``path``, partitioned by booking bucket, with as many buckets as its size asks for.

    The derivation already holds each bucket in one task, so the write adds
    no exchange and each bucket folder gets few files.
    """
    from odflow.sources.sinks import BUCKET, COMPACT, bucket_count, with_buckets

    opts = opts.with_(buckets=bucket_count(segments, opts.bucket_bytes))
    rows = with_buckets(derive_od(segments, masters, opts, keep_bucket=True), "PNR", opts.buckets)
    rows.write.format(fmt).mode("overwrite").options(**COMPACT).partitionBy(BUCKET).save(path)


OUTPUT_TABLE = "PNR_OD_OUTPUT"


def run_od_job(spark, base_dir: str, output_dir: str, opts: Options = DEFAULT, fmt: str = "parquet") -> dict:
    """Run the job on the four inputs of one folder; see :func:`run_od_job_on`."""
    from odflow.sources.tables import read_inputs

    return run_od_job_on(read_inputs(spark, base_dir, fmt), output_dir, opts, fmt)


def run_od_job_on(inputs: Inputs, output_dir: str, opts: Options = DEFAULT, fmt: str = "parquet") -> dict:
    """Derive the O&D table of ``inputs`` and replace ``PNR_OD_OUTPUT`` in ``output_dir``.

    ``read_inputs_at`` reads inputs kept in separate places, with declared
    schemas; a missing table or column raises there, before anything is
    written.  The table is written in format ``fmt``, partitioned by booking
    bucket so later refreshes can replace whole bookings.

    Returns the run's metrics: the rows of each input, counted on their own,
    the rows written, and the legs lacking a published leg or journey
    distance, both gathered during the write.
    """
    import os

    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from odflow.operators.audit import row_counts
    from odflow.sources.sinks import BUCKET, COMPACT, bucket_count, with_buckets

    opts = opts.with_(buckets=bucket_count(inputs.segments, opts.bucket_bytes))
    masters = masters_of(inputs, opts)
    observed = Observation("od_output")
    rows = classified(inputs.segments, masters, opts).observe(
        observed,
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if(F.col("master_km").isNull()).alias("missing_master_leg"),
        F.count_if(F.col("od_master_km").isNull()).alias("missing_master_journey"),
    )
    out = with_buckets(to_output(rows, opts, keep=[BUCKET]), "PNR", opts.buckets)
    path = os.path.join(output_dir, OUTPUT_TABLE)
    # Rows arrive clustered by bucket from the derivation's one shuffle.
    out.write.format(fmt).mode("overwrite").options(**COMPACT).partitionBy(BUCKET).save(path)
    counts = row_counts(segment_rows=inputs.segments, distance_rows=inputs.distances, location_rows=inputs.locations,
                        backtrack_rows=inputs.exceptions)
    return {**observed.get, **counts, "path": path}


def read_output(spark, path: str, fmt: str = "parquet"):
    """The written O&D table without its bucket column."""
    from odflow.sources.sinks import BUCKET

    from odflow.operators.classify import OUTPUT_COLUMNS

    return spark.read.format(fmt).load(path).select(*OUTPUT_COLUMNS)
