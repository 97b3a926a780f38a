"""Writers: whole-table overwrite, bucketed replacement and dated snapshots.

Tables are Parquet.  A written table is complete when its ``_SUCCESS``
marker exists; Spark's commit protocol writes it last, so a job stopped
half-way leaves no marker and the rerun's overwrite replaces the partial
files.  Parquet has no multi-file transaction (a Delta table would give one
where the package is installed: pass ``fmt="delta"``).

Tables that are refreshed per booking are partitioned by ``booking_bucket``,
a hash of the booking key, so a refresh rewrites only the buckets holding
changed bookings and leaves every other file untouched.  The number of buckets
follows the table's size and is stored with it, as metadata of its key column.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BUCKET = "booking_bucket"
DEFAULT_BUCKETS = 64
#: Input bytes that a bucket of a large table is meant for.
BUCKET_BYTES = 1 << 30
#: Write options of the stored tables: booking keys are hexadecimal text, which zstd halves and the default codec does not.
COMPACT = {"parquet.compression": "zstd"}
_BUCKETS_KEY = "booking_buckets"
_UNKNOWN_BYTES = 1 << 62


def booking_bucket(key: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable bucket of a booking key; NULL keys share one bucket."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_count(df: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for a table made from ``df``: one per ``bucket_bytes`` of what is read for it, and never few.

    Adds up Spark's size estimates of the tables behind ``df``, which runs no
    job.  Where a source can't tell its size, the least number is used.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size()))
    return max(DEFAULT_BUCKETS, -(-size // bucket_bytes)) if size < _UNKNOWN_BYTES else DEFAULT_BUCKETS


def with_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` with its number of buckets noted on its key column, where written files keep it."""
    return df.withMetadata(key, {_BUCKETS_KEY: buckets})


def buckets_of(df: DataFrame, key: str) -> int:
    """The number of buckets a stored table was written with."""
    return df.schema[key].metadata.get(_BUCKETS_KEY, DEFAULT_BUCKETS)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a table was written to ``path``, on any file system Spark reads.

    Job markers don't count: replacing single partitions leaves none.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(f.getPath().getName()[0] not in "._" for f in fs.listStatus(folder))


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``.

    With partition columns the rows are rebalanced by them first: each
    partition folder is written by few tasks (few files), while adaptive
    execution splits a partition value that holds too many rows across
    several tasks and merges small ones.
    """
    writer = df.hint("rebalance", *partition_by) if partition_by else df
    w = writer.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition_col: str, fmt: str = "parquet",
    touched: list | None = None, clustered: bool = False,
) -> None:
    """Replace exactly the partitions of ``path`` that ``rows`` holds values for.

    ``rows`` must contain the full new content of each partition it touches and
    may have been derived from ``path`` itself: the new files are written once,
    next to the table, and swapped in when all of them are complete.  A job
    that fails before the swap leaves the table as it was; untouched
    partitions are never rewritten.

    ``touched`` lists partition values that must be replaced even when
    ``rows`` has nothing left for them; those partitions are overwritten
    with an empty file set.  ``clustered`` says the rows already arrive
    grouped by partition value (each value in few tasks), so the write needs
    no rebalancing shuffle.
    """
    written = Observation()
    rows = rows if clustered else rows.hint("rebalance", partition_col)
    (
        rows.observe(written, F.collect_set(partition_col).alias("values"))
        .write.format(fmt)
        .mode("overwrite")
        .options(**COMPACT)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .save(path)
    )
    emptied = set(touched or []) - set(written.get["values"])
    empty = spark.createDataFrame([], rows.drop(partition_col).schema)
    for value in sorted(emptied):
        empty.write.format(fmt).mode("overwrite").save(os.path.join(path, f"{partition_col}={value}"))


def write_snapshot(df: DataFrame, path: str, snapshot: str, fmt: str = "parquet") -> None:
    """Add (or redo) snapshot ``snapshot`` of a table, keeping earlier ones."""
    (
        df.withColumn("snapshot", F.lit(snapshot))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .save(path)
    )
