"""Intermediate tables in the cluster's shared folder, and row keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.session import checkpoint_root

#: Keys of rows without an id start here, above any id a table assigns.
NAMELESS = 1 << 62


class Stored(NamedTuple):
    """A written table: its rows as read back, and its folder."""

    rows: DataFrame
    path: str


_passing: ContextVar[list[Stored] | None] = ContextVar("passing", default=None)


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/odflow-llm/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> Stored:
    """Write ``df`` and read it back: cuts the lineage and survives lost executors."""
    stored = write(df, new_folder(df.sparkSession, label))
    if (passing := _passing.get()) is not None:
        passing.append(stored)
    return stored


def write(df: DataFrame, path: str) -> Stored:
    """Write ``df`` to a folder that does not exist yet, and read it back."""
    df.write.parquet(path)
    return Stored(df.sparkSession.read.schema(df.schema).parquet(path), path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that operators store inside this block once it ends; results must be written by then."""
    made: list[Stored] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for stored in made:
            discard(spark, stored)


def finished(spark: SparkSession, pattern: str) -> str | None:
    """A completely written table among the folders that match ``pattern``, if there is one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def discard(spark: SparkSession, stored: Stored) -> None:
    """Delete a table that this run wrote and has read for the last time."""
    path = spark._jvm.org.apache.hadoop.fs.Path(stored.path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def row_key(row_id: Column, text: Column) -> Column:
    """The id as a long; rows without one are named by a hash of their text, above all ids."""
    named_by_text = F.xxhash64(text).bitwiseAND(F.lit(NAMELESS - 1)) + F.lit(NAMELESS)
    return F.coalesce(row_id.cast("long"), named_by_text)


def key_to_id(key: Column) -> Column:
    """The id a key was made from; NULL where the row had none."""
    return F.when(key < F.lit(NAMELESS), key)
