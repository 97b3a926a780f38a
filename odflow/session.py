"""Where jobs keep the tables they write.

Jobs that persist a table (the O&D output, a merged segment table, stream
state) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  The same folder serves ``DataFrame.checkpoint``
to cut long lineages in iterative jobs.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the session names none, because a job writing to a
    machine-local folder would lose its output when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(root)
    return root


def table_home(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder for the tables job ``job`` writes when reading ``source_dir``.

    The name depends only on the job and its input folder, so a rerun finds
    and replaces its earlier output instead of piling up copies.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.abspath(source_dir)).strip("_")
    return os.path.join(checkpoint_root(spark), "odflow-tables", tag, job)
