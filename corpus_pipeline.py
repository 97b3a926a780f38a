"""From raw documents to packed training sequences.

The stages drop toxic documents, drop lines that many documents repeat, keep one
document of each near-duplicate group, order what is left by the target weights
of its sources and pack it into token sequences.  Each stage's result is written
as Parquet and read again by the next.  A run that is given a folder can be
repeated after a failure and goes on after the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm import line_dedup, mixing, near_duplicates, packing, queries, toxicity
from odflow.llm.storage import discard, finished, new_folder, passing_tables, write


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    return toxicity.keep_clean(docs, toxicity.learn(docs, queries.training_labels(spark, sf_dir)))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them hold; the last holder keeps them."""
    kept = line_dedup.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with their ``slot`` and ``place`` in the order that gives every stretch the target mix of sources."""
    return mixing.mix(docs).drop("block")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, as pieces of documents, numbered in the mixed order.

    The documents are sorted here, as written files are not read back in the order of their rows.
    """
    return packing.pack(docs.orderBy("slot", "place", "doc_id"), queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces.

    ``folder`` names this run and keeps its results; it has to be one that all
    machines see.  A run with the folder of an earlier one takes over that one's
    last finished stage, so use a new folder for new documents.  Without it,
    every run starts from the documents.

    A stage's result is deleted when the next one is written.  Results that an
    earlier run left are not, nor are parts of a stage that it broke off in.
    """
    folder = (folder or new_folder(spark, "pipeline")).rstrip("/")
    docs, before, start = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), None, 0
    for number in range(len(STAGES), 0, -1):
        if done := finished(spark, f"{folder}/{number}-{STAGES[number - 1][0]}-*"):
            docs, start = spark.read.parquet(done), number
            break
    for number, (name, stage) in enumerate(STAGES[start:], start + 1):
        with passing_tables(spark):
            result = write(stage(spark, docs, sf_dir), f"{folder}/{number}-{name}-{uuid.uuid4().hex}")
        if before:
            discard(spark, before)
        docs, before = result.rows, result
    return docs
