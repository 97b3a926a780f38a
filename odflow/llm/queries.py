"""The corpus operators applied to the tables of a folder, with production parameters.

Every function takes the session and the folder that holds the tables as
``<table>.parquet``, reads whole tables and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm import chat, fingerprints, html_text, language, line_dedup, mixing, near_duplicates, nearest, packing, phrases, repetitions, toxicity, warc


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels to learn from: all but the third of the ids that is held out."""
    return _read(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")


def held_out():
    """True for the third of document ids kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, rewritten record by record and read back."""
    return warc.archive_pages(_read(spark, folder, "pages"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_read(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), shingle_size=3, percent=85)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents before and after half of each is replaced from the next one."""
    return fingerprints.compare_with_edits(fingerprints.with_next_text(_read(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, over all vectors, of every fiftieth vector."""
    return nearest.top_matches(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """All conversations formatted with the default template, then read back and digested."""
    return chat.read_back(chat.format_conversations(conversations))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines found in three or more documents are dropped."""
    kept = line_dedup.drop_common_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out third of the labels."""
    docs = _read(spark, folder, "documents")
    model = toxicity.learn(docs, training_labels(spark, folder))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_read(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a corpus mixed by tempered source weights."""
    return mixing.mix(_read(spark, folder, "documents")).select("doc_id", "source", "slot", "block", "place")


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt without a held-out fifth of them."""
    docs = _read(spark, folder, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.learn(docs.where(~apart), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return language.identify(docs, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that bind most firmly in each language."""
    return phrases.collocations(_read(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the strongest one and digests of all runs and of the text without repeats."""
    found = repetitions.collapse_runs(docs).withColumn("best", repetitions.strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
