"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds the tables and returns
one row per document, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import find_benchmark_items
from cohortlens.llm.filter_audit import failed_filters, filter_interactions
from cohortlens.llm.line_dedup import drop_repeated_lines
from cohortlens.llm.near_dedup import near_duplicate_groups
from cohortlens.llm.neighbours import nearest_neighbours
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.quality import score_quality
from cohortlens.llm.resampling import draw_like_target
from cohortlens.llm.substring_dedup import remove_repeated_words
from cohortlens.llm.suffix_array_dedup import remove_repeated_bytes
from cohortlens.llm.url_filter import judge_urls
from cohortlens.llm.warc import archive_round_trip
from cohortlens.sources.tables import load_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings."""
    cut = remove_repeated_bytes(load_table(spark, folder, "documents"), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(load_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word windows of earlier documents."""
    cut = remove_repeated_words(load_table(spark, folder, "documents"), 13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(load_table(spark, folder, "documents"), 3, 85).drop("row_hash")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in the documents that holds a benchmark item."""
    return find_benchmark_items(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark")).drop("row_hash")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which URL rule applies to each page, and whether it may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(load_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(load_table(spark, folder, "documents"), tokenizer_file(), 4096, 1)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records read back from web archives that hold all pages."""
    return archive_round_trip(load_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from two thirds of the labels.

    Documents are dealt to thirds by the CRC-32 of their id; the third with
    remainder 1 is held out for measuring the score.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = load_table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    scored = score_quality(load_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes in every order of them, per language."""
    labels = load_table(spark, folder, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")
    )
    return filter_interactions(failed_filters(load_table(spark, folder, "documents")), labels)


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return draw_like_target(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that an earlier one has."""
    cut = drop_repeated_lines(load_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
