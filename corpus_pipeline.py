"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, which is written as Parquet and
read again in between. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.frames import stored
from cohortlens.llm.near_dedup import drop_near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.quality import score_quality
from cohortlens.llm.queries import tokenizer_file
from cohortlens.llm.substring_dedup import remove_repeated_words
from cohortlens.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality score, learnt from all labels, calls poor."""
    labels = load_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    return score_quality(docs, labels).where("good").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = remove_repeated_words(docs, joined=False).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", text.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents out in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file(), 4096, 1)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
