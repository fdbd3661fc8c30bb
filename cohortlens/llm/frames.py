"""Carrying whole document rows through the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.storage import scratch_path

NO_ID = -(1 << 63)


def packed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text``, ``row_hash`` and all columns but the text as one struct ``rest``.

    The fixed names keep the operators clear of whatever else a table holds.
    A NULL id counts as smaller than all others. ``row_hash`` tells rows apart
    that share an id; rows equal in id and text are interchangeable.
    """
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c != text_column]
    return docs.select(
        F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(NO_ID)).alias("id"),
        F.col(f"`{text_column}`").alias("text"),
        F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`")).alias("row_hash"),
        F.struct(*others).alias("rest"),
    )


def unpacked(frame: DataFrame, docs: DataFrame, text_column: str, added: list[str]) -> DataFrame:
    """The columns of ``docs`` again, then those in ``added``, which replace columns of the same name."""
    kept = [(F.col("text") if c == text_column else F.col(f"rest.`{c}`")).alias(c) for c in docs.columns if c not in added]
    return frame.select(*kept, *added)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of the
    steps before.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def same_row(left: DataFrame, right: DataFrame):
    """Join condition on ``id`` and ``row_hash``."""
    return (left["id"] == right["id"]) & (left["row_hash"] == right["row_hash"])
