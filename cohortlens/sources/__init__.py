"""Readers and writers: stored tables, delimited-text ingest, shared scratch storage."""

from cohortlens.sources.csv import MISSING_TOKENS, infer_column_types, ingest_delimited, read_delimited_text
from cohortlens.sources.storage import scratch_path
from cohortlens.sources.tables import load_table

__all__ = [
    "MISSING_TOKENS",
    "infer_column_types",
    "ingest_delimited",
    "read_delimited_text",
    "scratch_path",
    "load_table",
]
