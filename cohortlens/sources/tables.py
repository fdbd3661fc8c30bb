"""Loading the stored input tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir`` (``<data_dir>/<name>.parquet``).

    Parquet keeps filters and column selection pushed into the scan, so callers
    select only what they need and Spark reads only those columns.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
