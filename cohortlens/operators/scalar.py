"""Attaching the values of a one-row aggregate to another table.

Global totals (a sample size, fences, tie terms) are needed beside every row
of a per-group or per-value table. Joining on a constant key would plan a
cartesian or nested-loop join; a scalar subquery is evaluated once per
execution and read by every task, with no join at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalar_columns(df: DataFrame, one_row: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``columns`` of ``one_row`` (all by default) added to every row.

    ``one_row`` must hold at most one row (a global aggregate, or a grouped one
    over a single group); with no row the values are NULL.
    """
    columns = list(one_row.columns if columns is None else columns)
    value = one_row.select(F.struct(*[F.col(c) for c in columns]).alias("__s")).scalar()
    return df.select("*", *[value.getField(c).alias(c) for c in columns])
