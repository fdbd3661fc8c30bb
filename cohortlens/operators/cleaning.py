"""Cleaning: deduplication, coercion, catalog and range checks.

The order matters and is kept: exact duplicates are removed on the raw text
first, then values are coerced and blanked. Two raw rows that differ only in a
junk value therefore both survive, even if cleaning makes them identical.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import coerce_numeric

# Numeric columns of the customer extract, stored as text in the raw export.
CUSTOMER_NUMERIC_COLUMNS = (
    "edad",
    "poblacion_zona",
    "num_lineas",
    "ingreso_estimado",
    "antiguedad_meses",
    "descuento_activo",
)
# Allowed values of the categorical customer columns, matched exactly.
SEX_CATALOG = ("M", "F")
MARITAL_CATALOG = ("Soltero/a", "Casado/a", "Divorciado/a")
PLAN_CATALOG = ("Prepago", "Contrato", "Premium")
# Allowed values of the monthly churn label after coercion.
LABEL_CATALOG = (0.0, 1.0)
# Placeholder zone used for customers without a known zone.
ZONE_SENTINEL = "Z99"


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each set of identical rows; NULLs compare equal.

    Runs as a hash aggregate on the whole row with a map-side partial step, so a
    row repeated millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()


def coerce_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Coerce text columns to double in place (see ``coerce_numeric``)."""
    return df.withColumns({c: coerce_numeric(c) for c in columns})


def null_out_of_catalog(df: DataFrame, column: str, allowed: Iterable) -> DataFrame:
    """Blank values outside ``allowed`` (exact match) and keep the row."""
    return df.withColumn(column, F.when(F.col(column).isin(list(allowed)), F.col(column)))


def null_below(df: DataFrame, column: str, lower: float = 0.0) -> DataFrame:
    """Blank values below ``lower``; the bound itself is valid."""
    return df.withColumn(column, F.when(F.col(column) >= F.lit(lower), F.col(column)))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Raw customer extract to the cleaned customer table.

    Exact duplicate rows go first; then the six numeric columns are coerced,
    ``sexo`` and ``estado_civil`` are held to their catalogs and negative tenure
    is blanked. Sentinel zones and repeated customer keys stay, since they are
    findings for the quality report rather than errors to hide.
    """
    return clean_values(drop_exact_duplicates(raw))


def clean_values(raw: DataFrame) -> DataFrame:
    """The value cleaning of ``clean_customers`` without removing duplicate rows.

    For consumers that reduce customers to one row per key anyway: identical
    raw rows clean to identical rows, so a per-key minimum is the same with or
    without them, and the whole-row deduplication shuffle can be skipped.
    """
    coerced = coerce_columns(raw, CUSTOMER_NUMERIC_COLUMNS)
    listed = null_out_of_catalog(null_out_of_catalog(coerced, "sexo", SEX_CATALOG), "estado_civil", MARITAL_CATALOG)
    return null_below(listed, "antiguedad_meses")


def iqr_outlier_flags(
    df: DataFrame, value_column: str, keep_columns: Iterable[str], factor: float = 1.5
) -> DataFrame:
    """Flag rows whose coerced value lies strictly outside the interquartile fences.

    Quartiles are exact and interpolated over all non-NULL values (repeats
    count). The fences enter the plan as a scalar subquery, computed once, so
    every row is tested against the same bounds without a join. A NULL or
    unparseable value is never an outlier.
    """
    from cohortlens.operators.ranks import exact_quantiles

    x = coerce_numeric(value_column)
    values = df.select(F.lit("all").alias("__k"), x.alias("__x")).where(F.col("__x").isNotNull())
    q = exact_quantiles(values, ["__k"], "__x", {"q1": 0.25, "q3": 0.75})
    quartiles = q.select(F.struct("q1", "q3")).scalar()
    q1, q3 = quartiles.getField("q1"), quartiles.getField("q3")
    low = q1 - F.lit(factor) * (q3 - q1)
    high = q3 + F.lit(factor) * (q3 - q1)
    return df.select(
        *keep_columns,
        F.coalesce((x < low) | (x > high), F.lit(False)).alias("is_outlier"),
    )
