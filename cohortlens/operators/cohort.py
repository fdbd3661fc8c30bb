"""The churn cohort: panel rollup, the analytic table and churn rates.

The monthly label panel is rolled up to one row per customer before the join,
so the join is many-to-one and the customer row count is preserved. The rollup
is a grouped aggregate with a map-side partial step: a generic account holding
a large share of the panel collapses to one partial row per task before the
shuffle, so it cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import coerce_numeric, parse_iso_date, percent
from cohortlens.operators.cleaning import clean_customers

KEY = "cliente_id"
TARGET = "ever_churn"
# Customer attributes compared against churn, one segment table each.
SEGMENT_COLUMNS = (
    "region",
    "tipo_zona",
    "sexo",
    "estado_civil",
    "tipo_plan",
    "tipo_dispositivo",
    "descuento_activo",
)


def typed_panel(panel: DataFrame) -> DataFrame:
    """Panel with ``churn`` as a double label and ``fecha`` as a date."""
    return panel.withColumns({"churn": coerce_numeric("churn"), "fecha": parse_iso_date("fecha")})


def rollup_panel(panel: DataFrame, key: str = KEY) -> DataFrame:
    """Customer-month panel to one row per customer key.

    ``ever_churn`` is the largest label (a 2 stays 2, all-NULL gives NULL),
    ``n_obs_target`` counts rows including repeats and NULL labels, and the
    first and last months are the earliest and latest dates. Rows without a key
    are dropped, so the result has no NULL key.
    """
    typed = typed_panel(panel.where(F.col(key).isNotNull()))
    return typed.groupBy(key).agg(
        F.max("churn").alias("ever_churn"),
        F.count(F.lit(1)).alias("n_obs_target"),
        F.min("fecha").alias("first_target_month"),
        F.max("fecha").alias("last_target_month"),
    )


def attach_target(customers: DataFrame, rollup: DataFrame, key: str = KEY) -> DataFrame:
    """Left join customers to their rolled-up label; every customer row is kept.

    No broadcast hint: both sides grow with the number of customers. Adaptive
    execution switches to a broadcast at run time only when the measured size
    is small, and splits a skewed customer partition if one appears.
    """
    return customers.join(rollup, on=key, how="left")


def churn_analytic_table(raw_customers: DataFrame, raw_panel: DataFrame) -> DataFrame:
    """Cleaned customers with ``ever_churn``, ``n_obs_target`` and the first and last month."""
    return attach_target(clean_customers(raw_customers), rollup_panel(raw_panel))


def rate_by_group(df: DataFrame, groups: Sequence[str], target: str = TARGET) -> DataFrame:
    """Churn count, sum and rate per group, highest rate first.

    Rows with a NULL group or label are left out. ``n_customers`` counts rows,
    ``n_churn`` sums the label and ``churn_rate`` is ``100 * n_churn / n_customers``.
    """
    groups = list(groups)
    kept = df.where(F.col(target).isNotNull())
    for g in groups:
        kept = kept.where(F.col(g).isNotNull())
    return (
        kept.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum(target).cast("double").alias("n_churn"))
        .withColumn("churn_rate", percent("n_churn", "n_customers"))
        .orderBy(F.desc("churn_rate"), *[F.asc(g) for g in groups])
    )


def as_text(column: str) -> Column:
    """A column as text; doubles are written like ``0.0`` so flags read as levels."""
    return F.col(column).cast("string")


def long_levels(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Stack several columns into (``variable``, ``level``) text pairs, one scan for all."""
    stacked = df.select(
        *extra,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("variable"), as_text(c).alias("level")) for c in columns])
        ).alias("__v"),
    )
    return stacked.select(*extra, "__v.variable", "__v.level")


def rate_by_segments(df: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS, target: str = TARGET) -> DataFrame:
    """Churn rate per level of several attributes in one long table.

    One scan stacks all attributes; NULL levels and labels are dropped per
    attribute; one grouped aggregate with partial aggregation covers them all.
    """
    long = long_levels(df, columns, extra=[target]).where(
        F.col("level").isNotNull() & F.col(target).isNotNull()
    )
    return (
        long.groupBy("variable", "level")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum(target).cast("double").alias("n_churn"))
        .withColumn("churn_rate", percent("n_churn", "n_customers"))
        .orderBy("variable", F.desc("churn_rate"), "level")
    )


def missing_target_count(analytic: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows of the analytic table and how many carry no label.

    A customer without panel rows and one whose labels are all NULL both
    count, which an anti join on the key would miss.
    """
    return analytic.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(target).isNull()).alias("n_missing_target"),
    )


def target_distribution(analytic: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows per label value, NULL included as a class, with their share of all rows."""
    from cohortlens.operators.profile import with_share

    counts = analytic.groupBy(target).agg(F.count(F.lit(1)).alias("n_customers"))
    return with_share(counts, "n_customers", "pct_customers").orderBy(F.asc_nulls_last(target))
