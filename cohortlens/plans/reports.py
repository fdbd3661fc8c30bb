"""Whole studies as one job each: every section of a study in one long result table.

A report runs many analyses over the same base table (the analytic table for
the churn study, the cleaned customers for the profile). The base table is
materialised once with a reliable ``checkpoint()`` into the session's shared
checkpoint folder, which cuts the lineage so that every section reads the
same stored rows and a lost executor does not recompute the cleaning.

Each section's rows are flattened to ``section, item, metric, value, text``:
``item`` identifies the row within the section (its key columns joined by
``|``), ``metric`` names the column, and the value sits in ``value`` when it is
numeric or in ``text`` otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortlens.functions.numeric import coerce_numeric
from cohortlens.operators import association, cohort, distribution, profile, quality, ranks
from cohortlens.operators.cleaning import CUSTOMER_NUMERIC_COLUMNS, MARITAL_CATALOG, PLAN_CATALOG, clean_customers
from cohortlens.plans import analyses
from cohortlens.plans.inputs import raw_customers, raw_panel
from cohortlens.sources.storage import checkpoint_root

REPORT_SCHEMA = "section string, item string, metric string, value double, text string"


def flatten(df: DataFrame, section: str, keys: Sequence[str]) -> DataFrame:
    """One row per (row of ``df``, non-key column) in the report layout."""
    keys = list(keys)
    metrics = [c for c in df.columns if c not in keys]
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys else F.lit("")
    entries = []
    for c in metrics:
        numeric = isinstance(df.schema[c].dataType, NumericType)
        entries.append(
            F.struct(
                F.lit(c).alias("metric"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("value"),
                (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("text"),
            )
        )
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*entries)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def churn_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes go with churn: reconcile, audit, clean, roll up, describe, test, present."""
    checkpoint_root(spark)
    customers, panel = raw_customers(spark, data_dir), raw_panel(spark, data_dir)
    analytic = cohort.churn_analytic_table(customers, panel).checkpoint()
    parts = [
        flatten(quality.key_cardinality({"clientes": customers, "churn_target": panel}), "reconcile_keys", ["tabla"]),
        flatten(quality.date_horizon(panel), "reconcile_months", []),
        flatten(quality.key_set_difference(customers, panel), "reconcile_key_sets", []),
        flatten(quality.missing_summary(customers), "missing_customers", ["column"]),
        flatten(quality.missing_summary(panel), "missing_panel", ["column"]),
        flatten(quality.cross_table_quality_report(customers, panel), "audit", ["check"]),
        flatten(cohort.missing_target_count(analytic), "join", []),
        flatten(cohort.target_distribution(analytic), "target", ["ever_churn"]),
        flatten(
            profile.describe_numeric(analytic, (*analyses.NUMERIC_SCREEN, "n_obs_target")), "describe", ["variable"]
        ),
        flatten(
            distribution.box_stats(
                profile.stack_values(analytic, analyses.CHURN_BOXES, extra=["ever_churn"]).where(
                    F.col("ever_churn").isNotNull()
                ),
                ["variable", "ever_churn"],
                "value",
            ),
            "boxes_by_churn",
            ["variable", "ever_churn"],
        ),
        flatten(cohort.rate_by_segments(analytic, analyses.SEGMENTS), "segment_rates", ["variable", "level"]),
        flatten(analyses.screen_numeric(analytic), "numeric_tests", ["variable"]),
        flatten(association.categorical_screening(analytic, analyses.CATEGORICAL_SCREEN), "categorical_tests", ["variable"]),
        flatten(cohort.rate_by_group(analytic, ["tipo_plan"]), "rate_by_plan", ["tipo_plan"]),
        flatten(cohort.rate_by_group(analytic, ["tipo_zona"]), "rate_by_zone_type", ["tipo_zona"]),
    ]
    return _union(parts)


def customer_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the customer table sound, and how do segments differ: audit, clean, describe, test, correlate."""
    checkpoint_root(spark)
    raw = raw_customers(spark, data_dir)
    cleaned = clean_customers(raw).checkpoint()
    discounts = association.crosstab(cleaned, "tipo_plan", "descuento_activo")
    parts = [
        flatten(quality.missing_summary(raw), "missing", ["column"]),
        flatten(quality.customer_quality_report(raw), "audit", ["check"]),
        flatten(quality.dedup_retention(raw), "dedup", []),
        flatten(profile.describe_numeric(cleaned, analyses.PROFILE_NUMERIC), "describe", ["variable"]),
        flatten(profile.describe_all(cleaned, analyses.PROFILE_NUMERIC, analyses.PROFILE_TEXT), "describe_all", ["variable"]),
        flatten(profile.frequency_table(cleaned, analyses.SEGMENTS), "frequencies", ["variable", "value"]),
        flatten(distribution.histogram(cleaned, "edad", 20), "age_histogram", ["bin"]),
        flatten(distribution.histogram(cleaned, "ingreso_estimado", 30), "income_histogram", ["bin"]),
        flatten(distribution.histogram(cleaned, "antiguedad_meses", 24), "tenure_histogram", ["bin"]),
        flatten(distribution.kde_curve(cleaned, "edad", 200, 20), "age_density", ["point"]),
        flatten(distribution.kde_curve(cleaned, "ingreso_estimado", 200, 30), "income_density", ["point"]),
        flatten(distribution.kde_curve(cleaned, "antiguedad_meses", 200, 24), "tenure_density", ["point"]),
        flatten(profile.counts_by_value(cleaned, "num_lineas"), "lines_counts", ["num_lineas"]),
        flatten(distribution.box_stats(cleaned, [], "ingreso_estimado"), "income_box", []),
        flatten(distribution.box_stats(cleaned, [], "antiguedad_meses"), "tenure_box", []),
        flatten(
            distribution.box_stats_by_levels(cleaned, "tipo_plan", "ingreso_estimado", PLAN_CATALOG),
            "income_box_by_plan",
            ["tipo_plan"],
        ),
        flatten(ranks.kruskal_wallis(cleaned, "tipo_plan", "ingreso_estimado", PLAN_CATALOG), "income_by_plan_test", []),
        flatten(profile.group_summary(cleaned, "tipo_plan", "ingreso_estimado"), "income_by_plan", ["tipo_plan"]),
        flatten(discounts, "discount_by_plan", ["tipo_plan", "descuento_activo"]),
        flatten(association.row_share(discounts, "tipo_plan", "descuento_activo"), "discount_by_plan_share", ["tipo_plan", "descuento_activo"]),
        flatten(association.chi_square_test(cleaned, "tipo_plan", "descuento_activo"), "discount_by_plan_test", []),
        flatten(ranks.kruskal_wallis(cleaned, "estado_civil", "num_lineas", MARITAL_CATALOG), "lines_by_marital_test", []),
        flatten(profile.group_summary(cleaned, "estado_civil", "num_lineas"), "lines_by_marital", ["estado_civil"]),
        flatten(
            distribution.box_stats_by_levels(cleaned, "estado_civil", "num_lineas", MARITAL_CATALOG),
            "lines_box_by_marital",
            ["estado_civil"],
        ),
        flatten(association.correlation_matrix(cleaned, analyses.CORRELATED), "correlations", ["var_x", "var_y"]),
        flatten(profile.group_medians(cleaned, "tipo_zona", analyses.ZONE_MEDIANS), "medians_by_zone_type", ["tipo_zona"]),
    ]
    return _union(parts)


def first_look_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is in the raw customer file: preview, schema, numeric summary, category counts, age and income."""
    checkpoint_root(spark)
    raw = raw_customers(spark, data_dir)
    numeric = raw.select(*[coerce_numeric(c).alias(c) for c in CUSTOMER_NUMERIC_COLUMNS], *[
        c for c in raw.columns if c not in CUSTOMER_NUMERIC_COLUMNS
    ]).checkpoint()
    preview = profile.preview(raw, 5).withColumn("row", F.monotonically_increasing_id())
    parts = [
        flatten(preview.select("row", *raw.columns), "preview", ["row"]),
        flatten(quality.schema_info(raw), "schema", ["position"]),
        flatten(profile.describe_numeric(numeric, CUSTOMER_NUMERIC_COLUMNS), "describe", ["variable"]),
        flatten(
            profile.value_counts(raw, ("region", "tipo_zona", "sexo", "estado_civil", "tipo_plan", "tipo_dispositivo", "descuento_activo")),
            "category_counts",
            ["variable", "value"],
        ),
        flatten(profile.distinct_values(raw, "tipo_dispositivo").withColumn("n", F.lit(1)), "device_types", ["tipo_dispositivo"]),
        flatten(profile.counts_by_value(numeric, "num_lineas"), "lines_counts", ["num_lineas"]),
        flatten(distribution.histogram(numeric, "edad", 20), "age_histogram", ["bin"]),
        flatten(distribution.kde_curve(numeric, "edad", 200, 20), "age_density", ["point"]),
        flatten(distribution.histogram(numeric, "ingreso_estimado", 30), "income_histogram", ["bin"]),
        flatten(distribution.kde_curve(numeric, "ingreso_estimado", 200, 30), "income_density", ["point"]),
    ]
    return _union(parts)
