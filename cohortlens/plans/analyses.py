"""The churn and customer-profile analyses, one function per question.

Every function takes (spark, data_dir), reads the tables it needs and returns
a lazy DataFrame. Column lists, catalogs and bin counts are the ones the churn
study uses; the operators underneath take them as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import coerce_numeric, parse_iso_date, percent
from cohortlens.operators import association, cohort, distribution, enrichment, features, profile, quality, ranks
from cohortlens.operators.cleaning import (
    MARITAL_CATALOG,
    PLAN_CATALOG,
    iqr_outlier_flags,
)
from cohortlens.plans.inputs import (
    BILLING,
    NETWORK,
    SUPPORT,
    ZONES,
    analytic_table,
    cleaned_customers,
    panel_rollup,
    raw_customers,
    raw_panel,
)
from cohortlens.sources.tables import load_table

# Numeric customer columns summarised by the profile.
PROFILE_NUMERIC = ("edad", "poblacion_zona", "num_lineas", "ingreso_estimado", "antiguedad_meses", "descuento_activo")
# Text columns of the cleaned customer table.
PROFILE_TEXT = ("cliente_id", "zona_id", "region", "tipo_zona", "sexo", "estado_civil", "tipo_plan", "tipo_dispositivo")
# Categorical columns whose values are counted.
COUNTED_CATEGORIES = ("region", "tipo_zona", "estado_civil", "tipo_plan", "tipo_dispositivo")
# Columns of the frequency table and of the churn segment screens.
SEGMENTS = ("region", "tipo_zona", "sexo", "estado_civil", "tipo_plan", "tipo_dispositivo", "descuento_activo")
# Attributes screened against churn with the chi-square test.
CATEGORICAL_SCREEN = ("tipo_plan", "tipo_zona", "region", "tipo_dispositivo", "descuento_activo", "estado_civil", "sexo")
# Attributes screened against churn with the Mann-Whitney test.
NUMERIC_SCREEN = ("edad", "num_lineas", "ingreso_estimado", "antiguedad_meses", "poblacion_zona")
# Columns of the correlation matrix.
CORRELATED = ("edad", "num_lineas", "ingreso_estimado", "antiguedad_meses", "poblacion_zona")
# Columns whose medians are compared across zone types.
ZONE_MEDIANS = ("ingreso_estimado", "num_lineas", "antiguedad_meses")
# Columns whose boxes are compared across churn classes.
CHURN_BOXES = ("edad", "ingreso_estimado", "antiguedad_meses", "num_lineas")
# Relative accuracy parameter of the approximate quantile sketches (rank error about 1/accuracy).
APPROX_ACCURACY = 10000
# Relative standard deviation of the approximate distinct counter.
APPROX_RSD = 0.007


# -- cleaning and the analytic table ---------------------------------------------------------


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table every profile and churn analysis starts from."""
    return cleaned_customers(spark, data_dir)


def customer_churn_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly label panel rolled up to one row per customer key."""
    return panel_rollup(spark, data_dir)


def churn_analytic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers with their churn label rolled up from the panel."""
    return analytic_table(spark, data_dir)


def missing_target_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytic rows and those without a churn label."""
    return cohort.missing_target_count(analytic_table(spark, data_dir))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the customer-level label, unlabelled rows included."""
    return cohort.target_distribution(analytic_table(spark, data_dir))


# -- churn rates -------------------------------------------------------------------------------


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per plan: which plans lose the most customers."""
    return cohort.rate_by_group(analytic_table(spark, data_dir), ["tipo_plan"])


def churn_rate_by_zone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per zone type."""
    return cohort.rate_by_group(analytic_table(spark, data_dir), ["tipo_zona"])


def churn_rate_by_plan_and_zone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per (plan, zone type) pair."""
    return cohort.rate_by_group(analytic_table(spark, data_dir), ["tipo_plan", "tipo_zona"])


def churn_rate_by_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per level of seven customer attributes in one long table."""
    return cohort.rate_by_segments(analytic_table(spark, data_dir), SEGMENTS)


def panel_monthly_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows, labelled rows and churn labels per month."""
    panel = raw_panel(spark, data_dir).where(F.col("fecha").isNotNull())
    label = coerce_numeric("churn")
    return (
        panel.groupBy(parse_iso_date("fecha").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(label).alias("n_labelled"),
            F.count_if(label == F.lit(1.0)).alias("n_churn"),
        )
        .orderBy("month")
    )


# -- audit -------------------------------------------------------------------------------------


def missing_summary_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw customer extract."""
    return quality.missing_summary(raw_customers(spark, data_dir))


def missing_summary_churn_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw label panel."""
    return quality.missing_summary(raw_panel(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the customer extract and the panel."""
    return quality.table_shape(raw_customers(spark, data_dir), "clientes").unionByName(
        quality.table_shape(raw_panel(spark, data_dir), "churn_target")
    )


def schema_info_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, non-NULL count and type of each raw customer column."""
    return quality.schema_info(raw_customers(spark, data_dir))


def dedup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows before and after removing exact duplicates."""
    return quality.dedup_retention(raw_customers(spark, data_dir))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct customers in the extract and the panel."""
    return quality.key_cardinality(
        {"clientes": raw_customers(spark, data_dir), "churn_target": raw_panel(spark, data_dir)}
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``key_cardinality`` with the distinct count estimated by HyperLogLog++."""
    return quality.key_cardinality(
        {"clientes": raw_customers(spark, data_dir), "churn_target": raw_panel(spark, data_dir)},
        approx_rsd=APPROX_RSD,
    )


def date_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months in the panel and its first and last month."""
    return quality.date_horizon(raw_panel(spark, data_dir))


def key_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys found in only one of the extract and the panel."""
    return quality.key_set_difference(raw_customers(spark, data_dir), raw_panel(spark, data_dir))


def customer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight quality counts on the raw customer extract."""
    return quality.customer_quality_report(raw_customers(spark, data_dir))


def cross_table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight quality counts across the extract and the panel."""
    return quality.cross_table_quality_report(raw_customers(spark, data_dir), raw_panel(spark, data_dir))


def catalog_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their catalog for the categorical columns and the label."""
    return quality.catalog_violation_counts(raw_customers(spark, data_dir), raw_panel(spark, data_dir))


def income_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw customer row flagged when its income lies outside the interquartile fences."""
    return iqr_outlier_flags(raw_customers(spark, data_dir), "ingreso_estimado", ["cliente_id", "ingreso_estimado"])


# -- profile -----------------------------------------------------------------------------------


def customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned customers in key order."""
    return profile.preview(cleaned_customers(spark, data_dir), 5)


def describe_numeric_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of the numeric customer columns."""
    return profile.describe_numeric(cleaned_customers(spark, data_dir), PROFILE_NUMERIC)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_numeric_customers`` with quartiles from a quantile sketch."""
    return profile.describe_numeric(cleaned_customers(spark, data_dir), PROFILE_NUMERIC, approx_accuracy=APPROX_ACCURACY)


def describe_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric statistics for numbers and distinct/top/freq for text, every column."""
    return profile.describe_all(cleaned_customers(spark, data_dir), PROFILE_NUMERIC, PROFILE_TEXT)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each value of the categorical customer columns."""
    return profile.value_counts(cleaned_customers(spark, data_dir), COUNTED_CATEGORIES)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and percentage of every level, missing included."""
    return profile.frequency_table(cleaned_customers(spark, data_dir), SEGMENTS)


def distinct_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct device types of the raw extract."""
    return profile.distinct_values(raw_customers(spark, data_dir), "tipo_dispositivo")


def lines_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per number of lines, in value order."""
    return profile.counts_by_value(cleaned_customers(spark, data_dir), "num_lineas")


def income_by_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median and mean income per plan."""
    return profile.group_summary(cleaned_customers(spark, data_dir), "tipo_plan", "ingreso_estimado")


def lines_by_marital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median and mean number of lines per marital status."""
    return profile.group_summary(cleaned_customers(spark, data_dir), "estado_civil", "num_lineas")


def medians_by_zone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median income, lines and tenure per zone type, rounded to 2 places."""
    return profile.group_medians(cleaned_customers(spark, data_dir), "tipo_zona", ZONE_MEDIANS, digits=2)


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of income, lines and tenure per zone type, unrounded."""
    return profile.group_medians(
        cleaned_customers(spark, data_dir), "tipo_zona", ZONE_MEDIANS, digits=None, approx_accuracy=APPROX_ACCURACY
    )


# -- association and tests ---------------------------------------------------------------------


def discount_by_plan_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of discount flag by plan, empty cells included."""
    return association.crosstab(cleaned_customers(spark, data_dir), "tipo_plan", "descuento_activo")


def discount_by_plan_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each discount value within each plan."""
    table = association.crosstab(cleaned_customers(spark, data_dir), "tipo_plan", "descuento_activo")
    return association.row_share(table, "tipo_plan", "descuento_activo")


def discount_plan_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test and Cramer's V of discount flag against plan."""
    return association.chi_square_test(cleaned_customers(spark, data_dir), "tipo_plan", "descuento_activo")


def sex_discount_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test (continuity-corrected on 2 x 2) and Cramer's V of sex against discount flag."""
    return association.chi_square_test(cleaned_customers(spark, data_dir), "sexo", "descuento_activo")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among five numeric customer columns."""
    return association.correlation_matrix(cleaned_customers(spark, data_dir), CORRELATED)


def categorical_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramer's V of seven attributes against the churn label."""
    return association.categorical_screening(analytic_table(spark, data_dir), CATEGORICAL_SCREEN)


def income_by_plan_kruskal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of income across the three plans."""
    return ranks.kruskal_wallis(cleaned_customers(spark, data_dir), "tipo_plan", "ingreso_estimado", PLAN_CATALOG)


def lines_by_marital_kruskal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of number of lines across marital statuses."""
    return ranks.kruskal_wallis(cleaned_customers(spark, data_dir), "estado_civil", "num_lineas", MARITAL_CATALOG)


def income_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned customer's income rank in the whole population, ties sharing their mean rank."""
    return ranks.average_rank(cleaned_customers(spark, data_dir), "ingreso_estimado", ["cliente_id"]).select(
        "cliente_id", "ingreso_estimado", "rank"
    )


def numeric_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney comparison of five numeric attributes between churners and non-churners."""
    return (
        screen_numeric(analytic_table(spark, data_dir))
        .select("variable", "median_churn_0", "median_churn_1", "statistic", "pvalue")
        .orderBy(F.asc_nulls_last("pvalue"), "variable")
    )


def screen_numeric(analytic: DataFrame) -> DataFrame:
    """Per numeric attribute the median of both churn classes and their Mann-Whitney test."""
    long = profile.stack_values(analytic, NUMERIC_SCREEN, extra=["ever_churn"]).where(
        F.col("value").isNotNull() & F.col("ever_churn").isin(0.0, 1.0)
    )
    tests = ranks.mann_whitney(long, ["variable"], "ever_churn", "value", 0.0, 1.0)
    medians = ranks.exact_quantiles(
        long, ["variable", "ever_churn"], "value", {"median": 0.5}, cut_keys=["variable"]
    )
    wide = medians.groupBy("variable").agg(
        F.max(F.when(F.col("ever_churn") == 0.0, F.col("median"))).alias("median_churn_0"),
        F.max(F.when(F.col("ever_churn") == 1.0, F.col("median"))).alias("median_churn_1"),
    )
    variables = analytic.sparkSession.createDataFrame([(v,) for v in NUMERIC_SCREEN], "variable string")
    return (
        variables.join(wide, "variable", "left")
        .join(tests, "variable", "left")
        .select("variable", "median_churn_0", "median_churn_1", "statistic", "pvalue", "n0", "n1", "method")
    )


# -- distributions -----------------------------------------------------------------------------


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in 20 equal-width bins."""
    return distribution.histogram(cleaned_customers(spark, data_dir), "edad", 20)


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income in 30 equal-width bins."""
    return distribution.histogram(cleaned_customers(spark, data_dir), "ingreso_estimado", 30)


def tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure in 24 equal-width bins."""
    return distribution.histogram(cleaned_customers(spark, data_dir), "antiguedad_meses", 24)


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of age at 200 points, scaled to a 20-bin histogram."""
    return distribution.kde_curve(cleaned_customers(spark, data_dir), "edad", 200, 20)


def income_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of income at 200 points, scaled to a 30-bin histogram."""
    return distribution.kde_curve(cleaned_customers(spark, data_dir), "ingreso_estimado", 200, 30)


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of income."""
    return distribution.box_stats(cleaned_customers(spark, data_dir), [], "ingreso_estimado")


def tenure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of tenure."""
    return distribution.box_stats(cleaned_customers(spark, data_dir), [], "antiguedad_meses")


def income_box_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of income for each listed plan."""
    return distribution.box_stats_by_levels(cleaned_customers(spark, data_dir), "tipo_plan", "ingreso_estimado", PLAN_CATALOG)


def lines_box_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of lines for each listed marital status."""
    return distribution.box_stats_by_levels(cleaned_customers(spark, data_dir), "estado_civil", "num_lineas", MARITAL_CATALOG)


def numeric_box_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age, income, tenure and lines per churn class."""
    long = profile.stack_values(analytic_table(spark, data_dir), CHURN_BOXES, extra=["ever_churn"]).where(
        F.col("ever_churn").isNotNull()
    )
    return distribution.box_stats(long, ["variable", "ever_churn"], "value").orderBy("variable", "ever_churn")


# -- added churn questions ----------------------------------------------------------------------

# Tenure bands in months (inclusive lower bound, label); the last band is open-ended.
TENURE_BANDS = ((0, "00-06"), (7, "07-12"), (13, "13-24"), (25, "25-48"), (49, "49+"))


def tenure_band(column: str = "antiguedad_meses") -> "F.Column":
    """Tenure band label of a month count; NULL tenure gives a NULL band."""
    expr = None
    for lower, label in reversed(TENURE_BANDS):
        cond = F.col(column) >= F.lit(float(lower))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure band: do newer customers leave more often?"""
    table = analytic_table(spark, data_dir).withColumn("tenure_band", tenure_band())
    return cohort.rate_by_group(table, ["tenure_band"]).orderBy("tenure_band")


def churn_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per panel month, to show seasonality and trend.

    A customer counts once per month with the label of the latest load (see
    ``features.customer_months``); only labels 0 and 1 are kept.
    ``churn_rate`` is ``100 * n_churn / n_customers``.
    """
    months = features.customer_months(raw_panel(spark, data_dir)).where(F.col("label").isNotNull())
    return (
        months.groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("label").cast("bigint").alias("n_churn"))
        .withColumn("churn_rate", percent("n_churn", "n_customers"))
        .orderBy("month")
    )


def support_reason_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support contacts per reason for each customer-level churn class.

    Contacts of identified callers are matched to the customer's rolled-up
    label; ``pct_of_class`` is the reason's share of that class's contacts and
    ``contacts_per_customer`` divides by the class's customers in the rollup.
    """
    rollup = panel_rollup(spark, data_dir).where(F.col("ever_churn").isNotNull())
    contacts = load_table(spark, data_dir, SUPPORT).where(F.col("cliente_id").isNotNull()).select("cliente_id", "motivo")
    per_reason = (
        contacts.join(rollup.select("cliente_id", "ever_churn"), "cliente_id", "inner")
        .groupBy("ever_churn", "motivo")
        .agg(F.count(F.lit(1)).alias("n_contacts"))
    )
    customers = rollup.groupBy("ever_churn").agg(F.count(F.lit(1)).alias("n_customers"))
    shared = profile.with_share(per_reason, "n_contacts", "pct_of_class", by=["ever_churn"])
    return (
        shared.join(customers, "ever_churn", "inner")
        .select(
            "ever_churn",
            "motivo",
            "n_contacts",
            "pct_of_class",
            (F.col("n_contacts") / F.col("n_customers")).alias("contacts_per_customer"),
        )
        .orderBy("ever_churn", F.desc("n_contacts"), "motivo")
    )


# Months before the first churn month compared with non-churners' billing.
PRE_CHURN_MONTHS = 3


def unpaid_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of billed months with an unpaid invoice just before churn, against non-churners.

    A churner's window is the ``PRE_CHURN_MONTHS`` months before the first
    month labelled 1 in the panel; a non-churner (largest label 0) contributes
    all of its billed months. One row per group with customers, months,
    unpaid months and the unpaid share.
    """
    panel = raw_panel(spark, data_dir).where(F.col("cliente_id").isNotNull())
    labels = panel.select("cliente_id", parse_iso_date("fecha").alias("month"), coerce_numeric("churn").alias("label"))
    per_customer = labels.groupBy("cliente_id").agg(
        F.max("label").alias("ever_churn"),
        F.min(F.when(F.col("label") == F.lit(1.0), F.col("month"))).alias("first_churn"),
    )
    months = enrichment.billing_customer_month(load_table(spark, data_dir, BILLING)).select(
        "cliente_id", F.to_date(F.concat(F.col("periodo"), F.lit("-01"))).alias("month"), "any_unpaid"
    )
    joined = months.join(per_customer, "cliente_id", "inner")
    group = (
        F.when(
            F.col("first_churn").isNotNull()
            & (F.col("month") < F.col("first_churn"))
            & (F.col("month") >= F.add_months(F.col("first_churn"), -PRE_CHURN_MONTHS)),
            F.lit("churner_before_churn"),
        ).when(F.col("ever_churn") == F.lit(0.0), F.lit("non_churner"))
    )
    return (
        joined.withColumn("group", group)
        .where(F.col("group").isNotNull())
        .groupBy("group")
        .agg(
            F.count_distinct("cliente_id").alias("n_customers"),
            F.count(F.lit(1)).alias("n_months"),
            F.count_if(F.col("any_unpaid")).alias("n_unpaid_months"),
        )
        .withColumn("unpaid_share", F.col("n_unpaid_months") / F.col("n_months"))
        .orderBy("group")
    )


def customer_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-month modelling table: latest valid label per month and history features."""
    from cohortlens.plans.modeling import modelling_table

    return modelling_table(spark, data_dir)


# -- enrichment --------------------------------------------------------------------------------


def billing_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices rolled up per customer and billed month."""
    return enrichment.billing_customer_month(load_table(spark, data_dir, BILLING))


def support_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support contacts rolled up per customer and month."""
    return enrichment.support_customer_month(load_table(spark, data_dir, SUPPORT))


def network_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network quality per zone and month."""
    return enrichment.network_zone_month(load_table(spark, data_dir, NETWORK), load_table(spark, data_dir, ZONES))


def billing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of the billing table."""
    return enrichment.billing_quality_report(load_table(spark, data_dir, BILLING), raw_customers(spark, data_dir))


def support_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of the support contacts."""
    return enrichment.support_quality_report(load_table(spark, data_dir, SUPPORT), raw_customers(spark, data_dir))


def network_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of the zone-month network table."""
    return enrichment.network_quality_report(load_table(spark, data_dir, NETWORK), load_table(spark, data_dir, ZONES))


def enriched_analytic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytic table widened with billing, support and zone network history."""
    return enrichment.enriched_analytic_table(
        analytic_table(spark, data_dir),
        billing_customer_month(spark, data_dir),
        support_customer_month(spark, data_dir),
        network_zone_month(spark, data_dir),
    )
