"""The input tables of the churn analyses and the shared derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.cleaning import clean_customers
from cohortlens.operators.cohort import churn_analytic_table, rollup_panel
from cohortlens.sources.tables import load_table

CUSTOMERS = "clientes"
PANEL = "churn_target"
BILLING = "facturacion"
SUPPORT = "soporte"
ZONES = "zonas"
NETWORK = "calidad_red"


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer extract: every column text, as exported."""
    return load_table(spark, data_dir, CUSTOMERS)


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly churn-label panel."""
    return load_table(spark, data_dir, PANEL)


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table (see ``operators.cleaning.clean_customers``)."""
    return clean_customers(raw_customers(spark, data_dir))


def panel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label panel rolled up to one row per customer key."""
    return rollup_panel(raw_panel(spark, data_dir))


def analytic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers left-joined to their rolled-up churn label."""
    return churn_analytic_table(raw_customers(spark, data_dir), raw_panel(spark, data_dir))
